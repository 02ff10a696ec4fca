"""Sources for deliveries: raw CSV files that may contain malformed lines.

Each is a `FileSource` with the columns ``line_id, file_name, line_no, line``. Line 1 is a file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources.intake import FileSet
from reelrank.sources.scratch import materialize

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
_TYPICAL_LINE_BYTES = 32


class LineTableDelivery:
    """A delivery stored in a landing table of raw lines, where ``line_id`` increases with arrival order."""

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df

    def manifest(self) -> DataFrame:
        """Build the manifest from each file's line count and maximum ``line_id``, to avoid scanning the text."""
        estimated_size = (F.count("*") * _TYPICAL_LINE_BYTES).alias("size")
        return self._lines.groupBy("file_name").agg(
            estimated_size, F.max("line_id").alias("signature")
        )

    def read(self, file_names: Sequence[str]) -> DataFrame:
        file_names_df = self._lines.sparkSession.createDataFrame(
            pa.table({"file_name": file_names})
        )
        in_range_df = self._lines.filter(
            F.col("file_name").between(file_names[0], file_names[-1])
        )
        return in_range_df.join(
            F.broadcast(file_names_df), "file_name", "left_semi"
        )  # Safe to broadcast: files per load are capped.


class CsvFileDelivery(FileSet):
    """A delivery of plain CSV files. Lines have no ``line_id`` and are ordered by file name, then line number."""

    def __init__(self, spark: SparkSession, base_dir: str, paths: Sequence[str]):
        super().__init__(
            spark, base_dir, paths, spark.read.option("recursiveFileLookup", True).text
        )

    def read(self, file_names: Sequence[str]) -> DataFrame:
        """Read lines and number them using per-split line counts, so large files are still processed in parallel."""
        text_df = super().read(file_names)
        row_id = F.monotonically_increasing_id().alias("row")
        lines_df = materialize(
            text_df.select(
                self.file_name(), "_metadata.file_block_start", row_id, "value"
            )
        )
        split_keys = ["file_name", "file_block_start"]
        split_stats_df = lines_df.groupBy(*split_keys).agg(
            F.max("row").alias("last_row"), F.count("*").alias("n_lines")
        )
        last_line_no = F.sum("n_lines").over(
            Window.partitionBy("file_name").orderBy("file_block_start")
        )
        offsets_df = split_stats_df.select(
            *split_keys, (last_line_no - F.col("last_row")).alias("shift")
        )
        return lines_df.join(offsets_df, split_keys).select(
            F.lit(None).cast("bigint").alias("line_id"),
            "file_name",
            (F.col("row") + F.col("shift")).alias("line_no"),
            F.col("value").alias("line"),
        )
