"""Live tables of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ratings import current, filter_valid_ratings
from reelrank.sources.csv_lines import (
    ACCEPTED,
    HEADER,
    REJECTED,
    parse_lines,
    get_column_types,
)
from reelrank.sources.output import JobOutput
from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import AppendTable, KeyedTable
from reelrank.streaming.live_table import LiveTable

_NUM_BUCKETS = 256


class DeliveredRatings(LiveTable):
    """Valid ratings from a stream of CSV lines, deduplicated regardless of how late a duplicate arrives."""

    name = "delivered_ratings"

    def __init__(self, output: JobOutput):
        super().__init__(output)
        self._columns = get_column_types("ratings")
        self._ratings = AppendTable(
            output.folder(self.name), ", ".join(map(" ".join, self._columns.items()))
        )
        quarantine_schema = (
            "file_name string, line_no bigint, line string, reason string"
        )
        self.quarantine = AppendTable(
            output.folder(f"{self.name}_quarantine"), quarantine_schema
        )

    def read(self) -> DataFrame:
        return self._ratings.read()

    def _accumulate(self, stream_df: DataFrame) -> DataFrame:
        """Return all rejected lines and the first occurrence of each valid rating.

        Rows are first deduplicated with a salt, so that a heavily duplicated rating does not overload one task.
        """
        parsed_df = parse_lines(stream_df, "ratings").filter(F.col("status") != HEADER)
        rejection = F.when(
            F.col("status") == REJECTED,
            F.struct("line_id", "file_name", "line_no", "line", "reason"),
        )
        salt = F.pmod(
            F.xxhash64("line_id", "file_name", "line_no"), F.lit(_NUM_BUCKETS)
        )
        salted_df = parsed_df.select(
            "status", *self._columns, rejection.alias("rejection"), salt.alias("lane")
        )
        return salted_df.dropDuplicates().drop("lane").dropDuplicates()

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df)
        self.quarantine.append(
            batch_df.filter(F.col("status") == REJECTED).select("rejection.*"), label
        )
        self._ratings.append(
            batch_df.filter(F.col("status") == ACCEPTED).select(*self._columns), label
        )


class MovieStats(LiveTable):
    """The count, mean and latest timestamp of the valid ratings for each movie."""

    name = "movie_stats"

    def __init__(self, output: JobOutput):
        super().__init__(output)
        schema = "movie_id bigint, n_ratings bigint, mean_rating double, last_rated_sec bigint"
        self._table = KeyedTable(output.folder(self.name), schema, ["movie_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def _accumulate(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_ratings(stream_df)
            .groupBy("movie_id")
            .agg(
                F.count("*").alias("n_ratings"),
                F.avg("rating").alias("mean_rating"),
                F.max("rated_sec").alias("last_rated_sec"),
            )
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        self._table.upsert(batch_df, label)


class LatestRatings(LiveTable):
    """The latest rating for each (user, movie) pair.

    The table resolves duplicate keys by latest timestamp, so a micro-batch needs no streaming state or lookup
    of earlier batches.
    """

    name = "latest_ratings"

    def __init__(self, output: JobOutput):
        super().__init__(output)
        self._table = KeyedTable(
            output.folder(self.name),
            SCHEMAS["ratings"],
            ["user_id", "movie_id"],
            precedence=["rated_sec", "rating"],
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        self._table.upsert(current(batch_df), label)
