"""Lossless reading and writing of whole tables in the published CSV layout."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.schemas import CSV_LAYOUTS, SCHEMAS

# UTF-8 with a header, embedded quotes doubled and whitespace preserved. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame with a flat schema to a new directory of CSV files."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def write_csv_table(df: DataFrame, table: str, path: str) -> None:
    """Write a core table as CSV using its published column headers."""
    write_csv(
        df.select(
            *(df[field.name].alias(field.header) for field in CSV_LAYOUTS[table])
        ),
        path,
    )


def read_csv_table(
    spark: SparkSession, table: str, paths: str | list[str]
) -> DataFrame:
    """Read a core table from CSV files, failing on any malformed record.

    Large files are split across tasks unless a quoted field spans lines, which makes record boundaries
    ambiguous. An initial scan detects multiline records by looking for lines with an odd number of quotes.
    """
    has_string_fields = any(field.type == "string" for field in CSV_LAYOUTS[table])
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    is_multiline = (
        has_string_fields
        and not lines_df.filter(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()
    )
    # Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid4().hex, multiLine=is_multiline, mode="FAILFAST"
    )
    return reader.schema(SCHEMAS[table]).csv(paths, recursiveFileLookup=True)
