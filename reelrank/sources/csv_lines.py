"""Strict, line-by-line validation of raw CSV against its declared layout.

Spark's CSV reader tolerates stray quotes and accepts numbers such as ``+4`` or ``1e0``. Ingestion must
reject those, so fields are parsed with built-in string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.sources.schemas import CSV_LAYOUTS, TIME_COLUMNS, CsvField

HEADER = "header"
ACCEPTED = "accepted"
REJECTED = "rejected"

# Matches one quoted or unquoted field. Possessive quantifiers keep matching linear and avoid stack overflow on long text.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def get_column_types(table: str) -> dict[str, str]:
    """Return the column names and types of a loaded table, with time columns typed as timestamps."""
    return {
        TIME_COLUMNS.get(field.name, field.name): (
            "timestamp" if field.name in TIME_COLUMNS else field.type
        )
        for field in CSV_LAYOUTS[table]
    }


def with_epoch_seconds(df: DataFrame) -> DataFrame:
    """Convert timestamp columns to epoch seconds and rename them to match the dataset schemas."""
    for seconds_col, timestamp_col in TIME_COLUMNS.items():
        if timestamp_col in df.columns:
            df = df.withColumn(
                timestamp_col, F.unix_seconds(timestamp_col)
            ).withColumnRenamed(timestamp_col, seconds_col)
    return df


def parse_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse and validate batch or streaming lines, setting ``status`` to header, accepted or rejected.

    Accepted lines get the table's typed columns; rejected lines keep the raw ``line`` and get a ``reason``.
    """
    layout = CSV_LAYOUTS[table]
    fields_df = lines_df.withColumn("fields", _split_fields(F.col("line"))).withColumns(
        {
            field.name: _unquote(F.get("fields", position))
            for position, field in enumerate(layout)
        }
    )
    is_header = F.col("line_no").eqNullSafe(1)
    validated_df = fields_df.withColumn(
        "reason", F.when(~is_header, _rejection_reason(layout))
    ).withColumn(
        "status",
        F.when(is_header, HEADER)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED),
    )
    is_accepted = F.col("status") == ACCEPTED
    return validated_df.select(
        *(
            F.when(is_accepted, _cast_field(field)).alias(name)
            for field, name in zip(layout, get_column_types(table))
        ),
        "line_id",
        "file_name",
        F.col("line_no").cast("bigint"),
        F.when(F.col("status") == REJECTED, F.col("line")).alias("line"),
        "reason",
        "status",
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if a quote is misplaced."""
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _rejection_reason(layout: tuple[CsvField, ...]) -> Column:
    reason = (
        F.when(F.col("line") == "", "blank line")
        .when(
            F.col("line") == ",".join(field.header for field in layout),
            "repeated header",
        )
        .when(~F.is_valid_utf8("line"), "not UTF-8")
        .when(F.col("fields").isNull(), "misplaced quote")
        .when(F.size("fields") != len(layout), "wrong number of fields")
    )
    for field in layout:
        if field.pattern:
            reason = reason.when(
                ~F.col(field.name).rlike(rf"\A(?:{field.pattern})\z"),
                f"bad {field.header}",
            )
    return reason


def _cast_field(field: CsvField) -> Column:
    value = F.when(F.col(field.name) != "", F.col(field.name)).try_cast(field.type)
    return F.timestamp_seconds(value) if field.name in TIME_COLUMNS else value
