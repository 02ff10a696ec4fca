"""Skew-tolerant ranking, row numbering and sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.scratch import materialize


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def get_top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``, avoiding a full sort."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(k).select(position, "*")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position``, either globally or per group of the ``within`` columns, which must be non-null.

    A window function would send each entire group through a single task. Instead, this runs a distributed sort
    and derives offsets from a cumulative sum of the per-partition row counts.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_keys = [*within, "_task"]
    partition_stats = sorted_df.groupBy(*partition_keys).agg(
        F.max("_row").alias("last_row"), F.count("*").alias("size")
    )
    last_position = F.sum("size").over(Window.partitionBy(*within).orderBy("_task"))
    offsets = partition_stats.select(
        *partition_keys, (last_position - F.col("last_row")).alias("_shift")
    )
    return sorted_df.join(offsets, partition_keys).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("position")
    )


def sort_for_write(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort for writing, breaking ties by source partition id so that rows with equal keys can span several files."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
