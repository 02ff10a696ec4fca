"""Skew-aware joins of events to per-user or per-movie tables, where one key may account for a third of the events."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import get_parallelism
from reelrank.sources.scratch import materialize

# Approximate row count at which a key is hot. Only the top MAX_HOT_KEYS are salted; the rest hold under 0.1% of rows each.
HOT_ROWS = 20_000
MAX_HOT_KEYS = 1_000
_SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned, so an even distribution needs several salts per task.
_SALTS_PER_TASK, _MAX_SALTS = 4, 4_096
# Maximum number of rows that a task should sort or aggregate.
ROWS_PER_TASK = 500_000
# A `join_user_movie_tables` task holds about 80 MB of each table. The limit and per-row overhead are in numeric values.
_SLICE_NUMBERS, _ROW_OVERHEAD = 20_000_000, 16
# Replicating one vector costs about as much as sending this many rows through a second shuffle.
_ROWS_PER_REPLICA = 4


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    costly: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Run a skew-aware ``df.join(table, on, how)``. Supports inner, left, semi and anti joins.

    If Spark estimates that either side is small enough to broadcast, this is a plain join. Otherwise, hot values
    of the first join key are detected by sampling. Their rows are salted across many tasks, and the matching
    ``table`` rows are replicated for each salt.

    Sampling evaluates ``df`` a second time. To avoid that, pass a cheaper DataFrame with the same hot keys as
    ``like``, or set ``costly`` to materialize ``df`` to scratch storage first. ``tasks`` overrides the
    session's number of shuffle partitions.
    """
    join_keys = [on] if isinstance(on, str) else on
    if _fits_broadcast(table) or _fits_broadcast(df):
        return df.join(table, join_keys, how)
    if costly:
        df = materialize(df)
    if hot_keys := _find_hot_keys(df if like is None else like, join_keys[0]):
        num_salts = _salt_count(
            join_keys[0], hot_keys, tasks or get_parallelism(df.sparkSession)
        )
        # Salting by partition id also spreads duplicate rows and, unlike a random salt, is stable across task retries.
        df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        table = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys = [*join_keys, "_salt"]
    if tasks:
        df = df.repartition(tasks, *join_keys)
        table = table.repartition(tasks, *join_keys)
    return df.join(table, join_keys, how).drop("_salt")


def join_user_movie_tables(
    df: DataFrame, users: DataFrame, movies: DataFrame, how: str, width: int
) -> DataFrame:
    """Inner or left join ``df`` to ``users`` on ``user_id`` and to ``movies`` on ``movie_id``.

    Each table has ``width`` numeric values per row and is split into buckets of bounded size. With few buckets,
    `_grid_join` performs both joins in a single shuffle. However, it replicates each table once per bucket of the
    other, so its cost grows with the product of the table sizes.

    Otherwise, each table is shuffled only once. ``df`` is sort-merge joined to ``movies`` in partitions small enough
    to sort in memory, then shuffled in that order for a hash join with ``users``. A movie's columns therefore repeat in
    adjacent rows, so shuffle compression stores them about once per user bucket that needs them. The wide joined rows
    are never sorted.
    """
    tables = {"user_id": users, "movie_id": movies}
    spark = df.sparkSession
    if any(map(_fits_broadcast, (users, movies, df))):
        first_key, second_key = sorted(
            tables, key=lambda key: _fits_broadcast(tables[key])
        )
        return lookup_join(
            lookup_join(df, tables[first_key], first_key, how),
            tables[second_key],
            second_key,
            how,
            like=df,
        )

    row_counts = {key: table.count() for key, table in tables.items()}
    num_rows = df.count()
    min_buckets = {
        key: math.ceil(row_counts[key] * (width + _ROW_OVERHEAD) / _SLICE_NUMBERS)
        for key in tables
    }
    num_cores = spark.sparkContext.defaultParallelism
    num_buckets = {
        key: max(math.ceil(math.sqrt(num_cores)), min_buckets[key]) for key in tables
    }
    num_replicas = row_counts["user_id"] * (num_buckets["movie_id"] - 1) + row_counts[
        "movie_id"
    ] * (num_buckets["user_id"] - 1)
    if num_replicas * _ROWS_PER_REPLICA <= num_rows:
        return _grid_join(df, tables, num_buckets, how)
    movie_partitions = max(
        get_parallelism(spark),
        math.ceil(
            (num_rows + _ROWS_PER_REPLICA * row_counts["movie_id"]) / ROWS_PER_TASK
        ),
    )
    with_movies = lookup_join(
        df, movies.hint("merge"), "movie_id", how, tasks=movie_partitions
    )
    user_partitions = max(num_cores, min_buckets["user_id"])
    return lookup_join(
        with_movies,
        users.hint("shuffle_hash"),
        "user_id",
        how,
        like=df,
        tasks=user_partitions,
    )


def _grid_join(
    df: DataFrame, tables: dict[str, DataFrame], num_buckets: dict[str, int], how: str
) -> DataFrame:
    """Join both tables using one partition per (user bucket, movie bucket) grid cell.

    ``df`` is shuffled before any table columns are added and is never sorted. Table rows for hot keys are
    replicated to every cell.
    """
    num_cells = math.prod(num_buckets.values())
    hot_keys = {key: _find_hot_keys(df, key) for key in tables}
    strides = {"user_id": num_buckets["movie_id"], "movie_id": 1}
    opposite_keys = dict(zip(tables, reversed(tables)))

    def cell_offset(key: str, *salts: Column) -> Column:
        """Return the offset that the key's bucket contributes to the cell id. Null salts do not affect the hash."""
        return (
            F.pmod(
                F.xxhash64(F.col(key).cast("bigint"), *salts), F.lit(num_buckets[key])
            ).cast("int")
            * strides[key]
        )

    def salt_columns(key: str) -> list[Column]:
        return (
            [
                F.when(
                    _is_hot_key(key, hot_keys[key]),
                    F.xxhash64(F.lit(key), opposite_keys[key], "_salt"),
                )
            ]
            if hot_keys[key]
            else []
        )

    cell_id = sum(cell_offset(key, *salt_columns(key)) for key in tables)
    joined = (
        df.withColumn("_salt", F.spark_partition_id())
        .withColumn("_cell", cell_id)
        .drop("_salt")
    )
    joined = joined.repartitionById(num_cells, "_cell")
    for key, other_key in opposite_keys.items():
        cell_ids = F.sequence(
            cell_offset(key),
            cell_offset(key) + (num_buckets[other_key] - 1) * strides[other_key],
            F.lit(strides[other_key]),
        )
        if hot_keys[key]:
            cell_ids = F.when(
                _is_hot_key(key, hot_keys[key]),
                F.sequence(F.lit(0), F.lit(num_cells - 1)),
            ).otherwise(cell_ids)
        replicated = (
            tables[key]
            .withColumn("_cell", F.explode(cell_ids))
            .repartitionById(num_cells, "_cell")
        )
        joined = joined.join(replicated.hint("shuffle_hash"), ["_cell", key], how)
    return joined.drop("_cell")


def estimate_num_partitions(df: DataFrame) -> int:
    """Return enough partitions to average at most ``ROWS_PER_TASK`` rows each, and at least the session's parallelism."""
    return max(get_parallelism(df.sparkSession), math.ceil(df.count() / ROWS_PER_TASK))


def repartition_with_salt(
    df: DataFrame, key: str, tasks: int, like: DataFrame
) -> DataFrame:
    """Repartition by ``key`` and a new ``_salt`` column, which is 0 unless the key is null or hot in ``like``."""
    salt = F.spark_partition_id() % _salt_count(key, _find_hot_keys(like, key), tasks)
    return df.withColumn("_salt", salt).repartition(tasks, key, "_salt")


def aggregate_by_user_movie(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute ``df.groupBy("user_id", "movie_id").agg(*agg_exprs)``. ``df`` should be cheap to scan several times.

    Unless the input is small enough to broadcast, the output is clustered by user and sorted within partitions of
    bounded size. This compresses much better, and a later count by user shuffles only one row per user. Pairs of
    hot users remain spread across partitions.
    """
    keys = ["user_id", "movie_id"]
    if _fits_broadcast(df):
        return df.groupBy(*keys).agg(*agg_exprs)
    is_hot = _is_hot_key("user_id", _find_hot_keys(df, "user_id"))
    non_hot_pairs = (
        df.filter(~is_hot)
        .repartition(estimate_num_partitions(df), "user_id")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    return non_hot_pairs.union(
        df.filter(is_hot).groupBy(*keys).agg(*agg_exprs)
    ).sortWithinPartitions(*keys)


def semi_join(
    df: DataFrame, table: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``key`` exists in ``table``, preserving column order."""
    return lookup_join(df, table.select(key), key, "left_semi", like=like).select(
        *df.columns
    )


def anti_join(
    df: DataFrame, table: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``key`` is null or missing from ``table``, preserving column order."""
    return lookup_join(df, table.select(key), key, "left_anti", like=like).select(
        *df.columns
    )


def _find_hot_keys(df: DataFrame, key: str) -> list:
    sample_counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    hot_key_counts = (
        sample_counts.filter(F.col("count") >= HOT_ROWS * _SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [value for value, _ in hot_key_counts]


def _is_hot_key(key: str, hot_keys: list) -> Column:
    return F.col(key).isNull() | F.col(key).isin(hot_keys)


def _salt_count(key: str, hot_keys: list, tasks: int) -> Column:
    return F.when(
        _is_hot_key(key, hot_keys), min(_MAX_SALTS, _SALTS_PER_TASK * tasks)
    ).otherwise(1)


def _fits_broadcast(table: DataFrame) -> bool:
    """Apply Spark's auto-broadcast threshold check. Uses JVM internals, as PySpark does not expose the size estimate."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
