"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A key's shard depends only on the key and the shard count, so no hash ring or lookup table is needed. Growing from n to
n + 1 shards moves 1 / (n + 1) of the keys, all of them to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelrank.llm.columns import unique_column_name
from reelrank.session import get_parallelism

# The published algorithm uses the linear congruential generator (LCG) state * _LCG_MULTIPLIER + 1, modulo 2^64.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1
# With 2^31 shards a key averages 22 jumps. The probability that any 64-bit key reaches this limit is below 1e-30.
_MAX_JUMPS = 128
_RANGES_PER_TASK = 16


def jump_hash(key: Column, shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, matching the published algorithm. A null key is treated as 0."""
    if not 1 <= shards < 1 << 31:
        raise ValueError("shards must be from 1 to 2^31 - 1")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _advance_lcg(state["high"], state["low"])
        target = (state["target"] + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        return F.when(
            state["target"] < shards, make_state(high, low, state["target"], target)
        ).otherwise(state)

    key = F.coalesce(key.cast("long"), F.lit(0))
    initial_state = make_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), F.lit(0), F.lit(0)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(shards, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, the contiguous zero-based row index within each shard.

    Integer keys are used directly and other types are hashed with XXH64. Rows with equal keys share a shard, as do
    rows with null keys. Slots are ordered by row hash, so the order is pseudorandom and independent of partitioning.
    Map and variant columns are excluded from that hash; otherwise identical rows get consecutive slots. Existing
    ``shard`` and ``slot`` columns are overwritten and all others are unchanged. Empty input produces empty output.

    To avoid sending a whole shard or a hot key to one task, rows are numbered within hash ranges (``lane``), then
    offset by the row count of the preceding ranges. This evaluates ``df`` twice, so it must be deterministic.
    """
    is_integer_key = isinstance(df.select(key).schema[0].dataType, IntegralType)
    temp_cols = [f"column{i}" for i in range(len(df.columns))]
    hashable_cols = [
        name
        for name, (_, dtype) in zip(temp_cols, df.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    range_bits = max(
        1,
        (
            _RANGES_PER_TASK * get_parallelism(df.sparkSession) // max(1, shards)
        ).bit_length(),
    )
    sharded_df = (
        df.select(
            "*", jump_hash(F.col(key) if is_integer_key else F.xxhash64(key), shards)
        )
        .toDF(*temp_cols, "shard")
        .withColumn("place", F.xxhash64(*hashable_cols))
        .withColumn("lane", F.shiftright("place", 64 - range_bits))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    range_offsets_df = (
        sharded_df.groupBy("shard", "lane")
        .count()
        .withColumn("first_slot", cumulative_count - F.col("count"))
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("place")) - 1
    )
    indexed_df = sharded_df.withColumn("in_lane", index_in_range).join(
        range_offsets_df, ["shard", "lane"]
    )

    shard_col = unique_column_name(df, "_shard")
    slot_col = unique_column_name(df, "_slot")
    result_df = indexed_df.select(
        *temp_cols, "shard", F.col("first_slot") + F.col("in_lane")
    )
    result_df = result_df.toDF(*df.columns, shard_col, slot_col)
    return result_df.withColumns(
        {"shard": F.col(shard_col), "slot": F.col(slot_col)}
    ).drop(shard_col, slot_col)


def _advance_lcg(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG by one step, given the high and low 32 bits of its state.

    Spark raises an error on integer overflow, so the multiplier is split into signed halves whose products fit in
    64 bits.
    """
    low_factor = (_LCG_MULTIPLIER + (1 << 31)) % (1 << 32) - (1 << 31)
    high_factor = (_LCG_MULTIPLIER - low_factor) >> 32
    low_product = low * low_factor + 1
    cross_terms = (high * low_factor).bitwiseAND(_LOW_32_MASK) + (
        low * high_factor
    ).bitwiseAND(_LOW_32_MASK)
    return (F.shiftright(low_product, 32) + cross_terms).bitwiseAND(
        _LOW_32_MASK
    ), low_product.bitwiseAND(_LOW_32_MASK)
