"""Rating filters, deduplication and train/test splits."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import (
    MAX_EPOCH_SECONDS,
    has_ids,
    is_valid_rating,
    pair_hash,
    invalid_reason,
    to_utc_date,
)

DEFAULT_SEED = 1234
TRAIN_PERCENT = 80
NUM_FOLDS = 3

_HISTOGRAM_BITS = 15


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings that have both ids and a value on the rating scale. Duplicates are kept."""
    return ratings.filter(has_ids() & is_valid_rating())


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings that fail validation, with a ``reason`` column."""
    return ratings.withColumn("reason", invalid_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_training_rows(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings without timestamps, with ``rating`` cast to single precision."""
    return filter_valid_ratings(ratings).select(
        "user_id", "movie_id", F.col("rating").cast("float")
    )


def get_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings whose timestamp is in range, with the UTC date in ``day``."""
    return (
        filter_valid_ratings(ratings)
        .filter(F.col("rated_sec").between(0, MAX_EPOCH_SECONDS))
        .withColumn("day", to_utc_date("rated_sec"))
    )


def current(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie. Null timestamps count as oldest; ties go to the higher rating."""
    latest = F.max(F.struct("rated_sec", "rating")).alias("newest")
    latest_per_pair = (
        filter_valid_ratings(ratings).groupBy("user_id", "movie_id").agg(latest)
    )
    return latest_per_pair.select(
        "user_id", "movie_id", "newest.rating", "newest.rated_sec"
    )


def split_randomly(
    ratings: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the valid ratings with a random per-row ``is_train`` flag. The split depends on the file layout."""
    return filter_valid_ratings(ratings).select(
        "user_id",
        "movie_id",
        "rating",
        (F.rand(seed) * 100 < train_percent).alias("is_train"),
    )


def split_by_pair(
    ratings: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the valid ratings with an ``is_train`` flag and, for training rows, a validation ``fold``.

    Both are derived from a hash of the user and movie ids, so a pair never leaks across the split and keeps
    its assignment when the data grows or is repartitioned.
    """
    hashed = filter_valid_ratings(ratings).withColumn("key", pair_hash(seed))
    is_train = F.col("key") % 100 < train_percent
    fold = F.when(is_train, F.col("key") % num_folds).cast("int")
    return hashed.select(
        "user_id", "movie_id", "rating", is_train.alias("is_train"), fold.alias("fold")
    )


def compute_time_cutoff(
    ratings: DataFrame, train_percent: int = TRAIN_PERCENT
) -> int | None:
    """Return the earliest ``rated_sec`` with at least ``train_percent`` percent of the timestamped rows at or before it.

    Computes the exact quantile without a sort: each pass builds a histogram of at most 32,769 buckets and
    narrows the search to one of them.
    """
    timestamp = F.col("rated_sec")
    low, high, total = ratings.agg(
        F.min(timestamp), F.max(timestamp), F.count(timestamp)
    ).first()
    remaining = max(1, math.ceil(Fraction(train_percent, 100) * total))
    while low != high:
        bucket = F.shiftright(
            timestamp, max(0, (high - low).bit_length() - _HISTOGRAM_BITS)
        )
        histogram = (
            ratings.filter(timestamp.between(low, high))
            .groupBy(bucket)
            .agg(F.min(timestamp), F.max(timestamp), F.count(timestamp))
        )
        for _, low, high, count in sorted(histogram.collect()):
            if remaining <= count:
                break
            remaining -= count
    return low
