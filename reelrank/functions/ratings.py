"""Column expressions for ratings: validation, deterministic splitting and UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: 0.5 to 5 stars in half-star increments.
VALID_RATINGS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
# The largest ten-digit timestamp. Larger values are assumed to be in the wrong unit.
MAX_EPOCH_SECONDS = 9_999_999_999

_SECONDS_PER_DAY = 86_400
_SPLIT_MODULUS = 2_147_483_647
_USER_MULTIPLIER = 1_000_003
_MOVIE_MULTIPLIER = 7_919


def is_valid_rating() -> Column:
    """Check that ``rating`` is one of ``VALID_RATINGS``; null if the rating is null."""
    return F.col("rating").isin(*VALID_RATINGS)


def has_ids() -> Column:
    """Check that both ``user_id`` and ``movie_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def invalid_reason() -> Column:
    """Return the reason a row is invalid for training, or null if it is valid."""
    return (
        F.when(F.col("user_id").isNull(), "missing user_id")
        .when(F.col("movie_id").isNull(), "missing movie_id")
        .when(F.col("rating").isNull(), "missing rating")
        .when(~is_valid_rating(), "rating off the scale")
    )


def pair_hash(seed: int) -> Column:
    """Compute ``(1000003 * user_id + 7919 * movie_id + seed) ** 2 mod 2147483647``, a hash portable across engines.

    The modulus is applied to each operand first to avoid 64-bit overflow on large ids.
    """
    modulus = F.lit(_SPLIT_MODULUS).cast("bigint")
    linear_hash = (
        F.pmod("user_id", modulus) * _USER_MULTIPLIER
        + F.pmod("movie_id", modulus) * _MOVIE_MULTIPLIER
        + seed % _SPLIT_MODULUS
    ) % modulus
    return linear_hash * linear_hash % modulus


def to_utc_date(seconds_col: str) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.col(seconds_col) / _SECONDS_PER_DAY).cast("int")
    )


def squared_error(prediction: Column | str = "prediction") -> Column:
    """Return the squared difference between ``rating`` and the prediction; null if the prediction is null."""
    error = F.col("rating") - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )
    return F.pow(error, 2)


def rmse(prediction: Column | str = "prediction") -> Column:
    """Aggregate function: return the root mean squared error over rows with a non-null prediction."""
    return F.sqrt(F.avg(squared_error(prediction)))


def median_rating() -> Column:
    """Aggregate function: return the exact median of valid ratings, using one cumulative count per rating value."""
    total = F.count("rating")
    doubled_counts = [
        F.count_if(F.col("rating") <= rating) * 2 for rating in VALID_RATINGS
    ]
    lower = F.coalesce(
        *(
            F.when(count >= total, rating)
            for count, rating in zip(doubled_counts, VALID_RATINGS)
        )
    )
    upper = F.coalesce(
        *(
            F.when(count > total, rating)
            for count, rating in zip(doubled_counts, VALID_RATINGS)
        )
    )
    return (lower + upper) / 2


def floor_power_of_ten(count: Column) -> Column:
    """Round a positive count down to the nearest power of ten."""
    return F.rpad(F.lit("1"), F.length(count.cast("string")), F.lit("0")).cast("bigint")
