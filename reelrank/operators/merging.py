"""Compute the upserts needed to merge an incoming batch into a target table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ratings import current
from reelrank.sources.loaded import get_latest_per_movie

KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"


def get_rating_upserts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return each (user, movie) pair's latest source rating if the pair is new or the rating supersedes the target's.

    A rating supersedes another if it has a later timestamp, or the same timestamp and a higher value.
    """
    keys = ["user_id", "movie_id"]
    value_cols = ["rated_sec", "rating"]
    return _get_upserts(
        target, current(source), keys, value_cols, lambda new, old: new > old
    )


def get_movie_upserts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the source movies that are new or whose title or genres differ from the target."""
    return _get_upserts(
        target,
        get_latest_per_movie(source),
        ["movie_id"],
        ["title", "genres"],
        lambda new, old: new != old,
    )


def _get_upserts(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    value_cols: Sequence[str],
    should_update: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the rows to upsert, with their ``action``. A row already marked as inserted keeps that action when updated.

    Values are compared as structs, so the comparison is null-safe and nulls sort first.
    """
    existing = target.select(
        *keys, F.struct(*value_cols).alias("old"), F.col("action").alias("old_action")
    )
    changed = source.join(existing, keys, "left").filter(
        F.col("old").isNull() | should_update(F.struct(*value_cols), F.col("old"))
    )
    action = F.when(F.col("old_action") != INSERTED, UPDATED).otherwise(INSERTED)
    return changed.select(*source.columns, action.alias("action"))
