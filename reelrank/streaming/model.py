"""Live tables computed from incoming ratings and a fixed model.

Both store their running sums in the table rather than in the state store. This lets the joins with the factor
vectors run as batch jobs, which can detect and split skewed keys; a stateful streaming query cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import squared_error
from reelrank.operators.joins import semi_join
from reelrank.operators.least_squares import (
    ModelSpec,
    FactorSolver,
    mean_loss,
    aggregate_rating_pairs,
    solve_moments,
)
from reelrank.operators.model import FactorModel
from reelrank.operators.ratings import get_dated_ratings, filter_valid_ratings
from reelrank.sources.output import JobOutput
from reelrank.sources.tables import KeyedTable
from reelrank.streaming.live_table import LiveTable


class DailyError(LiveTable):
    """The model's RMSE and the counts of scored and unscorable ratings, per UTC rating date."""

    name = "daily_error"

    def __init__(self, output: JobOutput, model: FactorModel):
        super().__init__(output)
        self._model = model
        schema = "day date, n_scored bigint, n_dropped bigint, squared_error double"
        self._table = KeyedTable(output.folder(self.name), schema, ["day"])

    def read(self) -> DataFrame:
        rmse = F.sqrt(F.try_divide("squared_error", "n_scored"))
        return self._table.read().select(
            "day", "n_scored", "n_dropped", rmse.alias("rmse")
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        if self._table.last_label() == label:
            return
        agg_exprs = {
            "n_scored": F.count("prediction"),
            "n_dropped": F.count_if(F.isnull("prediction")),
            "squared_error": F.sum(squared_error()),
        }
        scored_df = self._model.predict(get_dated_ratings(batch_df), keep_cold=True)
        delta_df = scored_df.groupBy("day").agg(
            *(expr.alias(f"added_{name}") for name, expr in agg_exprs.items())
        )
        totals = [
            (F.zeroifnull(name) + F.zeroifnull(f"added_{name}")).alias(name)
            for name in agg_exprs
        ]
        self._table.upsert(
            delta_df.join(self._table.read(), "day", "left").select("day", *totals),
            label,
        )


class UserVectors(LiveTable):
    """Each user's least-squares factor vector over all their ratings so far, given fixed movie factors.

    Ratings are aggregated into a fixed number of moments per user, so past ratings are never reread.
    """

    name = "user_vectors"

    def __init__(self, output: JobOutput, movies: DataFrame, spec: ModelSpec):
        super().__init__(output)
        self._movies, self._shapes = movies, [spec]
        schema = "user_id bigint, n_ratings bigint, loss double, features array<float>, moments array<double>"
        self._table = KeyedTable(output.folder(self.name), schema, ["user_id"])

    def read(self) -> DataFrame:
        return self._table.read(columns=["n_ratings", "loss", "features"])

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        if self._table.last_label() == label:
            return
        pairs_df = aggregate_rating_pairs(
            semi_join(filter_valid_ratings(batch_df), self._movies, "movie_id")
        )
        delta_df = FactorSolver(pairs_df, "user_id", self._shapes).moments(
            self._movies.withColumnRenamed("movie_id", "id")
        )
        existing_df = self._table.read(only=pairs_df, columns=["n_ratings", "moments"])
        user_factors_df = solve_moments(
            delta_df.union(existing_df), self._shapes
        ).select(
            F.col("id").alias("user_id"),
            "n_ratings",
            mean_loss().alias("loss"),
            F.col("features").cast("array<float>"),
            "moments",
        )
        self._table.upsert(user_factors_df, label)
