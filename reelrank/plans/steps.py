"""Restartable steps and defaults shared by several jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import rmse
from reelrank.operators import recommend, tuning
from reelrank.operators.catalog import filter_by_ids, with_titles
from reelrank.operators.model import FactorModel
from reelrank.operators.ratings import split_by_pair
from reelrank.operators.training import AlsParams, fit_and_save, load_saved_model
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput
from reelrank.sources.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_TOP_K = 10
# Default ids for jobs when the caller does not specify any.
EXAMPLE_USERS = (575, 232)
EXAMPLE_MOVIES = (390, 471)


class TrainingResult(NamedTuple):
    """A model reloaded from storage, its train/test split, and the job output for downstream steps."""

    model: FactorModel
    params: AlsParams
    split: DataFrame
    path: str
    out: JobOutput

    @property
    def test(self) -> DataFrame:
        return self.split.filter(~F.col("is_train"))


def train_on_split(
    split: DataFrame, out: JobOutput, params: AlsParams, name: str = "model"
) -> TrainingResult:
    """Fit and save a model on the split's training rows, or reuse the one already saved in ``out``."""
    out = out.depending_on(params)
    model_path = out.step(name, partial(fit_and_save, split.filter("is_train"), params))
    return TrainingResult(
        *load_saved_model(out.spark, model_path), split, model_path, out
    )


def train(data: Dataset, out_dir: str | None, params: AlsParams) -> TrainingResult:
    """Split a dataset's ratings and call `train_on_split`. Jobs with the same ``out_dir`` share the model."""
    return train_on_split(
        split_by_pair(data["ratings"]),
        JobOutput(data.spark, out_dir, data.stamp("ratings")),
        params,
    )


def tune(
    split: DataFrame, out: JobOutput, grid: tuning.Grid
) -> tuple[TrainingResult, DataFrame]:
    """Cross-validate on the training rows, refit and test the best candidate, and write ``candidate_scores``.

    The best model is saved as ``tuned_model`` so that jobs training with their own parameters do not overwrite it.
    """
    tuning_out = out.depending_on(grid)
    scores = tuning_out.table(
        "cross_validation/scores",
        lambda: tuning.cross_validate(split.filter("is_train"), grid, tuning_out),
    )
    best = train_on_split(split, out, tuning.best_params(scores), "tuned_model")
    log.info("Best parameters: %s", best.params)
    is_best = F.least(
        *(
            F.col(name) == value
            for name, value in zip(tuning.CANDIDATE, astuple(best.params))
        )
    )
    test_rmse = F.when(is_best, best.model.predict(best.test).agg(rmse()).scalar())
    return best, tuning_out.table(
        "candidate_scores",
        scores.withColumns({"is_best": is_best, "test_rmse": test_rmse}),
    )


def predict_with_titles(
    model: FactorModel, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each scorable rating of a catalog movie with its title and prediction."""
    model_with_titles = replace(
        model,
        movies=materialize(
            model.movies.join(movies.select("movie_id", "title"), "movie_id")
        ),
    )
    return model_with_titles.predict(ratings).select(
        "movie_id", "title", "user_id", "rating", "prediction"
    )


def publish_recommendations(
    out: JobOutput, name: str, model: FactorModel, movies: DataFrame, count: int
) -> DataFrame:
    """Write one row of recommendations per user to ``<name>_nested`` and expose a flattened view with titles as ``<name>``."""
    out = out.depending_on(count)
    nested_recs = out.table(
        f"{name}_nested",
        lambda: recommend.nest(recommend.for_users(model.users, model.movies, count)),
    )
    return out.view(name, with_titles(recommend.flatten(nested_recs), movies))


def report_unknown_ids(
    out: JobOutput, name: str, df: DataFrame, key: str, ids: Sequence[int]
) -> None:
    """Log and write the ``ids`` that are missing from ``df``, which must be unique on ``key``."""
    found_ids = {row[key] for row in filter_by_ids(df, key, ids).select(key).collect()}
    unknown_ids = sorted(set(ids) - found_ids)
    if unknown_ids:
        log.warning("Unknown %s: %s", key, ", ".join(map(str, unknown_ids)))
    out.depending_on(ids).table(
        name,
        out.spark.createDataFrame(pa.table({key: pa.array(unknown_ids, pa.int64())})),
    )
