"""Model training with non-negative alternating least squares (ALS).

The objective is the squared error over all ratings plus, for each rating, ``reg_param`` times the squared
L2 norms of its user and movie factors (Zhou et al., 2008).
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.alternation import AlsSolver
from reelrank.operators.least_squares import BLOCK_SIZE, ModelSpec
from reelrank.operators.model import DEFAULT_RANK, FactorModel
from reelrank.operators.ratings import DEFAULT_SEED
from reelrank.sources import files

DEFAULT_REG_PARAM = 0.2


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. The defaults are the best known values."""

    rank: int = DEFAULT_RANK
    reg_param: float = DEFAULT_REG_PARAM
    max_iter: int = 20

    def __post_init__(self):
        if self.rank < 1 or self.reg_param <= 0 or self.max_iter < 1:
            raise ValueError(f"rank, reg_param and max_iter must be positive: {self}")

    @property
    def shape(self) -> ModelSpec:
        return ModelSpec(self.rank, self.reg_param)


def fit(
    ratings: DataFrame,
    params: AlsParams = AlsParams(),
    seed: int = DEFAULT_SEED,
    block_size: int = BLOCK_SIZE,
) -> FactorModel:
    """Train a model on valid ratings. Duplicates count as separate observations.

    Up to rounding, the model depends only on the ratings, ``params`` and ``seed``, not on ``block_size``, the
    partitioning or the cluster. Large inputs are scanned several times, so materialize expensive ones first.
    """
    with AlsSolver(ratings, [params.shape], block_size, by_user=True) as solver:
        return solver.run(solver.random_movies(seed), params.max_iter)


def fit_and_save(ratings: DataFrame, params: AlsParams, path: str) -> None:
    """Train a model with `fit` and save it to a new directory, with its parameters in ``params.json``."""
    fit(ratings, params).save(path)
    files.write_json(ratings.sparkSession, f"{path}/params.json", asdict(params))


def load_saved_model(spark: SparkSession, path: str) -> tuple[FactorModel, AlsParams]:
    """Load the model and parameters written by `fit_and_save`."""
    params = AlsParams(**files.read_json(spark, f"{path}/params.json"))
    return FactorModel.load(spark, path, params.rank), params
