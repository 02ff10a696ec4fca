"""Jobs that evaluate the stored model against the ratings. ``rank`` is the number of latent dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import evaluation
from reelrank.operators.model import DEFAULT_RANK, FactorModel
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.plans.steps import predict_with_titles
from reelrank.sources.dataset import Dataset


def stored_predictions(
    spark: SparkSession, data_dir: str, *, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Return each scorable rating with its movie title and the stored model's prediction."""
    data = Dataset(spark, data_dir)
    return predict_with_titles(
        FactorModel.load(spark, data_dir, rank),
        filter_valid_ratings(data["ratings"]),
        data["movies"],
    )


def stored_model_rmse(
    spark: SparkSession, data_dir: str, *, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Compute the stored model's overall RMSE and count the ratings it cannot score."""
    ratings = filter_valid_ratings(Dataset(spark, data_dir)["ratings"])
    return evaluation.error_summary(FactorModel.load(spark, data_dir, rank), ratings)


def error_by_genre(
    spark: SparkSession, data_dir: str, *, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Compute the stored model's RMSE per genre, with the mean rating and mean prediction to show bias."""
    data = Dataset(spark, data_dir)
    return evaluation.error_by_genre(
        FactorModel.load(spark, data_dir, rank),
        filter_valid_ratings(data["ratings"]),
        data["movies"],
    )


def error_by_activity(
    spark: SparkSession, data_dir: str, *, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Compute the stored model's RMSE and coverage, bucketed by user activity and movie popularity."""
    ratings = filter_valid_ratings(Dataset(spark, data_dir)["ratings"])
    return evaluation.error_by_activity(
        FactorModel.load(spark, data_dir, rank), ratings
    )
