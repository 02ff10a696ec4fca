"""Jobs that prepare model evaluation: train/test splits and baselines that need no trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import evaluation
from reelrank.operators.ratings import (
    DEFAULT_SEED,
    TRAIN_PERCENT,
    split_randomly,
    split_by_pair,
)
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput


def split_random(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_percent: int = TRAIN_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split ratings into train and test sets and write them to ``random_split``, partitioned by ``is_train``.

    Each row is assigned once, at write time, so the two sets cannot overlap.
    """
    dataset = Dataset(spark, data_dir)
    output = JobOutput(spark, out_dir, dataset.stamp("ratings"), train_percent, seed)
    return output.table(
        "random_split",
        split_randomly(dataset["ratings"], train_percent, seed),
        partition_by=["is_train"],
    )


def split_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    train_percent: int = TRAIN_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each rating to the test set or a training fold by user and movie ID, deterministically across clusters."""
    return split_by_pair(Dataset(spark, data_dir)["ratings"], train_percent, seed=seed)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test and validation ratings that cannot be scored because their user or movie is unseen in training."""
    return evaluation.cold_start_losses(split_by_key(spark, data_dir))


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the global mean and bias baselines, which a useful model must outperform."""
    return evaluation.bias_baselines(split_by_key(spark, data_dir))
