"""Model maintenance jobs, ordered from the cheapest incremental update to a full retrain."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cold_movies, evaluation
from reelrank.operators.alternation import AlsSolver, summarize_convergence, fold_in
from reelrank.operators.joins import semi_join
from reelrank.operators.least_squares import ModelSpec
from reelrank.operators.model import DEFAULT_RANK, FactorModel, filter_valid_vectors
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.operators.registry import ModelRegistry, ModelRelease
from reelrank.operators.training import DEFAULT_REG_PARAM, AlsParams
from reelrank.plans.steps import train
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput


def fold_in_newcomers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Fit vectors for users and movies missing from the stored model, leaving existing vectors unchanged.

    Upserts the new vectors into both factor tables and writes the result to ``extended_model``.
    """
    dataset = Dataset(spark, data_dir)
    model = FactorModel.load(spark, data_dir, rank)
    output = JobOutput(
        spark,
        out_dir,
        dataset.stamp("ratings", "user_factors", "movie_factors"),
        rank,
        reg_param,
    )
    folded_in_df = output.table(
        "newcomers",
        lambda: fold_in(filter_valid_ratings(dataset["ratings"]), model, reg_param),
    )

    def upsert_factors(side: str) -> DataFrame:
        new_factors = folded_in_df.filter(F.col("side") == side).select(
            F.col("id").alias(f"{side}_id"), "features"
        )
        return (
            dataset[f"{side}_factors"]
            .join(new_factors, f"{side}_id", "left_anti")
            .union(new_factors)
        )

    output.step(
        "extended_model",
        FactorModel(upsert_factors("user"), upsert_factors("movie"), rank).save,
    )
    return folded_in_df


def cold_movie_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Estimate vectors from genres and tags for catalog movies missing from the stored model.

    Upserts the estimates into the movie factors and writes the result to ``extended_movie_factors``.
    """
    dataset = Dataset(spark, data_dir)
    output = JobOutput(
        spark, out_dir, dataset.stamp("movies", "tags", "movie_factors"), rank
    )
    stored_factors = dataset["movie_factors"]
    estimate_fn = partial(
        cold_movies.estimate_vectors,
        dataset["movies"],
        dataset["tags"],
        filter_valid_vectors(stored_factors, rank),
        rank,
    )
    estimates_df = output.table("cold_movies", estimate_fn)
    new_factors = filter_valid_vectors(estimates_df, rank).select(
        "movie_id", F.col("features").cast("array<float>")
    )
    output.table(
        "extended_movie_factors",
        stored_factors.join(new_factors, "movie_id", "left_anti").union(new_factors),
    )
    return estimates_df.select(
        "movie_id", F.posexplode("features").alias("dimension", "loading"), "n_labels"
    )


def refresh_stored_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
    reg_param: float = DEFAULT_REG_PARAM,
    iterations: int = 10,
) -> DataFrame:
    """Warm-start ALS from the stored movie factors and report the loss and error after each iteration.

    Every iteration is checkpointed, so a rerun resumes from the last one. Writes the model to ``refreshed_model``.
    """
    dataset = Dataset(spark, data_dir)
    output = JobOutput(
        spark, out_dir, dataset.stamp("ratings", "movie_factors"), rank, reg_param
    )
    stored_factors = filter_valid_vectors(dataset["movie_factors"], rank)
    ratings = semi_join(
        filter_valid_ratings(dataset["ratings"]), stored_factors, "movie_id"
    )
    movie_factors = stored_factors.select(
        F.col("movie_id").alias("id"), F.col("features").cast("array<double>")
    )
    history = []
    with AlsSolver(ratings, [ModelSpec(rank, reg_param)]) as solver:
        for iteration in range(1, iterations + 1):
            user_factors = output.table(
                f"refresh/iteration{iteration}/users",
                partial(solver.fit_users, movie_factors),
            )
            movie_factors = output.table(
                f"refresh/iteration{iteration}/movies",
                partial(solver.fit_movies, user_factors),
            )
            history.append((user_factors, movie_factors))
        output.depending_on(iterations).step(
            "refreshed_model", solver.model(user_factors, movie_factors).save
        )
    return summarize_convergence(history)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    params: AlsParams = AlsParams(),
    stored_rank: int = DEFAULT_RANK,
    against: str = "stored",
) -> DataFrame:
    """Train a new model and promote it to ``current_model`` if it outperforms the stored model on held-out ratings.

    If ``against`` is 'current', compare with the last promoted model instead. Until the first promotion,
    the stored model is the current one.
    """
    if against not in ("stored", "current"):
        raise ValueError("against must be 'stored' or 'current'")
    dataset = Dataset(spark, data_dir)
    output = JobOutput(spark, out_dir)
    registry = ModelRegistry(output.folder("current_model"))
    if registry.current() is None:
        registry.promote(dataset.path, stored_rank, "stored")
    champion = (
        registry.current()
        if against == "current"
        else ModelRelease(0, FactorModel.load(spark, data_dir, stored_rank))
    )
    challenger = train(dataset, output.path, params)
    comparison_output = challenger.out.depending_on(
        dataset.stamp("user_factors", "movie_factors"), stored_rank, champion.number
    )
    comparison_df = comparison_output.table(
        "model_comparison",
        lambda: evaluation.compare(champion.model, challenger.model, challenger.test),
    )
    if comparison_df.first().promoted:
        registry.promote(challenger.path, params.rank, challenger.out.label)
    return comparison_df
