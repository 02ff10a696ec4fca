"""Incrementally update published recommendations as new ratings arrive, without retraining the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import recommend
from reelrank.operators.catalog import with_titles
from reelrank.operators.joins import semi_join
from reelrank.operators.least_squares import (
    ModelSpec,
    FactorSolver,
    aggregate_rating_pairs,
)
from reelrank.operators.merging import KEPT
from reelrank.operators.model import DEFAULT_RANK, FactorModel
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.operators.training import DEFAULT_REG_PARAM
from reelrank.plans import loading
from reelrank.plans.steps import DEFAULT_TOP_K
from reelrank.sources.dataset import Dataset
from reelrank.sources.loaded import LoadedTable
from reelrank.sources.output import JobOutput
from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.scratch import materialize, scratch_scope
from reelrank.sources.tables import KeyedTable

_RECOMMENDATIONS_SCHEMA = "user_id bigint, recommendations array<struct<movie_id: bigint, score: double>>, refitted boolean"


def republish_after_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rank: int = DEFAULT_RANK,
    reg_param: float = DEFAULT_REG_PARAM,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Merge incoming ratings, refit the affected users' factors, and upsert only those users' recommendations.

    The first run initializes ``published_lists`` and ``current_user_factors`` from the stored model and ratings. Both
    tables are labelled with the last load applied to them, so a rerun skips work that has already been committed.
    """
    data = Dataset(spark, data_dir)
    out = JobOutput(spark, out_dir)
    model = FactorModel.load(spark, data_dir, rank)
    published_table = published_lists(out)
    factors_table = KeyedTable(
        out.folder("current_user_factors"), SCHEMAS["user_factors"], ["user_id"]
    )
    base_output = out.depending_on(
        data.stamp("ratings", "user_factors", "movie_factors", "movies"),
        rank,
        reg_param,
        count,
    )
    catalog_vectors = model.movies.join(data["movies"], "movie_id", "left_semi")

    def publish(
        factors_to_upsert: DataFrame,
        user_vectors: DataFrame,
        seen: DataFrame,
        load_no: int,
    ) -> None:
        label = f"{base_output.label}-load{load_no}"
        if factors_table.last_label() != label:
            factors_table.upsert(factors_to_upsert, label)
        recs = recommend.nest(
            recommend.for_users(user_vectors, catalog_vectors, count, seen=seen)
        )
        recs = user_vectors.select("user_id").join(
            recs, "user_id", "left"
        )  # Keep users with no recommendations left.
        published_table.upsert(recs.withColumn("refitted", F.lit(load_no > 0)), label)

    if not (factors_table.last_label() or base_output.label).startswith(
        base_output.label
    ):
        raise ValueError(
            f"{out.path} was published from other stored tables or options; use a new output folder"
        )
    with scratch_scope():
        if published_table.last_label() is None:
            publish(
                data["user_factors"],
                model.users,
                filter_valid_ratings(data["ratings"]),
                0,
            )
        merged_ratings = loading.upsert_ratings(spark, data_dir, out.path)
        loaded_table = LoadedTable(spark, out.path, "ratings")
        published_load_no = int(published_table.last_label().rpartition("load")[2])
        if published_load_no < loaded_table.last_load_no():
            new_ratings = loaded_table.accepted(after_load_no=published_load_no)
            rating_user_ids = (
                data["ratings"]
                .select("user_id")
                .union(loaded_table.accepted().select("user_id"))
            )
            affected_ratings = _get_affected_user_ratings(
                merged_ratings, new_ratings, model.movies, rating_user_ids
            )
            solver = FactorSolver(
                aggregate_rating_pairs(affected_ratings),
                "user_id",
                [ModelSpec(rank, reg_param)],
            )
            solved_factors = solver.solve(model.movies.toDF("id", "features"))
            refitted_factors = materialize(
                solved_factors.select(F.col("id").alias("user_id"), "features")
            )
            publish(
                refitted_factors,
                refitted_factors,
                affected_ratings,
                loaded_table.last_load_no(),
            )
    recs = with_titles(recommend.flatten(published_table.read()), data["movies"])
    return recs.select("user_id", "rank", "movie_id", "score", "title", "refitted")


def published_lists(out: JobOutput) -> KeyedTable:
    """Return the serving table. It has one row per user, and updates always replace the entire row."""
    return KeyedTable(
        out.folder("published_lists"), _RECOMMENDATIONS_SCHEMA, ["user_id"]
    )


def _get_affected_user_ratings(
    merged_ratings: DataFrame,
    new_ratings: DataFrame,
    movies: DataFrame,
    rating_user_ids: DataFrame,
) -> DataFrame:
    """Return all current ratings of the users in ``new_ratings`` who have an inserted or updated rating.

    Only ratings of movies with a vector are considered. Affected users are identified from the changed rows alone,
    so the remaining ratings are joined only once. ``rating_user_ids`` has the same hot keys as ``merged_ratings``
    and is cheaper to sample.
    """
    changed_ratings = semi_join(
        merged_ratings.filter(F.col("action") != KEPT),
        movies,
        "movie_id",
        like=new_ratings,
    )
    affected_users = materialize(
        changed_ratings.select("user_id")
        .distinct()
        .join(new_ratings.select("user_id").distinct(), "user_id")
    )
    affected_ratings = semi_join(
        merged_ratings.select("user_id", "movie_id", "rating"),
        affected_users,
        "user_id",
        like=rating_user_ids,
    )
    return materialize(
        semi_join(affected_ratings, movies, "movie_id", like=new_ratings)
    )
