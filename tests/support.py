"""Helpers for building small tables and comparing results."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelrank.sources import files
from reelrank.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, SCHEMAS[table_name].split(", "))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def add_parquet_file(data_dir, table_name, rows):
    """Atomically add a Parquet part file to a table directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_arriving"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(table_dir)


def make_landing_rows(**lines_by_file):
    """Build landing table rows from raw CSV lines. The first line of each file is its header."""
    lines = [
        (f"{file_stem}.csv", *line)
        for file_stem, file_lines in lines_by_file.items()
        for line in enumerate(file_lines, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if (path := Path(data_dir) / f"{table_name}.parquet").exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table into a sorted list of tuples, with naive UTC timestamps."""
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in _to_arrow(table).columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _to_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def _sort_key(row):
    """Return a sort key that compares floats last, so floating-point error does not change the row order."""
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [f"{value:020.6f}" for value in row if isinstance(value, float)]


def assert_same_table(actual, expected, tolerance=2e-9):
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual = _to_arrow(actual)
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert actual_item.type.id == expected_item.type.id, actual_item.name
    assert len(actual) == len(expected)
    for actual_item, expected_item in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_item != expected_item:
            approx_row = [
                (
                    pytest.approx(v, tolerance, tolerance, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_item
            ]
            assert list(actual_item) == approx_row


def vectors_to_dict(table):
    """Convert a table of (id, vector) rows to a dict of NumPy arrays keyed by id."""
    return {key: np.array(vector) for key, vector in collect_sorted_rows(table)}


def solve_reference_nnls(fixed_factors, ratings, reg_param):
    """Solve L2-regularized non-negative least squares by coordinate descent and return the vector and its loss."""
    fixed_factors = np.array(fixed_factors, float)
    ratings = np.array(ratings, float)
    gram_matrix = fixed_factors.T @ fixed_factors / len(ratings) + reg_param * np.eye(
        fixed_factors.shape[1]
    )
    rhs = fixed_factors.T @ ratings / len(ratings)
    vector = np.zeros(fixed_factors.shape[1])
    max_delta = 1.0
    while max_delta > 1e-10:
        previous_vector = vector.copy()
        for i in range(len(vector)):
            vector[i] = max(
                0.0, vector[i] + (rhs[i] - gram_matrix[i] @ vector) / gram_matrix[i, i]
            )
        max_delta = np.abs(vector - previous_vector).max()
    return vector, compute_regularized_loss(vector, fixed_factors, ratings, reg_param)


def compute_regularized_loss(vector, fixed_factors, ratings, reg_param):
    return np.mean(
        (np.array(ratings) - np.array(fixed_factors) @ vector) ** 2
    ) + reg_param * np.dot(vector, vector)


def group_ratings_by_id(ratings, key_index, fixed_factors):
    """Group (user, movie, rating) rows by the id at ``key_index`` into (the other side's factors, ratings).

    Rows whose other id is missing from ``fixed_factors`` are skipped.
    """
    groups = {}
    for row in ratings:
        if row[1 - key_index] in fixed_factors:
            groups.setdefault(row[key_index], []).append(
                (fixed_factors[row[1 - key_index]], row[2])
            )
    return {key: tuple(zip(*group)) for key, group in groups.items()}


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def crash_before_commit(part_of_path):
    """Crash a job after it writes the matching version's data but before it writes the commit marker."""
    original_touch = files.touch

    def touch_or_crash(spark, path):
        if part_of_path in path:
            raise SimulatedCrash(path)
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=part_of_path
    ):
        patch.setattr(files, "touch", touch_or_crash)
        yield


@contextmanager
def override_spark_conf(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def brute_force_search(queries, items, metric, k, barred=frozenset()):
    """Score all pairs and return each query's top ``k`` as (query id, rank, item id, score), excluding ``barred``."""
    item_ids = list(items)
    vectors = np.array(list(items.values()), float)
    matches = []
    for query_id, query_vector in sorted(queries.items()):
        if metric.sign < 0:
            scores = (
                np.abs(vectors - query_vector)[:, : metric.dims] ** metric.power
            ).sum(axis=1)
            scores **= 1 / metric.power if metric.root else 1
        else:
            scores = (vectors * query_vector)[:, : metric.dims].sum(axis=1)
            if metric.normalize:
                scores /= np.maximum(
                    np.linalg.norm(vectors, axis=1) * np.linalg.norm(query_vector),
                    1e-300,
                )
        ranked = sorted(zip(-metric.sign * scores.round(9), item_ids))
        top_k = [
            (item_id, -metric.sign * score)
            for score, item_id in ranked
            if (query_id, item_id) not in barred
        ][:k]
        matches += [
            (query_id, rank, *match) for rank, match in enumerate(top_k, start=1)
        ]
    return matches


def compute_predictions(ratings, user_factors, movie_factors):
    """Return sorted (user, movie, rating, prediction) tuples for ratings whose user and movie both have factors."""
    return sorted(
        (u, m, rating, user_factors[u] @ movie_factors[m])
        for u, m, rating, *_ in ratings
        if u in user_factors and m in movie_factors
    )


def compute_rmse(predictions):
    return (
        np.mean([(rating - prediction) ** 2 for *_, rating, prediction in predictions])
        ** 0.5
    )


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate losing the executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def make_clustered_vectors(count, seed=0):
    """Generate noisy non-negative vectors around 18 centroids, rounded to single precision."""
    centroids = np.random.default_rng(0).random((18, 15))
    rng = np.random.default_rng(seed + 1)
    return (
        np.abs(centroids[rng.integers(0, 18, count)] + rng.normal(0, 0.2, (count, 15)))
        .astype(np.float32)
        .astype(float)
    )


def compute_rating_lift(movie_ids, train_rows):
    """Return the average of the given movies' mean training ratings minus the global mean training rating."""
    ratings_by_movie = {}
    for _, movie_id, rating, *_ in train_rows:
        ratings_by_movie.setdefault(movie_id, []).append(rating)
    return np.mean(
        [np.mean(ratings_by_movie[movie_id]) for movie_id in movie_ids]
    ) - np.mean([row[2] for row in train_rows])
