"""Brute-force DuckDB reference queries for the similarity jobs. Suitable for small tables only."""

from reelrank.plans.shared_sql import (
    COSINE,
    DOT,
    EUCLIDEAN,
    MOVIE_GENRES_CTE,
    MOVIE_VECTORS,
    build_top_k_sql,
    build_similar_movies_sql,
    total,
)

_MOVIE_SELF_JOIN = "movie_vectors q JOIN movie_vectors c ON c.movie_id <> q.movie_id"


def _build_request_results_sql(measure: str, direction: str) -> str:
    return f"""
WITH {MOVIE_VECTORS}
SELECT request_id, rank, query_id, movie_id, score, title, genres
FROM ({build_similar_movies_sql(measure, direction)}) LEFT JOIN movies USING (movie_id)
"""


def _build_nonzero_neighbours_sql(measure: str, direction: str) -> str:
    pairs_sql = f"""SELECT q.movie_id, c.movie_id AS neighbour_id, round({measure}, 9) AS score
    FROM {_MOVIE_SELF_JOIN} WHERE q.length > 0 AND c.length > 0"""
    return build_top_k_sql(pairs_sql, "movie_id", f"score {direction}, neighbour_id")


def _build_example_neighbours_sql(
    metric_name: str, measure: str, direction: str
) -> str:
    pairs_sql = f"""SELECT q.movie_id AS query_id, '{metric_name}' AS metric, c.movie_id, round({measure}, 9) AS score
    FROM {_MOVIE_SELF_JOIN} WHERE q.movie_id IN (390, 471)"""
    return f"({build_top_k_sql(pairs_sql, 'query_id', f'score {direction}, movie_id')})"


_METRICS = {
    "euclidean": (EUCLIDEAN, "ASC"),
    "quartic": (total("pow(q.v[i] - c.v[i], 4)", 10), "ASC"),
    "cosine": (COSINE, "DESC"),
    "cosine_truncated": (
        f"{total('q.v[i] * c.v[i]', 10)} / nullif(q.length * c.length, 0)",
        "DESC",
    ),
}

NEAREST_BY_EUCLIDEAN = _build_request_results_sql(*_METRICS["euclidean"])
NEAREST_BY_QUARTIC = _build_request_results_sql(*_METRICS["quartic"])
NEAREST_BY_COSINE = _build_request_results_sql(*_METRICS["cosine"])
NEAREST_BY_TRUNCATED_COSINE = _build_request_results_sql(*_METRICS["cosine_truncated"])

EXAMPLE_MOVIE_NEIGHBOURS = f"""
WITH {MOVIE_VECTORS}
SELECT query_id, metric, rank, movie_id, score, title, genres
FROM ({" UNION ALL ".join(_build_example_neighbours_sql(name, *metric) for name, metric in _METRICS.items())})
LEFT JOIN movies USING (movie_id)
"""

ALL_METRIC_SCORES = f"""
WITH {MOVIE_VECTORS}
SELECT q.movie_id AS query_id, c.movie_id, {DOT} AS dot, c.length AS norm,
       {total("pow(q.v[i] - c.v[i], 2)")} AS squared_distance, {EUCLIDEAN} AS euclidean,
       {total("pow(q.v[i] - c.v[i], 4)")} AS quartic, {COSINE} AS cosine
FROM {_MOVIE_SELF_JOIN} WHERE q.movie_id IN (390, 471)
"""

ALL_NEIGHBOURS = f"""
WITH {MOVIE_VECTORS} SELECT movie_id, rank, neighbour_id, score FROM ({_build_nonzero_neighbours_sql(COSINE, "DESC")})
"""

_DIFFERENCES = f"""SELECT q.movie_id AS query_id, c.movie_id, round({EUCLIDEAN}, 9) AS score,
           list_transform(list_zip(q.v, c.v), lambda p: (p[1] - p[2]) * (p[1] - p[2])) AS squared_differences
    FROM {_MOVIE_SELF_JOIN} WHERE q.movie_id IN (SELECT movie_id FROM requests)"""

NEIGHBOUR_DIFFERENCES = f"""
WITH {MOVIE_VECTORS}
SELECT query_id, rank, movie_id, score, squared_differences,
       list_position(squared_differences, list_max(squared_differences)) - 1 AS widest_dimension
FROM ({build_top_k_sql(_DIFFERENCES, "query_id", "score, movie_id")})
"""

METRIC_AGREEMENT = f"""
WITH {MOVIE_VECTORS}, {MOVIE_GENRES_CTE},
listed AS (
    SELECT 'euclidean' AS metric, * FROM ({_build_nonzero_neighbours_sql(EUCLIDEAN, "ASC")})
    UNION ALL SELECT 'cosine', * FROM ({_build_nonzero_neighbours_sql(COSINE, "DESC")})
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM genres_of_movies a JOIN genres_of_movies b USING (genre)
        WHERE a.movie_id = listed.movie_id AND b.movie_id = neighbour_id) AS related
    FROM listed
)
SELECT movie_id, CAST(count(neighbour_id) - count(DISTINCT neighbour_id) AS INTEGER) AS n_common,
       CAST(count(*) FILTER (related AND metric = 'euclidean') AS INTEGER) AS n_genre_euclidean,
       CAST(count(*) FILTER (related AND metric = 'cosine') AS INTEGER) AS n_genre_cosine
FROM movie_vectors SEMI JOIN requests USING (movie_id) LEFT JOIN judged USING (movie_id)
WHERE length > 0 GROUP BY movie_id
"""
