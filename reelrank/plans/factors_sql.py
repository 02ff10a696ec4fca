"""DuckDB reference queries for the movie factor jobs."""

from reelrank.plans.shared_sql import MOVIE_VECTORS

WIDE_FACTORS = f"""
WITH {MOVIE_VECTORS}
SELECT movie_id, {", ".join(f"features[{i + 1}] AS feature{i}" for i in range(15))} FROM movie_vectors
"""

TOP_LOADINGS = f"""
WITH {MOVIE_VECTORS},
loadings AS (
    SELECT movie_id, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS dimension, unnest(features) AS loading
    FROM movie_vectors
)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY loading DESC, movie_id) AS INTEGER) AS rank,
       movie_id, loading, title, genres
FROM loadings LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10
"""
