"""DuckDB SQL for the expected results of the model maintenance jobs that involve no training."""

from reelrank.plans.shared_sql import MOVIE_GENRES_CTE, MOVIE_VECTORS

VECTORS_FROM_LABELS = f"""
WITH {MOVIE_VECTORS}, {MOVIE_GENRES_CTE},
labels AS (
    SELECT movie_id, 'genre' AS kind, genre AS label FROM genres_of_movies WHERE genre <> '(no genres listed)'
    UNION SELECT movie_id, 'tag', lower(trim(tag, ' ')) FROM tags WHERE user_id IS NOT NULL AND trim(tag, ' ') <> ''
),
known AS (
    SELECT movie_id, generate_subscripts(v, 1) - 1 AS dimension, unnest(v) AS loading
    FROM movie_vectors SEMI JOIN movies USING (movie_id)
),
centres AS (SELECT kind, label, dimension, avg(loading) AS centre FROM labels JOIN known USING (movie_id) GROUP BY ALL),
overall AS (SELECT dimension, avg(loading) AS mean FROM known GROUP BY dimension),
cold AS (SELECT movie_id, unnest(range(15)) AS dimension FROM movies ANTI JOIN movie_vectors USING (movie_id))
SELECT movie_id, CAST(dimension AS INTEGER) AS dimension, coalesce(avg(centre), any_value(mean)) AS loading,
       count(centre) AS n_labels
FROM cold LEFT JOIN labels USING (movie_id) LEFT JOIN centres USING (kind, label, dimension)
LEFT JOIN overall USING (dimension) GROUP BY 1, 2
"""
