"""DuckDB reference queries for the loading jobs."""

from reelrank.plans.shared_sql import (
    ACCEPTED_LINKS_CTE,
    ACCEPTED_MOVIES_CTE,
    ACCEPTED_RATINGS_CTE,
    ACCEPTED_TAGS_CTE,
    VALID_RATINGS_CTE,
)
from reelrank.sources.schemas import CSV_LAYOUTS

TYPED_RATINGS = f"""
WITH {ACCEPTED_RATINGS_CTE}
SELECT user_id, movie_id, rating, make_timestamp(rated_sec * 1000000) AS rated_at FROM accepted_ratings
"""

TYPED_MOVIES = (
    f"WITH {ACCEPTED_MOVIES_CTE} SELECT movie_id, title, genres FROM accepted_movies"
)

TYPED_TAGS = f"""
WITH {ACCEPTED_TAGS_CTE}
SELECT user_id, movie_id, tag, make_timestamp(tagged_sec * 1000000) AS tagged_at FROM accepted_tags
"""

TYPED_LINKS = (
    f"WITH {ACCEPTED_LINKS_CTE} SELECT movie_id, imdb_id, tmdb_id FROM accepted_links"
)

LINES_PER_FILE = (
    f"WITH {ACCEPTED_RATINGS_CTE}, {ACCEPTED_MOVIES_CTE}, {ACCEPTED_TAGS_CTE}, {ACCEPTED_LINKS_CTE}"
    + "UNION ALL".join(f"""
SELECT '{table}' AS source, lines.file_name, count(*) FILTER (line_no <> 1) AS n_lines,
       count(movie_id) AS n_accepted, n_lines - n_accepted AS n_rejected, count(DISTINCT movie_id) AS n_movies
FROM {table}_csv lines LEFT JOIN accepted_{table} USING (line_id) GROUP BY lines.file_name
""" for table in CSV_LAYOUTS)
)

COLUMN_PROFILES = "UNION ALL".join(f"""
SELECT '{table}' AS source, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
       count(DISTINCT {column}) AS n_distinct,
       CAST({f"coalesce(sum(strlen({column})), 0)" if data_type == "string" else "NULL"} AS BIGINT) AS n_bytes
FROM {table}
""" for table, layout in CSV_LAYOUTS.items() for column, data_type, *_ in layout)

MERGED_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, {ACCEPTED_RATINGS_CTE},
versions AS (
    SELECT user_id, movie_id, rating, rated_sec, false AS is_new FROM usable
    UNION ALL SELECT user_id, movie_id, rating, rated_sec, true FROM accepted_ratings
)
SELECT user_id, movie_id, rating, rated_sec,
       CASE WHEN bool_and(is_new) OVER pair THEN 'inserted' WHEN is_new THEN 'updated' ELSE 'kept' END AS action
FROM versions
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_sec DESC NULLS LAST, rating DESC, is_new) = 1
"""

MERGED_MOVIES = f"""
WITH {ACCEPTED_MOVIES_CTE},
winners AS (SELECT * FROM accepted_movies QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
SELECT w.movie_id, w.title, w.genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN w.title IS DISTINCT FROM m.title OR w.genres IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'kept' END AS action
FROM winners w LEFT JOIN movies m ON m.movie_id = w.movie_id
UNION ALL SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN winners USING (movie_id)
"""
