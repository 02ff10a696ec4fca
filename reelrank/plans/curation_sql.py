"""DuckDB reference queries for the curation jobs."""

from reelrank.plans.shared_sql import (
    IS_VALID_RATING,
    VALID_RATINGS_CTE,
    RELEASE_YEAR_TEXT,
)

VIOLATION_COUNTS = f"""
SELECT 'rating_null' AS rule, count(*) AS n_violations FROM ratings
    WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_sec IS NULL
UNION ALL SELECT 'rating_scale', count(*) FROM ratings WHERE NOT {IS_VALID_RATING}
UNION ALL SELECT 'rating_repeat', count(*) FROM (
    SELECT 1 FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'rating_orphan', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'tag_orphan', count(movie_id) FROM tags ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'link_orphan', count(movie_id) FROM links ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'user_under_20', count(user_id) FROM (
    SELECT user_id FROM ratings GROUP BY user_id HAVING count(DISTINCT movie_id) < 20)
UNION ALL SELECT 'movie_unused', count(*) FROM movies ANTI JOIN ratings USING (movie_id) ANTI JOIN tags USING (movie_id)
UNION ALL SELECT 'movie_unlinked', count(*) FROM movies ANTI JOIN links USING (movie_id)
UNION ALL SELECT 'title_without_year', count(*) FROM movies WHERE {RELEASE_YEAR_TEXT} IS NULL
"""

TRAINING_ROWS = f"WITH {VALID_RATINGS_CTE} SELECT user_id, movie_id, rating::FLOAT AS rating FROM usable"

EXTRACTED_MOVIES = f"""
WITH {VALID_RATINGS_CTE},
in_catalog AS (SELECT * FROM usable SEMI JOIN movies USING (movie_id)),
active AS (SELECT user_id FROM in_catalog GROUP BY user_id HAVING count(DISTINCT movie_id) >= 20),
rated AS (SELECT movie_id, count(*) AS n FROM in_catalog SEMI JOIN active USING (user_id) GROUP BY movie_id),
tagged AS (SELECT movie_id, count(tag) AS n FROM tags SEMI JOIN active USING (user_id) GROUP BY movie_id)
SELECT movie_id, title, coalesce(rated.n, 0) AS n_ratings, coalesce(tagged.n, 0) AS n_tags,
       movie_id IN (SELECT movie_id FROM links) AS has_link
FROM movies LEFT JOIN rated USING (movie_id) LEFT JOIN tagged USING (movie_id)
WHERE n_ratings + n_tags > 0
"""

DENSE_CORE = f"""
WITH RECURSIVE {VALID_RATINGS_CTE},
peeled(user_id, movie_id, settled) AS (
    SELECT DISTINCT user_id, movie_id, false FROM usable
    UNION ALL
    SELECT user_id, movie_id, settled FROM (
        SELECT *, bool_and(strong) OVER () AS settled FROM (
            SELECT user_id, movie_id,
                   count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY movie_id) >= 20 AS strong
            FROM peeled WHERE NOT settled))
    WHERE strong
)
SELECT 'user' AS side, user_id AS id, count(*) AS degree FROM peeled WHERE settled GROUP BY user_id
UNION ALL SELECT 'movie', movie_id, count(*) FROM peeled WHERE settled GROUP BY movie_id
"""
