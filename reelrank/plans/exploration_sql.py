"""DuckDB reference queries for the exploration jobs."""

from reelrank.plans.shared_sql import DATED_RATINGS_CTE, IS_VALID_RATING

FIRST_RATINGS = """
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, rated_sec, rating) AS INTEGER) AS position, *
FROM ratings QUALIFY position <= 5
"""

FIRST_ROWS = """
FROM (
    SELECT 'movies' AS source, CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS position, * FROM movies
    UNION ALL BY NAME
    SELECT 'links' AS source, CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS position, * FROM links
    UNION ALL BY NAME
    SELECT 'tags' AS source, *,
           CAST(row_number() OVER (ORDER BY user_id, movie_id, tagged_sec, tag) AS INTEGER) AS position
    FROM tags
) WHERE position <= 5
"""

RATINGS_PER_USER = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""

RATINGS_PER_MOVIE = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

SPARSITY = f"""
SELECT (SELECT min(n_ratings) FROM ({RATINGS_PER_USER})) AS min_ratings_per_user,
       min(n_ratings) AS min_ratings_per_movie,
       count(*) FILTER (n_ratings = 1) AS n_single_rater_movies,
       count(*) AS n_rated_movies
FROM ({RATINGS_PER_MOVIE})
"""

SINGLE_RATER_MOVIES = f"""
SELECT movie_id, title, user_id, CASE WHEN {IS_VALID_RATING} THEN rating END AS rating, rated_sec
FROM ratings LEFT JOIN movies USING (movie_id)
WHERE movie_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY movie_id) = 1
"""

MONTHLY_ACTIVITY = f"""
WITH {DATED_RATINGS_CTE},
monthly AS (SELECT *, strftime(day, '%Y-%m') AS month FROM dated),
marked AS (SELECT *, month = min(month) OVER (PARTITION BY user_id) AS is_new FROM monthly)
SELECT month, count(*) AS n_ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (is_new) AS n_new_users,
       CAST(sum(n_new_users) OVER (ORDER BY month) AS BIGINT) AS total_users
FROM marked GROUP BY month
"""
