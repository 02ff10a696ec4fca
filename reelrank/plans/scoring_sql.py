"""DuckDB reference queries for the scoring jobs."""

from reelrank.plans.shared_sql import (
    MOVIE_GENRES_CTE,
    RMSE,
    VALID_RATINGS_CTE,
    build_scored_cte,
)

_SCORED_CTE = f"{VALID_RATINGS_CTE}, {build_scored_cte('usable')}"

PREDICTIONS_WITH_TITLES = f"""
WITH {_SCORED_CTE}
SELECT movie_id, title, user_id, rating, prediction FROM scored JOIN movies USING (movie_id)
WHERE prediction IS NOT NULL
"""

OVERALL_ERROR = f"""
WITH {_SCORED_CTE}
SELECT count(prediction) AS n_scored, count(*) - count(prediction) AS n_dropped, {RMSE} AS rmse FROM scored
"""

ERROR_BY_GENRE = f"""
WITH {_SCORED_CTE}, {MOVIE_GENRES_CTE}
SELECT genre, count(*) AS n_scored, avg(rating) AS mean_rating, avg(prediction) AS mean_prediction, {RMSE} AS rmse
FROM scored JOIN genres_of_movies USING (movie_id) WHERE prediction IS NOT NULL GROUP BY genre
"""

ERROR_BY_ACTIVITY = f"""
WITH {_SCORED_CTE},
banded AS (
    SELECT *, CAST(pow(10, length(CAST(count(*) OVER (PARTITION BY user_id) AS TEXT)) - 1) AS BIGINT) AS user_band,
              CAST(pow(10, length(CAST(count(*) OVER (PARTITION BY movie_id) AS TEXT)) - 1) AS BIGINT) AS movie_band
    FROM scored
)
SELECT user_band, movie_band, count(*) AS n_ratings, count(prediction) AS n_scored, {RMSE} AS rmse
FROM banded GROUP BY user_band, movie_band
"""
