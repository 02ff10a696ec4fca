"""Brute-force DuckDB reference queries for the recommendation jobs. Suitable for small tables only."""

from reelrank.plans.shared_sql import (
    COSINE,
    DOT,
    REQUEST_RECOMMENDATIONS,
    MOVIE_VECTORS,
    VALID_RATINGS_CTE,
    USER_VECTORS,
    build_top_k_sql,
)

_PREDICTIONS_CTE = f"""{USER_VECTORS}, {MOVIE_VECTORS},
predictions AS (SELECT user_id, movie_id, round({DOT}, 9) AS score FROM user_vectors q, movie_vectors c),
unseen AS (SELECT * FROM predictions ANTI JOIN ratings USING (user_id, movie_id))"""

TOP_MOVIES_PER_USER = f"""
WITH {_PREDICTIONS_CTE}
SELECT user_id, rank, movie_id, score, title
FROM ({build_top_k_sql("FROM predictions", "user_id")}) LEFT JOIN movies USING (movie_id)
"""

TOP_MOVIES_PER_REQUEST = f"""
WITH {USER_VECTORS}, {MOVIE_VECTORS}
SELECT request_id, rank, user_id, movie_id, score, title
FROM ({REQUEST_RECOMMENDATIONS}) LEFT JOIN movies USING (movie_id)
"""

TOP_UNSEEN_MOVIES = f"""
WITH {_PREDICTIONS_CTE}
SELECT user_id, rank, movie_id, score, title FROM ({build_top_k_sql("FROM unseen JOIN movies USING (movie_id)", "user_id")})
"""

TOP_USERS_PER_MOVIE = f"""
WITH {_PREDICTIONS_CTE}
SELECT movie_id, rank, user_id, score FROM ({build_top_k_sql("FROM unseen", "movie_id", "score DESC, user_id")})
"""

EXPOSURE = f"""
WITH lists AS ({TOP_MOVIES_PER_USER})
SELECT movie_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, avg(rank) AS mean_rank,
       (SELECT count(*) FROM ratings WHERE ratings.movie_id = movies.movie_id) AS n_ratings
FROM movies LEFT JOIN lists USING (movie_id) GROUP BY movie_id
"""

MOST_RATED_FOR_COLD_USERS = f"""
WITH {USER_VECTORS},
cold AS (SELECT user_id FROM ratings UNION SELECT user_id FROM requests EXCEPT SELECT user_id FROM user_vectors),
chart AS (
    SELECT movie_id, title, count(DISTINCT user_id) AS score FROM ratings JOIN movies USING (movie_id) GROUP BY ALL
),
offers AS (SELECT * FROM cold, chart WHERE user_id IS NOT NULL AND score > 0)
SELECT user_id, rank, movie_id, score AS n_raters, title
FROM ({build_top_k_sql("FROM offers ANTI JOIN ratings USING (user_id, movie_id)", "user_id")})
"""

SIMILAR_TO_FAVOURITES = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_VECTORS},
favourites AS (
    SELECT user_id, movie_id AS liked_id, v, length FROM usable JOIN movie_vectors USING (movie_id) WHERE length > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, rated_sec DESC NULLS LAST, movie_id) = 1
),
offers AS (SELECT user_id, liked_id, movie_id, round({COSINE}, 9) AS score FROM favourites q, movie_vectors c)
SELECT user_id, rank, liked_id, movie_id, score
FROM ({build_top_k_sql("FROM offers ANTI JOIN ratings USING (user_id, movie_id)", "user_id")})
"""
