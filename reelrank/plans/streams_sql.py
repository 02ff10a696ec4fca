"""DuckDB SQL for the expected state of the streaming tables once all input has been processed."""

from reelrank.plans.loading_sql import TYPED_RATINGS
from reelrank.plans.shared_sql import (
    COSINE,
    DATED_RATINGS_CTE,
    REQUEST_RECOMMENDATIONS,
    MOVIE_VECTORS,
    LATEST_RATINGS_CTE,
    RMSE,
    VALID_RATINGS_CTE,
    USER_VECTORS,
    build_similar_movies_sql,
    build_scored_cte,
)

DISTINCT_DELIVERED_RATINGS = f"SELECT DISTINCT * FROM ({TYPED_RATINGS})"

MOVIE_STATS = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_sec) AS last_rated_sec
FROM usable GROUP BY movie_id
"""

LATEST_RATINGS = (
    f"WITH {LATEST_RATINGS_CTE} SELECT user_id, movie_id, rating, rated_sec FROM newest"
)

DAILY_ERROR = f"""
WITH {DATED_RATINGS_CTE}, {build_scored_cte("dated")}
SELECT day, count(prediction) AS n_scored, count(*) - count(prediction) AS n_dropped, {RMSE} AS rmse
FROM scored GROUP BY day
"""

REQUEST_RESULTS = f"""
WITH {USER_VECTORS}, {MOVIE_VECTORS}
SELECT request_id, 'for_you' AS kind, rank, movie_id, score FROM ({REQUEST_RECOMMENDATIONS})
UNION ALL SELECT request_id, 'similar', rank, movie_id, score FROM ({build_similar_movies_sql(COSINE, "DESC")})
"""
