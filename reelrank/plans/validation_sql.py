"""DuckDB SQL for the expected results of the validation jobs."""

from reelrank.plans.shared_sql import RMSE, SPLIT_CTE

SPLIT_BY_KEY = f"WITH {SPLIT_CTE} SELECT * FROM split"

_SCOPES = {"test": ("is_train", "NOT is_train")} | {
    f"fold{fold}": (f"fold <> {fold}", f"fold = {fold}") for fold in range(3)
}

COLD_START_COUNTS = f"WITH {SPLIT_CTE}" + "UNION ALL".join(f"""
SELECT '{scope}' AS scope, (SELECT count(*) FROM split WHERE {train_filter}) AS n_fitted, count(*) AS n_evaluated,
       count(*) FILTER (cold_user) AS n_cold_user, count(*) FILTER (cold_movie) AS n_cold_movie,
       count(*) FILTER (cold_user OR cold_movie) AS n_dropped
FROM (SELECT user_id NOT IN (SELECT user_id FROM split WHERE {train_filter}) AS cold_user,
             movie_id NOT IN (SELECT movie_id FROM split WHERE {train_filter}) AS cold_movie
      FROM split WHERE {eval_filter})
""" for scope, (train_filter, eval_filter) in _SCOPES.items())

_BASELINE_PREDICTORS = {
    "global": "mu",
    "movie": "mu + movie_bias",
    "movie_user": "mu + movie_bias + user_bias",
}

BASELINE_ERRORS = f"""
WITH {SPLIT_CTE},
training AS (SELECT *, avg(rating) OVER () AS mu FROM split WHERE is_train),
movie_biases AS (SELECT movie_id, avg(rating - mu) AS movie_bias FROM training GROUP BY movie_id),
user_biases AS (
    SELECT user_id, mu, avg(rating - mu - movie_bias) AS user_bias
    FROM training JOIN movie_biases USING (movie_id) GROUP BY user_id, mu
),
test AS (SELECT * FROM split JOIN movie_biases USING (movie_id) JOIN user_biases USING (user_id) WHERE NOT is_train)
""" + "UNION ALL".join(
    f"""
SELECT '{method}' AS method, count(*) AS n_scored, {RMSE} AS rmse
FROM (SELECT rating, {prediction} AS prediction FROM test)
""" for method, prediction in _BASELINE_PREDICTORS.items()
)
