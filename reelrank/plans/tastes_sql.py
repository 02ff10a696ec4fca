"""DuckDB SQL for the expected results of the genre and tag jobs."""

from reelrank.plans.shared_sql import (
    MOVIE_GENRES_CTE,
    LATEST_RATINGS_CTE,
    VALID_RATINGS_CTE,
    RELEASE_YEAR_TEXT,
)

_DISTINCT_TAGS_CTE = """given AS (
    SELECT DISTINCT user_id, movie_id, lower(trim(tag, ' ')) AS tag FROM tags
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND trim(tags.tag, ' ') <> ''
)"""

GENRE_DECADE_CUBE = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE},
rated AS (
    SELECT user_id, movie_id, rating, coalesce(left({RELEASE_YEAR_TEXT}, 3) || '0s', 'unknown') AS released
    FROM usable JOIN movies USING (movie_id)
),
by_genre AS (SELECT * FROM rated JOIN genres_of_movies USING (movie_id)),
cells AS (
    SELECT 'genre_decade' AS level, genre, released AS decade, user_id, movie_id, rating FROM by_genre
    UNION ALL SELECT 'genre', genre, 'all', user_id, movie_id, rating FROM by_genre
    UNION ALL SELECT 'decade', 'all', released, user_id, movie_id, rating FROM rated
    UNION ALL SELECT 'total', 'all', 'all', user_id, movie_id, rating FROM rated
)
SELECT level, genre, decade, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM cells GROUP BY level, genre, decade
"""

TOP_RATED_PER_GENRE = f"""
WITH {LATEST_RATINGS_CTE}, {MOVIE_GENRES_CTE},
means AS (SELECT movie_id, count(*) AS n_raters, sum(rating) / count(*) AS mean_rating FROM newest GROUP BY movie_id)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, n_raters DESC, movie_id) AS INTEGER)
           AS rank,
       movie_id, title, n_raters, mean_rating
FROM means JOIN movies USING (movie_id) JOIN genres_of_movies USING (movie_id)
WHERE n_raters >= 20 QUALIFY rank <= 10
"""

USER_GENRE_PROFILES = f"""
WITH {VALID_RATINGS_CTE}, {MOVIE_GENRES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_all FROM usable)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating, count(*) / n_all AS share
FROM counted JOIN genres_of_movies USING (movie_id) GROUP BY user_id, genre, n_all
"""

TOP_TAGS = f"""
WITH {_DISTINCT_TAGS_CTE}
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, tag) AS INTEGER) AS rank,
       tag, count(*) AS n_users
FROM given GROUP BY movie_id, tag QUALIFY rank <= 5
"""

TAG_RATINGS = f"""
WITH {_DISTINCT_TAGS_CTE}, {LATEST_RATINGS_CTE}
SELECT tag, count(*) AS n_pairs, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM given LEFT JOIN newest USING (user_id, movie_id) GROUP BY tag
"""
