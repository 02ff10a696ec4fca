"""DuckDB reference queries for the catalog jobs."""

from reelrank.plans.shared_sql import (
    MOVIE_VECTORS,
    VALID_RATINGS_CTE,
    RELEASE_YEAR_TEXT,
)

UNRATED_TITLES = (
    "SELECT DISTINCT title, genres FROM movies ANTI JOIN ratings USING (movie_id)"
)

GENRE_ENTRIES = """
SELECT movie_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS position, unnest(pieces) AS genre
FROM (SELECT movie_id, string_split(genres, '|') AS pieces FROM movies)
"""

GENRE_COUNTS = f"""
SELECT genre, count(*) AS n_movies, CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS position
FROM ({GENRE_ENTRIES}) GROUP BY genre
"""

CATALOG_COUNTS = f"""
SELECT count(DISTINCT user_id) AS n_users,
       (SELECT count(*) FROM movies) AS n_movies,
       count(DISTINCT movie_id) AS n_rated_movies,
       (SELECT count(*) FROM movies ANTI JOIN ratings USING (movie_id)) AS n_unrated_movies,
       (SELECT count(*) FROM ({UNRATED_TITLES})) AS n_unrated_titles,
       (SELECT count(*) FROM ({GENRE_COUNTS})) AS n_genres
FROM ratings
"""

EXAMPLE_MOVIE_DETAILS = f"""
WITH {MOVIE_VECTORS}
SELECT movie_id, title, genres, features FROM movies FULL JOIN movie_vectors USING (movie_id)
WHERE movie_id IN (390, 471)
"""

MOVIE_PROFILES = f"""
WITH {VALID_RATINGS_CTE},
rated AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating, median(rating) AS median_rating
    FROM usable GROUP BY movie_id
),
tagged AS (SELECT movie_id, count(tag) AS n FROM tags GROUP BY movie_id)
SELECT movie_id, title, CAST({RELEASE_YEAR_TEXT} AS INTEGER) AS release_year,
       CASE WHEN regexp_full_match(imdb_id, '[0-9]+') THEN 'tt' || repeat('0', 7 - length(imdb_id)) || imdb_id END
           AS imdb_key,
       tmdb_id, coalesce(rated.n, 0) AS n_ratings, mean_rating, median_rating, coalesce(tagged.n, 0) AS n_tags
FROM movies LEFT JOIN links USING (movie_id) LEFT JOIN rated USING (movie_id) LEFT JOIN tagged USING (movie_id)
"""
