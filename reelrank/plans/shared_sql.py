"""DuckDB SQL fragments shared by the reference queries."""

IS_VALID_RATING = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
RMSE = "sqrt(avg(pow(rating - prediction, 2)))"
RELEASE_YEAR_TEXT = (
    r"nullif(regexp_extract(rtrim(title, ' '), '\(([0-9]{4})\)$', 1), '')"
)

VALID_RATINGS_CTE = f"usable AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {IS_VALID_RATING})"

LATEST_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
newest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_sec DESC NULLS LAST, rating DESC) = 1
)"""

DATED_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
dated AS (
    SELECT *, DATE '1970-01-01' + CAST(rated_sec // 86400 AS INTEGER) AS day
    FROM usable WHERE rated_sec BETWEEN 0 AND 9999999999
)"""

SPLIT_CTE = f"""{VALID_RATINGS_CTE},
mixed AS (SELECT *, (1000003 * user_id::HUGEINT + 7919 * movie_id::HUGEINT + 1234) % 2147483647 AS h FROM usable),
split AS (
    SELECT user_id, movie_id, rating, h * h % 2147483647 % 100 < 80 AS is_train,
           CASE WHEN is_train THEN CAST(h * h % 2147483647 % 3 AS INTEGER) END AS fold
    FROM mixed
)"""

MOVIE_GENRES_CTE = """genres_of_movies AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''
)"""


def _vectors(entity: str) -> str:
    return f"""{entity}_vectors AS (
    SELECT {entity}_id, features, features::DOUBLE[] AS v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS length
    FROM {entity}_factors WHERE len(features) = 15 AND len(list_filter(features, lambda x: isfinite(x))) = 15
)"""


USER_VECTORS = _vectors("user")
MOVIE_VECTORS = _vectors("movie")


def total(term: str, dims: int = 15) -> str:
    """Build a SQL expression that sums ``term`` over the dimensions, replacing ``[i]`` with each 1-based index."""
    return (
        "("
        + " + ".join(term.replace("[i]", f"[{i}]") for i in range(1, dims + 1))
        + ")"
    )


# Similarity and distance measures between a query vector q and a candidate vector c.
DOT = total("q.v[i] * c.v[i]")
COSINE = f"{DOT} / nullif(q.length * c.length, 0)"
EUCLIDEAN = f"sqrt{total('pow(q.v[i] - c.v[i], 2)')}"


def build_scored_cte(ratings_table: str) -> str:
    """Build CTEs that add the stored model's prediction to each rating, or null if either vector is missing."""
    return f"""{USER_VECTORS}, {MOVIE_VECTORS},
scored AS (
    SELECT r.*, {DOT} AS prediction
    FROM {ratings_table} r LEFT JOIN user_vectors q USING (user_id) LEFT JOIN movie_vectors c USING (movie_id)
)"""


def build_top_k_sql(
    pairs_sql: str,
    partition_by: str,
    order_by: str = "score DESC, movie_id",
    count: str = "10",
) -> str:
    """Build a query that ranks scored pairs and keeps the top ``count`` rows per partition."""
    return f"""
SELECT *, CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS rank
FROM ({pairs_sql}) WHERE score IS NOT NULL QUALIFY rank <= {count}"""


REQUEST_RECOMMENDATIONS = build_top_k_sql(
    f"""SELECT request_id, topn, user_id, c.movie_id, round({DOT}, 9) AS score
    FROM requests JOIN user_vectors q USING (user_id), movie_vectors c""",
    "request_id",
    count="coalesce(topn, 10)",
)


def build_similar_movies_sql(measure: str, direction: str) -> str:
    """Build a query for each request's most similar movies by ``measure``, excluding the query movie."""
    pairs_sql = f"""SELECT request_id, topn, q.movie_id AS query_id, c.movie_id, round({measure}, 9) AS score
    FROM requests JOIN movie_vectors q USING (movie_id) JOIN movie_vectors c ON c.movie_id <> q.movie_id"""
    return build_top_k_sql(
        pairs_sql, "request_id", f"score {direction}, movie_id", "coalesce(topn, 10)"
    )


def _lines(table: str, *columns: str) -> str:
    """Build a subquery that parses raw CSV lines into unquoted fields, dropping those with a bad field count or quoting."""
    record_pattern = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(columns))
    raw_fields = ", ".join(
        f"regexp_extract(line, '^{record_pattern}$', {n}) AS f{n}"
        for n in range(1, len(columns) + 1)
    )
    unquoted_fields = ", ".join(
        f"""nullif(CASE WHEN f{n} LIKE '"%' THEN replace(f{n}[2:-2], '""', '"') ELSE f{n} END, '') AS {column}"""
        for n, column in enumerate(columns, start=1)
    )
    return f"""(SELECT line_id, file_name, {unquoted_fields} FROM (
        SELECT *, {raw_fields} FROM {table}_csv WHERE line_no <> 1 AND regexp_full_match(line, '{record_pattern}')))"""


def _matches_digits(field: str, max_digits: int = 18) -> str:
    return f"regexp_full_match({field}, '[0-9]{{1,{max_digits}}}')"


ACCEPTED_RATINGS_CTE = rf"""accepted_ratings AS (
    SELECT line_id, file_name, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(m AS BIGINT) AS movie_id,
           TRY_CAST(r AS DOUBLE) AS rating, TRY_CAST(t AS BIGINT) AS rated_sec
    FROM {_lines("ratings", "u", "m", "r", "t")}
    WHERE {_matches_digits("u")} AND {_matches_digits("m")} AND {_matches_digits("t", 10)}
      AND regexp_full_match(r, '[0-9]+(\.[0-9]+)?') AND {IS_VALID_RATING}
)"""

ACCEPTED_MOVIES_CTE = f"""accepted_movies AS (
    SELECT line_id, file_name, TRY_CAST(m AS BIGINT) AS movie_id, title, genres
    FROM {_lines("movies", "m", "title", "genres")} WHERE {_matches_digits("m")}
)"""

ACCEPTED_TAGS_CTE = f"""accepted_tags AS (
    SELECT line_id, file_name, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(m AS BIGINT) AS movie_id, tag,
           TRY_CAST(t AS BIGINT) AS tagged_sec
    FROM {_lines("tags", "u", "m", "tag", "t")} WHERE {_matches_digits("u")} AND {_matches_digits("m")} AND {_matches_digits("t", 10)}
)"""

ACCEPTED_LINKS_CTE = f"""accepted_links AS (
    SELECT line_id, file_name, TRY_CAST(m AS BIGINT) AS movie_id, imdb_id, TRY_CAST(t AS BIGINT) AS tmdb_id
    FROM {_lines("links", "m", "imdb_id", "t")}
    WHERE {_matches_digits("m")} AND coalesce({_matches_digits("imdb_id")}, true) AND coalesce({_matches_digits("t")}, true)
)"""
