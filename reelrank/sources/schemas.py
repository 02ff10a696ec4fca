"""Schemas of the input tables and their CSV layouts."""

from __future__ import annotations

from typing import NamedTuple


class CsvField(NamedTuple):
    """A column's name, type and CSV header, and the regex that its raw value must match on ingestion."""

    name: str
    type: str
    header: str
    pattern: str | None = None


_ID_PATTERN = "[0-9]{1,18}"
_OPTIONAL_ID_PATTERN = "[0-9]{0,18}"
_EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"
_RATING_PATTERN = r"0*(?:0\.50*|[1-4](?:\.[05]0*)?|5(?:\.0+)?)"

# The four core tables of a dataset, with the columns and headers of their published CSV files.
CSV_LAYOUTS = {
    "ratings": (
        CsvField("user_id", "bigint", "userId", _ID_PATTERN),
        CsvField("movie_id", "bigint", "movieId", _ID_PATTERN),
        CsvField("rating", "double", "rating", _RATING_PATTERN),
        CsvField("rated_sec", "bigint", "timestamp", _EPOCH_SECONDS_PATTERN),
    ),
    "movies": (
        CsvField("movie_id", "bigint", "movieId", _ID_PATTERN),
        CsvField("title", "string", "title"),
        CsvField("genres", "string", "genres"),
    ),
    "tags": (
        CsvField("user_id", "bigint", "userId", _ID_PATTERN),
        CsvField("movie_id", "bigint", "movieId", _ID_PATTERN),
        CsvField("tag", "string", "tag"),
        CsvField("tagged_sec", "bigint", "timestamp", _EPOCH_SECONDS_PATTERN),
    ),
    "links": (
        CsvField("movie_id", "bigint", "movieId", _ID_PATTERN),
        CsvField("imdb_id", "string", "imdbId", _OPTIONAL_ID_PATTERN),
        CsvField("tmdb_id", "bigint", "tmdbId", _OPTIONAL_ID_PATTERN),
    ),
}
CORE_TABLES = tuple(CSV_LAYOUTS)

# Maps each epoch-seconds column to the name of its timestamp column in loaded tables.
TIME_COLUMNS = {"rated_sec": "rated_at", "tagged_sec": "tagged_at"}

SCHEMAS = {
    **{
        table: ", ".join(f"{f.name} {f.type}" for f in fields)
        for table, fields in CSV_LAYOUTS.items()
    },
    **{
        f"{table}_csv": "line_id bigint, file_name string, line_no int, line string"
        for table in CORE_TABLES
    },
    "movie_factors": "movie_id bigint, features array<float>",
    "user_factors": "user_id bigint, features array<float>",
    "requests": "request_id bigint, user_id bigint, movie_id bigint, topn int",
}
