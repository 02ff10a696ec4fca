"""Exhaustive tests of the line parser and the CSV round trip on short strings of special characters.

All test data is synthetic.
"""

from itertools import product

import pytest

from reelrank.sources.csv_lines import ACCEPTED, parse_lines
from reelrank.sources.csv_tables import read_csv_table, write_csv_table
from tests.support import (
    make_arrow_table,
    make_landing_rows,
    collect_sorted_rows,
    override_spark_conf,
)


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def get_csv_encodings(text):
    """Return the valid encodings of ``text`` as a single CSV field."""
    quoted = '"' + text.replace('"', '""') + '"'
    return [quoted] if set(text) & set('",') else [quoted, text]


def test_parser_accepts_exactly_the_valid_three_field_lines(spark):
    alphabet, max_length = '",a \\', 6
    fields = [
        (encoded, text or None)
        for text in generate_strings(alphabet, max_length - 1)
        for encoded in get_csv_encodings(text)
    ]
    fields = [field for field in fields if len(field[0]) < max_length]
    expected_by_suffix = {
        f"{a},{b}": (title, genres)
        for (a, title), (b, genres) in product(fields, repeat=2)
    }
    suffixes = generate_strings(alphabet, max_length)
    landing_rows = make_landing_rows(
        all=[
            "header",
            *(f"{movie_id},{suffix}" for movie_id, suffix in enumerate(suffixes)),
        ]
    )

    parsed_df = parse_lines(
        spark.createDataFrame(make_arrow_table("movies_csv", landing_rows)), "movies"
    )

    accepted_rows = collect_sorted_rows(
        parsed_df.filter(parsed_df.status == ACCEPTED).select(
            "movie_id", "title", "genres"
        )
    )
    assert accepted_rows == [
        (movie_id, *expected_by_suffix[suffix])
        for movie_id, suffix in enumerate(suffixes)
        if suffix in expected_by_suffix
    ]


@pytest.mark.parametrize("line_breaks", ["\n\r", ""])
def test_csv_round_trip_is_lossless_and_splittable_unless_multiline(
    spark, out_dir, line_breaks
):
    values = [None, *generate_strings('",\\ a#\t\0\ufeff\u2028' + line_breaks, 4)]
    rows = [(i, text, values[-i]) for i, text in enumerate(values)]
    write_csv_table(
        spark.createDataFrame(make_arrow_table("movies", rows)).coalesce(1),
        "movies",
        out_dir,
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        reloaded_df = read_csv_table(spark, "movies", out_dir)
        assert collect_sorted_rows(reloaded_df) == rows
        assert (reloaded_df.rdd.getNumPartitions() == 1) == bool(line_breaks)
