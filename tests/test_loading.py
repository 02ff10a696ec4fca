"""Tests for loading, merging and exporting: raw files, quarantine, restarts and incremental loads.

The malformed records are synthetic test data.
"""

import csv
import gzip

import pytest

from reelrank.plans import catalog, exploration
from reelrank.sources.dataset import Dataset
from tests.support import collect_sorted_rows

RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title,genres"


def test_jobs_run_directly_on_csv_directory(spark, tmp_path):
    (tmp_path / "movies.csv").write_bytes(
        f'{MOVIES_HEADER}\r\n1,A,Drama\r\n2,"The ""B""",War\r\n'.encode()
    )
    (tmp_path / "ratings.csv").write_bytes(
        f"{RATINGS_HEADER}\r\n1,1,4.0,10\r\n2,1,0.5,20\r\n".encode()
    )
    assert collect_sorted_rows(catalog.unrated_movies(spark, str(tmp_path))) == [
        ('The "B"', "War")
    ]
    assert collect_sorted_rows(exploration.explore_ratings(spark, str(tmp_path))) == [
        (1, 2, 0, 1)
    ]
    with pytest.raises(FileNotFoundError, match="tags"):
        Dataset(spark, tmp_path)["tags"]
