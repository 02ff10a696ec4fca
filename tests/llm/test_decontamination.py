from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries
from reelrank.llm.decontamination import remove_contaminated_spans, find_contamination
from reelrank.llm.fm_index import FmIndex, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    reference_contamination,
    get_physical_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

SYMBOLS = st.integers(1, 3)
PASSAGE = generate_text("passage", 30)
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE.upper()),
    (2, "Über-All 42"),
    (2, "la " * 20),
    (None, "no id"),
    (5, None),
    (6, "?"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"é😀 {PASSAGE.replace(' ', ', ')}! Tail",
    " ".join(PASSAGE.split()[:12]),
    " ".join(PASSAGE.split()[12:24]),
    "Über all... 42; über all 42, NO ID",
    "la " * 30_000,
    f"{generate_text(1, 247)} {' '.join(PASSAGE.split()[:13])}",
    f"{generate_text(1, 248)} {' '.join(PASSAGE.split()[:13])}",
    f"{generate_text(2, 60_000)} {PASSAGE}",
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@given(
    st.lists(SYMBOLS, min_size=1),
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=5), min_size=1),
)
@settings(deadline=None)
def test_fm_index_finds_all_occurrences(text, patterns):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    symbols = np.array(
        [symbol if symbol in text else -1 for pattern in patterns for symbol in pattern]
    )
    lengths = np.array([len(pattern) for pattern in patterns])
    matches = FmIndex(np.array(text)).find(symbols, lengths.cumsum(), lengths)
    positions = range(len(text))
    expected = [
        (n, pos)
        for n, pattern in enumerate(patterns)
        for pos in positions
        if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rows = collect_sorted(
        find_contamination(
            create_documents_df(spark, TEXTS), create_benchmark_df(spark), **sizes
        )
    )
    for row, (words, hits, item_ids) in zip(
        rows, reference_contamination(TEXTS, BENCHMARK_ITEMS), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hits),
            item_ids,
        )
        assert row.contaminated == (bool(hits) and 20 * len(hits) >= len(words))
        assert [span.start for span in row.spans] == [
            words[n].start() for n in sorted(hits) if n - 1 not in hits
        ]
        assert [span.end for span in row.spans] == [
            words[n].end() for n in sorted(hits) if n + 1 not in hits
        ]
    assert [row.contaminated for row in rows[-3:]] == [True, False, False]


def test_removes_contaminated_spans(spark):
    docs_df = create_documents_df(spark, [None, "clean", f"é😀 {PASSAGE}! Yes, no id."])
    cleaned_df = remove_contaminated_spans(
        find_contamination(docs_df, create_benchmark_df(spark)), replacement="…"
    )
    assert [row.text for row in collect_sorted(cleaned_df)] == [
        None,
        "clean",
        "é😀 …! Yes, ….",
    ]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = spark.createDataFrame(
        [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE)], "doc_id long, text string"
    )
    rows = find_contamination(
        with_conflicting_columns(docs_df, "n_hit", "spans", "item_ids"),
        create_benchmark_df(spark),
    ).collect()
    actual = [(row.n_hit, row.item_ids, row["_RECORD"], row["a.b"]) for row in rows]
    assert actual == [(30, ["10", "9"], "extra", {1: 2})] * 3


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).count()
        == 0
    )
    (row,) = find_contamination(
        create_documents_df(spark, [PASSAGE]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (30, 0, False)


def test_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_physical_plan(
        find_contamination(
            create_documents_df(spark, ["a"]), create_benchmark_df(spark)
        ).filter("not contaminated")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_benchmark_contamination_matches_brute_force(spark, sample_dir):
    texts = [row["text"] for row in read_stored_rows(sample_dir, "documents")]
    items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(sample_dir, "benchmark")
    ]
    rows = collect_sorted(queries.benchmark_contamination(spark, sample_dir))
    assert [row[1:5] for row in rows] == [
        (
            len(words),
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
        )
        for words, hits, item_ids in reference_contamination(texts, items)
    ]
    assert any(row.contaminated for row in rows)
