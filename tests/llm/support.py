"""Edge-case inputs that every operator must handle, and naive reference implementations of the operators."""

import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "a"]
EDGE_CASE_TEXTS += [
    "İstanbul ΣΟΦΟΣ ǅ ﬁn",
    "e\u0301\u00a0 \u2003x\x00y\x1c",
    "日本語 😀😀",
    None,
    "a",
]


def generate_text(seed, num_words, vocab_size=2_000):
    """Generate random synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_documents_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with output or internal columns, plus a map column with a dotted name."""
    extra_cols = {
        name.upper(): F.lit("extra")
        for name in (*names, "_record", "_salt", "node", "id", "doc")
    }
    return df.withColumns(extra_cols | {"a.b": F.create_map(F.lit(1), F.lit(2))})


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key] or 0))


def read_stored_rows(directory, table_name):
    """Read a Parquet table as a list of dicts, sorted by its first column."""
    table = pq.read_table(Path(directory) / f"{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(nodes, edges):
    neighbours, labels = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_clusters(fingerprints, max_distance=4):
    indexed = list(enumerate(fingerprints))
    edges = [
        (i, j)
        for i, a in indexed
        for j, b in indexed[:i]
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    labels = reference_connected_components(range(len(indexed)), edges)
    return [labels[index] for index, _ in indexed]


def reference_contamination(texts, items, ngram_size=13):
    """For each text, yield its word regex matches, contaminated word positions and sorted matching item IDs."""

    def find_words(text):
        lowered = (text or "").encode().lower().decode()
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in find_words(text)]
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = {len(ngram) for ngram in ids_by_ngram}
    for text in texts:
        word_matches = find_words(text)
        words, hit_positions, item_ids = (
            [match[0] for match in word_matches],
            set(),
            set(),
        )
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield word_matches, hit_positions, sorted(
            str(item_id) for item_id in item_ids - {None}
        )
