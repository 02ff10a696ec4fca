"""Benchmark contamination detection for training documents, using one FM-index per corpus shard.

Each task splits its documents into shards and builds a word-level index of each. It runs a backward search for every
benchmark phrase, locates the occurrences and merges them into spans. The corpus is never shuffled, so no source or
passage can cause data skew. The benchmark is broadcast in size-bounded blocks, with one pass over the corpus per block.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.buffers import (
    WordBatch,
    to_byte_buffer,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    build_word_alphabet,
)
from reelrank.llm.columns import (
    clean_text,
    apply_arrow_udf,
    replace_spans,
    expand_struct,
)
from reelrank.llm.fm_index import FmIndex
from reelrank.sources.scratch import materialize

_ALPHABET = build_word_alphabet(string.ascii_lowercase + string.digits)
_SEPARATOR, _FIRST_WORD = 1, 2
_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


class BenchmarkPhrases(NamedTuple):
    """Deduplicated phrases (word n-grams) from one benchmark block."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    item_ids: pa.ListArray


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    text: str = "text",
    phrase_words: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark_df``, which has ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark phrase is an
    n-gram of ``phrase_words`` words from an item, or the whole item if it is shorter. A word is a hit if it falls
    within an occurrence of a phrase. The following columns are added, replacing any with the same names:

    - ``n_words`` and ``n_hit``: the total word count and the number of hits;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``spans``: maximal runs of hits, as code point offsets (``start``, exclusive ``end``) and as word ranges;
    - ``contaminated``: true if there is at least one hit and at least ``min_percent`` percent of the words are hits.

    Null or empty text has no words, and texts are never truncated. Each row is processed independently of its other
    columns, so duplicate rows are preserved. Item ids are deduplicated; an item with a null id produces hits but is
    omitted from ``item_ids``. An empty benchmark produces no hits, and an empty ``docs_df`` gives an empty result.
    """
    if phrase_words < 1:
        raise ValueError("phrase_words must be at least 1")
    result_df = docs_df.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "spans": F.array().cast(_SPANS_TYPE),
        }
    )
    for block_index, items in enumerate(_blocks(benchmark_df, block_bytes)):
        result_df = _match_benchmark_block(
            materialize(result_df) if block_index else result_df,
            text,
            _build_phrases(items, phrase_words),
            shard_bytes,
        )
    n_hit = F.col("n_hit")
    return result_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def remove_contaminated_spans(
    annotated_df: DataFrame, *, text: str = "text", replacement: str = ""
) -> DataFrame:
    """Replace the spans found by `find_contamination` with ``replacement``. Null text remains null."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return {
            "rest": [
                replace_spans(doc_text, doc_spans, replacement)
                for doc_text, doc_spans in pairs
            ]
        }

    has_hits = F.col("n_hit") > 0
    decontaminated = apply_arrow_udf(
        remove_spans,
        "rest string",
        F.when(has_hits, clean_text(text)).otherwise(""),
        F.col("spans"),
    )["rest"]
    return annotated_df.withColumn(
        text, F.when(has_hits, decontaminated).otherwise(F.col(text))
    )


def _blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[list]:
    """Yield benchmark items in at least one block. Only a block holding a single item can exceed ``block_bytes``."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), clean_text("text").alias("text")
    )
    block, block_size = [], 0
    for item in items_df.toLocalIterator():
        item_size = len(f"{item.item_id} {item.text}".encode())
        if block and block_size + item_size > block_bytes:
            yield block
            block, block_size = [], 0
        block.append(item)
        block_size += item_size
    yield block


def _build_phrases(items: list, phrase_words: int) -> BenchmarkPhrases:
    words = split_words(pa.array([item.text for item in items], pa.string()), _ALPHABET)
    dict_encoded = words.values.dictionary_encode()
    symbols = dict_encoded.indices.to_numpy()
    item_lengths = np.diff(words.text_offsets)
    lengths = np.minimum(item_lengths, phrase_words)
    phrase_counts = np.where(lengths > 0, item_lengths - lengths + 1, 0)
    starts = concat_ranges(words.text_offsets[:-1], phrase_counts)
    lengths = np.repeat(lengths, phrase_counts)

    # Deduplicate phrases by refining their ids one word at a time, so that each is searched and located only once.
    phrase_ids = lengths
    for position in range(phrase_words):
        word_ids = symbols[starts + np.minimum(position, lengths - 1)]
        _, first_indices, phrase_ids = np.unique(
            phrase_ids << 32 | word_ids, return_index=True, return_inverse=True
        )
    phrase_item_keys = np.unique(
        phrase_ids << 32 | np.repeat(np.arange(len(items)), phrase_counts)
    )
    item_ids = pa.array([item.item_id for item in items], pa.string()).take(
        phrase_item_keys & 0xFFFFFFFF
    )
    item_ids = build_list_array(
        item_ids, lengths_to_offsets(np.bincount(phrase_item_keys >> 32))
    )
    return BenchmarkPhrases(
        dict_encoded.dictionary,
        symbols,
        (starts + lengths)[first_indices],
        lengths[first_indices],
        item_ids,
    )


def _match_benchmark_block(
    docs_df: DataFrame, text: str, phrases: BenchmarkPhrases, shard_bytes: int
) -> DataFrame:
    broadcast_phrases = docs_df.sparkSession.sparkContext.broadcast(tuple(phrases))

    def search_shard(
        texts: pa.Array, prev_item_ids: pa.Array, prev_spans: pa.Array
    ) -> dict:
        words = split_words(texts, _ALPHABET)
        block = BenchmarkPhrases(*broadcast_phrases.value)
        phrase_ids, doc_indices, word_offsets = _find_occurrences(words, block)
        hit_mask = _build_coverage_mask(
            words, doc_indices, word_offsets, block.lengths[phrase_ids]
        )
        prev_ranges = (
            prev_spans.flatten().field(name).to_numpy()
            for name in ("first_word", "n_words")
        )
        hit_mask |= _build_coverage_mask(
            words, pc.list_parent_indices(prev_spans).to_numpy(), *prev_ranges
        )
        return {
            "n_words": np.diff(words.text_offsets),
            "n_hit": np.diff(lengths_to_offsets(hit_mask)[words.text_offsets]),
            "item_ids": _collect_item_ids(
                prev_item_ids, doc_indices, phrase_ids, block.item_ids
            ),
            "spans": _build_hit_spans(texts, words, hit_mask),
        }

    input_cols = clean_text(text), F.col("item_ids"), F.col("spans")
    return expand_struct(
        docs_df,
        apply_arrow_udf(
            search_shard, _CONTAMINATION_SCHEMA, *input_cols, portion_bytes=shard_bytes
        ),
    )


def _find_occurrences(
    words: WordBatch, phrases: BenchmarkPhrases
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase id, document index and word offset within that document of each occurrence in a shard."""
    dict_encoded = words.values.dictionary_encode()
    index = FmIndex(
        np.insert(
            dict_encoded.indices.to_numpy() + _FIRST_WORD,
            words.text_offsets[1:],
            _SEPARATOR,
        )
    )
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, dict_encoded.dictionary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    phrase_ids, positions = index.find(
        symbols[phrases.words], phrases.ends, phrases.lengths
    )
    doc_starts = words.text_offsets + np.arange(len(words.text_offsets))
    doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
    return phrase_ids, doc_indices, positions - doc_starts[doc_indices]


def _build_coverage_mask(
    words: WordBatch,
    doc_indices: np.ndarray,
    word_offsets: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask of the words in a shard that fall within any of the given word ranges."""
    starts = words.text_offsets[doc_indices] + word_offsets
    size = len(words.starts) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + lengths, minlength=size)
        )[:-1]
        > 0
    )


def _collect_item_ids(
    prev_item_ids: pa.Array,
    doc_indices: np.ndarray,
    phrase_ids: np.ndarray,
    item_ids: pa.ListArray,
) -> list[list[str]]:
    item_ids_by_doc = prev_item_ids.to_pylist()
    doc_phrase_keys = np.unique(doc_indices << 32 | phrase_ids)
    matched_docs, group_starts = np.unique(doc_phrase_keys >> 32, return_index=True)
    for doc_index, doc_phrase_ids in zip(
        matched_docs, np.split(doc_phrase_keys & 0xFFFFFFFF, group_starts[1:])
    ):
        new_item_ids = (
            item_ids.take(doc_phrase_ids).flatten().unique().drop_null().to_pylist()
        )
        item_ids_by_doc[doc_index] = sorted(
            {*item_ids_by_doc[doc_index], *new_item_ids}
        )
    return item_ids_by_doc


def _build_hit_spans(
    texts: pa.Array, words: WordBatch, hit_mask: np.ndarray
) -> pa.ListArray:
    """Merge consecutive hits in each text into maximal spans."""
    continues_span = np.zeros(len(hit_mask) + 1, bool)
    continues_span[1:-1] = hit_mask[1:] & hit_mask[:-1]
    continues_span[words.text_offsets] = False
    first_words = np.flatnonzero(hit_mask & ~continues_span[:-1])
    last_words = np.flatnonzero(hit_mask & ~continues_span[1:])
    doc_indices = np.searchsorted(words.text_offsets, first_words, side="right") - 1

    data, text_starts = to_byte_buffer(texts)
    byte_offsets = np.stack(
        [text_starts[doc_indices], words.starts[first_words], words.ends[last_words]]
    )
    doc_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
    fields = [
        starts - doc_starts,
        ends - doc_starts,
        first_words - words.text_offsets[doc_indices],
        last_words - first_words + 1,
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "n_words"]
    )
    return build_list_array(spans, np.searchsorted(first_words, words.text_offsets))
