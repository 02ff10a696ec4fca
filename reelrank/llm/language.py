"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share the same hash functions and are interleaved,
with one bit per language at each position. ANDing the values at an n-gram's positions therefore gives a bitmask of all
languages that contain it. The predicted language is the one whose bit is set in the most n-gram masks, after
correcting for the expected false positives of that language's filter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.buffers import (
    to_byte_buffer,
    lengths_to_offsets,
    split_words,
    build_word_alphabet,
)
from reelrank.llm.columns import (
    clean_text,
    apply_arrow_udf,
    text_batch_slices,
    expand_struct,
)
from reelrank.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
# Each filter takes 256 KB, so a model is at most 128 MB regardless of corpus size.
MAX_LANGUAGES = 512
_POSITION_BITS, _HASHES = 21, 3
_MAX_NGRAM_LENGTH = 4
_BATCH_BYTES = (
    1 << 20
)  # N-gram hashes and their Bloom positions use many times the memory of the input text.
_ALPHABET = build_word_alphabet(string.ascii_lowercase)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LanguageModel(NamedTuple):
    """Languages in descending order of training text size, and their Bloom filters."""

    languages: list[str]
    planes: np.ndarray  # Bit b of planes[p, position] belongs to language 8p + b.
    false_positive_rates: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    min_share: float = 2e-6,
    min_ratio: float = 0.2,
) -> LanguageModel:
    """Build one Bloom filter per language from the n-gram counts of all labelled rows.

    N-grams are two to four lowercased characters of a word, including its boundary markers. An n-gram is typical of a
    language if its relative frequency there is at least ``min_share``, which bounds the number of n-grams, and at least
    ``min_ratio`` of its highest relative frequency in any language, which filters out quotations and label noise.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time. If no usable rows
    remain, the model has no languages.
    """
    labelled_df = docs.select(
        F.col(label).cast("string").alias("lang"), clean_text(text).alias("text")
    ).dropna()
    counts = labelled_df.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    with scratch_scope():
        counts = materialize(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
        totals = materialize(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        languages = [
            row.lang
            for row in totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
        share = F.col("n") / F.col("total")
        frequent_ngrams = counts.join(F.broadcast(totals), "lang").filter(
            share >= min_share
        )
        with_max_share = frequent_ngrams.withColumn(
            "highest", F.max(share).over(Window.partitionBy("gram"))
        )
        typical_ngrams = with_max_share.filter(
            share >= min_ratio * F.col("highest")
        ).select("lang", "gram")
        filters = dict(
            typical_ngrams.groupBy("lang")
            .applyInArrow(_build_bloom_filter, "lang string, bits binary")
            .collect()
        )

    planes = np.zeros(((len(languages) + 7) // 8, 1 << _POSITION_BITS), np.uint8)
    fp_rates = np.zeros(len(languages))
    for lang_index, language in enumerate(languages):
        bits = np.unpackbits(
            np.frombuffer(filters.get(language, b"\0"), np.uint8), count=planes.shape[1]
        )
        planes[lang_index // 8] |= bits << lang_index % 8
        fp_rates[lang_index] = bits.mean() ** _HASHES
    return LanguageModel(languages, planes, fp_rates)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Return ``docs`` with ``lang_pred``, its ``score`` and ``n_grams``, the number of n-grams scored.

    The score is the fraction of the full text's n-grams that are typical of the language, from 0 to 1. Ties go to the
    language with more training text. Text that is null or has no letters is labelled ``und`` with score 0, as is all
    text if the model has no languages. Predictions depend only on the text column. All rows are preserved, including
    duplicates, and existing columns with these three names are overwritten. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: pa.Array) -> dict:
        languages, planes, fp_rates = broadcast_model.value
        words = split_words(texts, _ALPHABET)
        encoded = words.values.dictionary_encode()
        ngram_hashes, ngram_offsets = _hash_ngrams(encoded.dictionary)

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            return np.diff(
                lengths_to_offsets(per_word[encoded.indices.to_numpy()])[
                    words.text_offsets
                ]
            )

        n_grams = sum_per_text(np.diff(ngram_offsets))
        positions = _bloom_positions(ngram_hashes)
        best_index = np.full(len(texts), len(languages))
        best_score = np.full(len(texts), -1.0)
        for lang_index, fp_rate in enumerate(fp_rates):
            if lang_index % 8 == 0:
                masks = np.bitwise_and.reduce(
                    [planes[lang_index // 8][position] for position in positions]
                )
            hit_counts = sum_per_text(
                np.diff(lengths_to_offsets(masks >> lang_index % 8 & 1)[ngram_offsets])
            )
            score = np.clip(
                (hit_counts / np.maximum(n_grams, 1) - fp_rate) / (1 - fp_rate), 0, 1
            )
            is_better = (score > best_score) & (n_grams > 0)
            best_index[is_better], best_score[is_better] = lang_index, score[is_better]
        predictions = pa.array([*languages, UNDETERMINED]).take(best_index)
        return {
            "lang_pred": predictions,
            "score": np.maximum(best_score, 0),
            "n_grams": n_grams,
        }

    schema = "lang_pred string, score double, n_grams long"
    return expand_struct(
        docs,
        apply_arrow_udf(
            predict_batch, schema, clean_text(text), portion_bytes=_BATCH_BYTES
        ),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for batch_slice in text_batch_slices(texts):
                words, counts = (
                    split_words(texts[batch_slice], _ALPHABET)
                    .values.value_counts()
                    .flatten()
                )
                ngram_hashes, offsets = _hash_ngrams(words)
                ngram_counts = pa.table(
                    {
                        "gram": ngram_hashes,
                        "n": counts.to_numpy().repeat(np.diff(offsets)),
                    }
                )
                totals = ngram_counts.group_by("gram", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                columns = {
                    "lang": pa.repeat(language, len(totals)),
                    "gram": totals["gram"],
                    "n": totals["n_sum"],
                }
                yield from pa.table(columns).to_batches()


def _build_bloom_filter(typical: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _POSITION_BITS, bool)
    bits[np.concatenate(_bloom_positions(typical["gram"].to_numpy()))] = True
    return pa.table(
        {"lang": typical["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all words as a flat array, and each word's offset into it."""
    data, offsets = to_byte_buffer(words)
    code_points = np.frombuffer(
        np.insert(data, offsets, ord(" ")).tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lowercase_table = np.zeros(code_points.max() + 1, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        lowercase_table[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = np.pad(lowercase_table[code_points], (0, _MAX_NGRAM_LENGTH))

    # Zero marks a word boundary. A valid n-gram contains a letter and has zeros only in its first or last position.
    size, is_letter = len(code_points), letters != 0
    hashes = np.empty((size, _MAX_NGRAM_LENGTH - 1), np.uint64)
    is_valid = np.empty((size, _MAX_NGRAM_LENGTH - 1), bool)
    rolling_hash = letters[:size] * _HASH_MULTIPLIER
    within_word = is_letter[:size] | is_letter[1 : size + 1]
    for shift in range(1, _MAX_NGRAM_LENGTH):
        rolling_hash = (
            rolling_hash + letters[shift : size + shift] + shift
        ) * _HASH_MULTIPLIER
        rolling_hash ^= rolling_hash >> 32
        hashes[:, shift - 1], is_valid[:, shift - 1] = rolling_hash, within_word
        within_word = within_word & is_letter[shift : size + shift]
    valid_indices = np.flatnonzero(is_valid)
    word_starts = np.flatnonzero(code_points == ord(" ")) * is_valid.shape[1]
    return hashes.ravel()[valid_indices].view(np.int64), np.searchsorted(
        valid_indices, word_starts
    )


def _bloom_positions(ngram_hashes: np.ndarray) -> list[np.ndarray]:
    return [
        ngram_hashes >> i * _POSITION_BITS & (1 << _POSITION_BITS) - 1
        for i in range(_HASHES)
    ]
