"""Byte-pair encoding and decoding of a text column, with the same results as the ``tokenizers`` library.

Each task splits its texts at guaranteed word boundaries and processes each distinct segment once. Words are then split
at forced boundaries, and the fragments are merged independently and concatenated (`reelrank.llm.bpe_merges`). Only the
library's Unicode normalizer and pre-tokenizer are used. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.bpe_merges import (
    MergeRules,
    build_boundary_table,
    split_at_boundaries,
)
from reelrank.llm.buffers import (
    concat_list_groups,
    from_byte_buffer,
    build_list_array,
    lengths_to_offsets,
)
from reelrank.llm.columns import clean_text, apply_arrow_udf, expand_struct

# Vocabularies store bytes as characters: printable bytes map to themselves, the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_BYTES = {
    0x100 + i: byte for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_FROM_BYTES = {byte: code_point for code_point, byte in _TO_BYTES.items()}
# Pre-tokenizer regex for vocabularies that drop whitespace.
_SPACELESS_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# A segment matching this pattern is a single word that normalization leaves unchanged.
_PLAIN_WORD = "^ ?[a-zß-öø-ÿ]+$"


def read_tokenizer_json(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder``, defaulting to the TOKENIZER_DIR environment variable."""
    with open(
        os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name),
        encoding="utf-8",
    ) as file:
        return file.read()


class BpeTokenizer:
    """Byte-level BPE tokenizer for Arrow arrays, with support for an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        """Build the tokenizer from the JSON contents of a ``tokenizers`` file."""
        config = json.loads(tokenizer_json)
        hf_tokenizer = Tokenizer.from_str(tokenizer_json)
        self._drops_spaces = _validate_tokenizer_config(config)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._joins_bytes = config["decoder"] is not None

        vocab = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        merge_pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        rules = np.array(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
            np.int64,
        )
        byte_ids = [
            [vocab[chr(byte).translate(_FROM_BYTES) + suffix] for byte in range(256)]
            for suffix in ("", word_suffix)
        ]
        tokens = (_token_to_bytes(token.removesuffix(word_suffix)) for token in vocab)
        self._merges = MergeRules(rules.reshape(-1, 3), np.array(byte_ids), tokens)

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = pa.array(
            [content.encode() for content in special_tokens], pa.large_binary()
        )
        self._special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word_ends = _build_word_boundary_table(
            self._drops_spaces
        ) & build_boundary_table(self._specials.to_pylist())

        id_to_bytes = {
            token_id: _token_to_bytes(token) if self._joins_bytes else token.encode()
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> BpeTokenizer:
        """Load a tokenizer from a file located by `read_tokenizer_json`."""
        return cls(read_tokenizer_json(name, folder))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = split_at_boundaries(texts, self._word_ends)
        dict_encoded = segments.dictionary_encode()
        unique_segments = dict_encoded.dictionary.cast(pa.large_string())
        is_plain = pc.match_substring_regex(unique_segments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = pc.ascii_ltrim(
            unique_segments.filter(is_plain), " " if self._drops_spaces else ""
        )
        pretokenized = [
            self._words(segment)
            for segment in unique_segments.filter(~is_plain).to_pylist()
        ]
        pretokenized = pa.array(pretokenized, pa.list_(pa.large_binary()))

        words = pa.concat_arrays(
            [plain_words.cast(pa.large_binary()), pretokenized.values]
        )
        segment_offsets = np.concatenate(
            [
                np.arange(len(plain_words)),
                len(plain_words) + pretokenized.offsets.to_numpy(),
            ]
        )
        encoded = concat_list_groups(self._encode_words(words), segment_offsets)
        encoded_indices = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        return concat_list_groups(
            encoded.take(encoded_indices[dict_encoded.indices.to_numpy()]), text_offsets
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        separator = pa.scalar(b"" if self._joins_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            build_list_array(self._spellings.take(flat_ids[in_vocab]), offsets),
            separator,
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _words(self, segment: str) -> list[bytes]:
        """Normalize and pre-tokenize an arbitrary text segment into words and special tokens."""
        words = []
        for i, part in enumerate(self._special_pattern.split(segment)):
            if i % 2:
                words.append(part.encode())
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        special_indices = pc.index_in(words, self._specials).fill_null(-1).to_numpy()
        encoded = pa.concat_arrays([self._merges.encode(words), self._special_ids])
        return encoded.take(
            np.where(
                special_indices < 0, np.arange(len(words)), len(words) + special_indices
            )
        )


def encode(
    docs_df: DataFrame, tokenizer: BpeTokenizer, *, text: str = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` integer array, replacing any existing column of that name.

    Texts are never truncated. No special tokens are added, but any that appear in the text are mapped to their ids.
    Null or empty text yields no tokens. All rows are preserved, including duplicates; empty input gives empty output.
    """
    token_ids = apply_arrow_udf(
        lambda texts: {"token_ids": tokenizer.encode(texts)},
        "token_ids array<int>",
        clean_text(text),
    )
    return expand_struct(docs_df, token_ids)


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, replacing any existing column of that name.

    If the tokenizer has no decoder, the raw token strings are joined with spaces. Special tokens are included in the
    output, null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    ids_col = F.col(token_ids).cast("array<long>")
    return expand_struct(
        df,
        apply_arrow_udf(
            lambda id_lists: {"decoded": tokenizer.decode(id_lists)},
            "decoded string",
            ids_col,
        ),
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer: BpeTokenizer, *, text: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in a single pass to show each text as the model will see it.

    Adds or replaces ``n_tokens``, ``decoded`` and ``packed_ids`` (little-endian 32-bit integers, as data loaders expect).
    """

    def round_trip(texts: pa.Array) -> dict:
        token_ids = tokenizer.encode(texts)
        packed_ids = from_byte_buffer(
            token_ids.values.to_numpy().astype("<u4"),
            4 * token_ids.offsets.to_numpy().astype(np.int64),
        )
        return {
            "n_tokens": token_ids.value_lengths(),
            "packed_ids": packed_ids,
            "decoded": tokenizer.decode(token_ids),
        }

    schema = "n_tokens long, packed_ids binary, decoded string"
    return expand_struct(docs_df, apply_arrow_udf(round_trip, schema, clean_text(text)))


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_BYTES).encode("latin-1")


def _build_word_boundary_table(drops_spaces: bool) -> np.ndarray:
    """Mark byte pairs that are always word boundaries: the end of an ASCII letter run or the start of whitespace."""
    is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
    is_space = np.isin(np.arange(256), list(string.whitespace.encode()))
    is_space_last_byte = np.isin(
        np.arange(256),
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
    )
    letter_boundaries = np.outer(is_letter, ~is_letter & (np.arange(256) < 0x80))
    return letter_boundaries | np.outer(drops_spaces | ~is_space_last_byte, is_space)


def _validate_tokenizer_config(config: dict) -> bool:
    """Reject configs where splitting the text could change the result. Return whether the tokenizer drops whitespace."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"]
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    steps = [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]
    byte_level_step = {"type": "ByteLevel", "add_prefix_space": False}
    split_step = {
        "type": "Split",
        "pattern": {"Regex": _SPACELESS_WORDS},
        "behavior": "Removed",
        "invert": True,
    }
    drops_spaces = steps == [split_step, byte_level_step | {"use_regex": False}]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] == "BPE"
        and not any(model.get(option) for option in model_options),
        "pre_tokenizer": drops_spaces
        or steps == [byte_level_step | {"use_regex": True}],
        "normalizer": not normalizer
        or all(n in _NORMALISERS for n in normalizer.get("normalizers", [normalizer])),
        "decoder": not config["decoder"] or config["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    if unsupported := [
        section for section, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(f"Unsupported tokenizer settings in: {', '.join(unsupported)}")
    return drops_spaces
