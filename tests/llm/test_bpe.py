import json
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import bpe, queries
from reelrank.llm.bpe_merges import build_boundary_table, split_at_boundaries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "'s",
    "'LL",
    "'",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXT_FRAGMENTS += [
    "the",
    "é",
    "ß",
    "\u0301",
    "İ",
    "Σ",
    "7",
    ".",
    "\u0338",
    "=",
    "</w>",
    "aaaa",
]


def read_tokenizer_definition(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request):
    return bpe.BpeTokenizer.from_file(request.param), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


def assert_matches_reference(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_splits_between_byte_pairs_absent_from_all_tokens():
    fragments, offsets = split_at_boundaries(
        pa.array([b"abcab", b"", b"ba"]), build_boundary_table([b"ab", b"abc"])
    )
    assert fragments.to_pylist() == [
        b"abc",
        b"ab",
        b"b",
        b"a",
    ] and offsets.tolist() == [0, 2, 2, 4]


@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6), max_size=20
        ).map("".join),
        max_size=8,
    )
)
@settings(deadline=None, max_examples=150)
def test_arbitrary_text_matches_reference_tokenizer(codec_and_library, texts):
    assert_matches_reference(codec_and_library, texts)


def test_long_words_match_reference_tokenizer(codec_and_library):
    rng = random.Random(0)
    long_words = [
        "".join(rng.choices("etaoin", k=length)) for length in (*range(40, 60), 30_000)
    ]
    assert_matches_reference(
        codec_and_library,
        [*long_words, "a" * 20_001, "!" * 999, " " * 500 + "x", "日本語" * 300],
    )


def test_encode_decode_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    tokenizer = bpe.BpeTokenizer.from_file("byte_bpe_50k.json")
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    rows = collect_sorted(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer))
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert rows[0].token_ids == [] and rows[0]["a.b"] == {1: 2}
    assert bpe.encode_and_decode(create_documents_df(spark, []), tokenizer).count() == 0


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(0, None), (1, [None, -5, 64, 10**6])], "doc_id long, token_ids array<int>"
    )
    assert [
        row.decoded
        for row in collect_sorted(
            bpe.decode(df, bpe.BpeTokenizer.from_file("byte_bpe_50k.json"))
        )
    ] == ["", "a"]


def test_rejects_config_incompatible_with_splitting():
    config = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="pre_tokenizer"):
        bpe.BpeTokenizer(json.dumps(config))


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_str(read_tokenizer_definition(queries.TOKENIZER_FILE))
    for row, doc in zip(
        collect_sorted(queries.token_digests(spark, sample_dir)),
        read_stored_rows(sample_dir, "documents"),
        strict=True,
    ):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        digest_inputs = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert row == (
            doc["doc_id"],
            len(ids),
            *(sha256(data).hexdigest() for data in digest_inputs),
        )
