"""Tests for secret detection and redaction. All credentials in this module are fake."""

import json
import random
import re
import string
from hashlib import sha256

from reelrank.llm import queries
from reelrank.llm.secret_scan import (
    NoveltyScorer,
    find_secrets,
    find_frequent_identifiers,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

CODE = '''def connect(settings, session_factory):
    """Open a connection to the storage service and return a client for it."""
    client = session_factory.create_client(settings.endpoint_address, timeout=settings.timeout)
    client.headers["Authorization"] = "Bearer {}"
    return client.verify_connection(retries=3)
'''
NON_SECRETS = [
    "YOUR_ACCESS_TOKEN_HERE",
    "getDefaultCredentialProvider",
    "settings.endpoint_address",
    "x" * 32,
    "replace-with-your-secret",
    "session_factory.create_client",
]


def random_key(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def reference_pattern_matches(text, group=2):
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = re.finditer(assignment_pattern, text, re.I | re.A)
    spans = [("assign", *match.span(group)) for match in matches if len(match[2]) >= 12]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_reference_regexes(spark):
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "ABCDEF1",
        "0a1b2c3d",
        "é😀",
        "x",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=" + "a" * 11,
        "token=" + "a" * 16,
        f"{generate_text(0, 100_000)} passwd: AKIA{'B' * 14}",
    ]
    rows = collect_sorted(
        find_secrets(
            with_conflicting_columns(create_documents_df(spark, texts), "spans")
        )
    )
    actual = [[span[:3] for span in row.spans if span.kind != "novel"] for row in rows]
    assert actual == [reference_pattern_matches(text) for text in texts]


def test_flags_random_keys_as_novel_only_in_sensitive_context(spark):
    keys = [random_key(seed, 20 + seed % 40) for seed in range(200)]
    texts = [
        *(CODE.format(value) for value in (*keys, *NON_SECRETS)),
        f"the checksum is {keys[0]}",
    ]
    rows = collect_sorted(find_secrets(create_documents_df(spark, texts)))
    detected = [
        [row.text[span.start : span.end] for span in row.spans if span.kind == "novel"]
        for row in rows
    ]
    assert sum(secrets == [key] for secrets, key in zip(detected, keys)) >= 196
    assert not any(detected[len(keys) :])


def test_detects_repeated_and_adjacent_keys(spark):
    keys = [random_key(seed, 40) for seed in range(20)]
    texts = [
        CODE.format(keys[0]) * 20,
        CODE + "".join(f"SERVICE{i}_KEY={key}\n" for i, key in enumerate(keys)),
        "\n".join(
            [
                "-----BEGIN MADE-UP PRIVATE KEY-----",
                *keys,
                "-----END MADE-UP PRIVATE KEY-----",
            ]
        ),
    ]
    assert [
        len(row.spans)
        for row in collect_sorted(find_secrets(create_documents_df(spark, texts)))
    ] == [20, 20, 20]


def test_detects_and_redacts_all_keys_in_lists_and_pem_blocks(spark):
    def build_texts(keys):
        pem_lines = [
            "-----BEGIN MADE-UP PRIVATE KEY-----",
            *keys,
            "-----END MADE-UP PRIVATE KEY-----",
        ]
        snippets = [
            f"api_keys = {json.dumps(keys)}",
            f"api_keys = {json.dumps(keys, indent=40)}",
            f"api_keys = {[keys[0], 'unused', *keys[1:]]}",
            "api_keys = [\n"
            + "".join(f"    b'{key}',  # in use\n" for key in keys)
            + "]",
            "api_keys:" + "".join(f"\n  - {key}" for key in keys),
            "\n    ".join(pem_lines),
            json.dumps({"pem": "\r\n".join(pem_lines)}),
            " +\n".join(f'"{line}\\n"' for line in pem_lines),
        ]
        return [
            f"{CODE}{snippet}\nthe checksum is {random_key(9, 40)}"
            for snippet in snippets
        ]

    keys = [random_key(seed, 40) for seed in range(5)]  # Fake keys for this test.
    docs_df = create_documents_df(spark, build_texts(keys))
    detected = [
        [row.text[span.start : span.end] for span in row.spans]
        for row in collect_sorted(find_secrets(docs_df))
    ]
    assert sum(key in secrets for secrets in detected for key in keys) == 40
    assert [row.text for row in collect_sorted(redact_secrets(docs_df))] == build_texts(
        ["[SECRET]"] * 5
    )


def test_frequent_corpus_identifiers_get_low_novelty_scores(spark):
    identifier = "zyqwvKjxbfPlmgh"
    docs_df = create_documents_df(
        spark,
        [
            f"{identifier} {identifier} rare_name",
            f"call({identifier}) {random_key(0)}",
            None,
        ],
    )
    assert find_frequent_identifiers(docs_df) == [identifier, "rare_name"]
    text = CODE.format(identifier)
    spans = [(text.index(identifier), text.index(identifier) + len(identifier))]
    [seen_score], [unseen_score] = NoveltyScorer([identifier]).novelties(
        text, spans
    ), NoveltyScorer().novelties(text, spans)
    assert seen_score < 0.5 < 0.9 < unseen_score


def test_redaction_preserves_columns_and_non_secret_text(spark):
    texts = [*EDGE_CASE_TEXTS, f"é password={'0a' * 10} and AKIA{'Z' * 16}."]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "_redacted", "spans"
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in collect_sorted(redacted_df)] == [
        *EDGE_CASE_TEXTS,
        "é password=[SECRET] and [SECRET].",
    ]
    assert (
        redact_secrets(create_documents_df(spark, [])).count()
        == find_secrets(create_documents_df(spark, [])).count()
        == 0
    )


def test_query_assignment_span_starts_at_variable_name(spark, tmp_path):
    create_documents_df(
        spark, [f"é token = '{'0a' * 8}' API_KEY:AKIA{'Z' * 14}"]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    [row] = queries.document_secrets(spark, tmp_path).collect()
    assert row[1:5] == (
        2,
        1,
        1,
        sha256(b"assign:2:27,hex:11:27,assign:29:55,access:37:55").hexdigest(),
    )


def test_query_matches_reference_and_does_not_flag_clean_documents(
    spark, larger_sample_dir
):
    rows = collect_sorted(queries.document_secrets(spark, larger_sample_dir))
    for row, doc in zip(
        rows, read_stored_rows(larger_sample_dir, "documents"), strict=True
    ):
        spans = reference_pattern_matches(doc["text"], group=0)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(formatted_spans)
    assert sum(row.n_novel for row in rows) > 0
