import textwrap

import pytest

from reelrank.llm import queries
from reelrank.llm.license_texts import KNOWN_LICENSE_TEXTS
from reelrank.llm.licenses import canonicalize_lines, read_licenses, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

FULL_TEXTS = dict(KNOWN_LICENSE_TEXTS[:5])


@pytest.mark.parametrize(
    "first, second",
    [
        (
            "Sub-Licence “terms” & conditions—see HTTPS://x",
            'sublicense "terms" and conditions; see http://x',
        ),
        (
            " * Copyright (c) 2001 A. Person\n * (a) ﬁrst,\r\n * ii. second",
            "© Someone\n1. first\n2) second",
        ),
        ("the above\ncopyright notice", "the above copyright notice"),
    ],
)
def test_equivalent_texts_have_same_canonical_form(first, second):
    assert (
        b"".join(canonicalize_lines(first))
        == b"".join(canonicalize_lines(second))
        != b""
    )


def test_matches_reformatted_but_not_modified_licenses(spark):
    def reformat_license(license_id, text):
        paragraphs = (
            textwrap.fill(line.replace("license", "licence"), 50)
            for line in text.split("\n")
        )
        header = [
            f"{license_id} License",
            "Copyright 2020 Made Up",
            "All rights reserved.",
        ]
        return textwrap.indent("\n".join([*header, *paragraphs]), "# ")

    texts = [
        reformat_license(license_id, text) for license_id, text in FULL_TEXTS.items()
    ]
    texts += [
        FULL_TEXTS["MIT"].replace("free of charge", "for a fee"),
        FULL_TEXTS["MIT"] + "\nDo not sell it.",
    ]
    rows = collect_sorted(
        scan_licenses(create_documents_df(spark, texts)).filter("scope = 'text'")
    )
    assert [row.license_id for row in rows] == [*FULL_TEXTS, None, None]


def test_reports_notice_offsets_in_long_texts(spark):
    paragraph = "// Licensed under the Apache\n// Licence, version 2.0"
    line = "RELEASED UNDER THE MIT LICENSE"
    text = f"ﬁé😀\n\n{paragraph}\n\n{generate_text(0, 100_000)}\n{line}"
    matches = (
        scan_licenses(create_documents_df(spark, [text]))
        .filter("scope != 'text'")
        .collect()
    )
    assert [
        (row.scope, text[row.start : row.end], row.license_id) for row in matches
    ] == [
        ("paragraph", paragraph, "Apache-2.0"),
        ("line", line, "MIT"),
    ]


def test_handles_edge_cases_in_documents_and_licenses(spark):
    licenses = [("b", "A!"), ("a", "a"), (None, "x"), ("none", None)]
    licenses = spark.createDataFrame(licenses, "license_id string, text string")
    docs_df = spark.createDataFrame(
        [(None, text) for text in EDGE_CASE_TEXTS], "doc_id long, text string"
    ).coalesce(1)
    rows = scan_licenses(
        with_conflicting_columns(docs_df, "digest", "license_id"), licenses
    ).collect()
    assert [row.license_id for row in rows] == [
        "a" if text == "a" else None for text in EDGE_CASE_TEXTS
    ]
    assert [row.digest for row in rows[:4]] == [None] * 4
    assert scan_licenses(docs_df, licenses.limit(0)).count() == len(EDGE_CASE_TEXTS)
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_license_directory_overrides_built_in_licenses(spark, tmp_path):
    # Synthetic licenses for this test.
    files = {
        "Tea-1.0+.txt": "Use it freely.\n\nBring tea.\n",
        "Blank.txt": "",
        "notes.md": "Not a licence.",
    }
    for filename, text in files.items():
        (tmp_path / filename).write_text(text)
    docs_df = create_documents_df(
        spark, ["# USE IT FREELY; bring tea", "Not a licence.", "", FULL_TEXTS["MIT"]]
    )
    rows = collect_sorted(scan_licenses(docs_df, read_licenses(spark, str(tmp_path))))
    assert [row.license_id for row in rows] == ["Tea-1.0+", None, None, None]


def test_query_finds_all_known_notice_lines(spark, larger_sample_dir):
    docs = read_stored_rows(larger_sample_dir, "documents")
    license_id_by_text = {text: license_id for license_id, text in KNOWN_LICENSE_TEXTS}
    expected = sorted(
        (doc["doc_id"], license_id_by_text[line])
        for doc in docs
        for line in doc["text"].split("\n")
        if line in license_id_by_text
    )
    rows = queries.document_licenses(spark, larger_sample_dir).collect()
    assert (
        sorted((row.doc_id, row.license_id) for row in rows if row.license_id)
        == expected
        != []
    )
    assert sum(row.scope == "text" for row in rows) == len(docs)
