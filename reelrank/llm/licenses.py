"""License detection by matching digests of canonicalized text.

Text is normalized to its legally significant content, in the spirit of the SPDX matching guidelines, then hashed and
joined to the digests of known licenses. Matching is exact: changing one word of a license prevents a match.
"""

from __future__ import annotations

import re
import unicodedata
from hashlib import sha256
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.columns import clean_text, apply_arrow_udf
from reelrank.llm.license_texts import KNOWN_LICENSE_TEXTS
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

# Spelling variants treated as equivalent. Variants that differ only in hyphens or spaces need no entry.
_EQUIVALENT_SPELLINGS = {
    b"&": b"and",
    b"acknowledgement": b"acknowledgment",
    b"analogue": b"analog",
    b"authoris": b"authoriz",
    b"catalogue": b"catalog",
    b"centre": b"center",
    b"favour": b"favor",
    b"fulfilment": b"fulfillment",
    b"https": b"http",
    b"judgement": b"judgment",
    b"labour": b"labor",
    b"licenc": b"licens",
    b"merchantibility": b"merchantability",
    b"offence": b"offense",
    b"organis": b"organiz",
    b"owner": b"holder",
    b"practise": b"practice",
    b"programme": b"program",
    b"recognis": b"recogniz",
    b"utilis": b"utiliz",
    b"whilst": b"while",
    b"wilful": b"willful",
}
_ASCII_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum() and chr(code) != "\n"
)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]+")
_LINE_PREFIX = r"\n[^\w\n(©]*+"
_COPYRIGHT_LINE = re.compile(
    _LINE_PREFIX
    + r"(?:copyright\b(?:[ :]*(?:\(c\)|[©<\[{])|.{0,60}\b\d{4}\b)|©|\(c\) *\d{4}).*"
)
_LIST_MARKER = re.compile(
    _LINE_PREFIX + r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]+(?=\w)"
)
_TITLE = re.compile(rb"(?:the)?\w{2,12}license\w{0,12}|allrightsreserved")
_SEGMENTS_SCHEMA = (
    "units array<struct<scope: string, start: long, end: long, digest: string>>"
)


def canonicalize_lines(text: str) -> list[bytes]:
    """Return the canonical form of each line of ``text``. Copyright lines become empty.

    Normalizes case, Unicode compatibility forms and spelling variants, and strips whitespace, punctuation and list
    markers.
    """
    text = "\n" + unicodedata.normalize("NFKC", text).casefold()
    normalized = _NON_ASCII_PUNCTUATION.sub(
        "", _LIST_MARKER.sub("\n", _COPYRIGHT_LINE.sub("\n", text))
    ).encode()
    for variant, canonical in _EQUIVALENT_SPELLINGS.items():
        normalized = normalized.replace(variant, canonical)
    return normalized.translate(None, _ASCII_PUNCTUATION).split(b"\n")[1:]


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from a directory of files with SPDX-style names, such as ``Apache-2.0.txt``."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(license_id.alias("license_id"), F.col("value").alias("text"))


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Build a ``digest`` to ``license_id`` lookup table from a DataFrame of ``license_id`` and ``text``.

    Rows with a null id or no content are dropped. If several ids share a digest, the smallest id is kept.
    """
    digests_df = licenses.select(
        _segments_column("text")[0]["digest"].alias("digest"),
        F.col("license_id").cast("string"),
    )
    return (
        digests_df.groupBy("digest")
        .agg(F.min("license_id").alias("license_id"))
        .dropna()
    )


def scan_licenses(
    docs: DataFrame,
    licenses: DataFrame | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document, plus one per paragraph or line that matches a known license or notice.

    ``licenses`` must have ``license_id`` and ``text`` columns, and defaults to common short licenses and notices. The
    output has the document id, which may be null or duplicated, and the columns below. Other columns of ``docs`` are
    ignored.

    - ``scope``: text, paragraph or line, with its ``start`` and exclusive ``end`` offsets in code points;
    - ``digest``: the SHA-256 of the segment's `canonicalize_lines` output, excluding a leading title or
      "All rights reserved" when other lines follow;
    - ``license_id``: the license with that digest, or null for a full text with no match.

    A line or paragraph with the same digest as the full text is not reported separately. Texts are never truncated.
    The digest is null if the text is null, empty, or only punctuation and copyright lines. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    if licenses is None:
        licenses = docs.sparkSession.createDataFrame(
            KNOWN_LICENSE_TEXTS, "license_id string, text string"
        )
    segments_df = docs.select(
        F.col(doc_id).alias("id"), F.inline(_segments_column(text))
    )
    matched_df = lookup_join(
        segments_df,
        materialize(compute_license_digests(licenses)),
        "digest",
        "left",
        costly=True,
    )
    matched_df = matched_df.filter(
        (F.col("scope") == "text") | F.col("license_id").isNotNull()
    )
    return matched_df.select(
        F.col("id").alias(doc_id), "scope", "start", "end", "digest", "license_id"
    )


def _segments_column(text_col: str) -> Column:
    """Return an array column of segments with their digests: the full text first, then its paragraphs and lines."""
    segments = apply_arrow_udf(
        lambda texts: {"units": [_split_segments(text) for text in texts.to_pylist()]},
        _SEGMENTS_SCHEMA,
        clean_text(text_col),
    )
    return segments["units"]


def _split_segments(text: str) -> list[tuple]:
    lines = canonicalize_lines(text)
    line_offsets = [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
    text_digest, segments = _hash_lines([line for line in lines if line]), []
    for has_content, line_indices in groupby(
        range(len(lines)), lambda i: bool(lines[i])
    ):
        if has_content:
            line_indices = list(line_indices)
            start, end = line_indices[0], line_indices[-1] + 1
            if len(line_indices) > 1:
                segments.append(
                    (
                        "paragraph",
                        line_offsets[start],
                        line_offsets[end] - 1,
                        _hash_lines(lines[start:end]),
                    )
                )
            segments += [
                (
                    "line",
                    line_offsets[i],
                    line_offsets[i + 1] - 1,
                    sha256(lines[i]).hexdigest(),
                )
                for i in line_indices
            ]
    return [
        ("text", 0, len(text), text_digest),
        *(segment for segment in segments if segment[-1] != text_digest),
    ]


def _hash_lines(lines: list[bytes]) -> str | None:
    body_start = 0
    while body_start < len(lines) - 1 and _TITLE.fullmatch(lines[body_start]):
        body_start += 1
    return sha256(b"".join(lines[body_start:])).hexdigest() if lines else None
