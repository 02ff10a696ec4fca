"""Secret detection using known patterns and a compression test for high-entropy strings near sensitive keywords.

Ordinary names and words resemble the surrounding code and the corpus's frequent identifiers, so a Zstandard compressor
primed with both needs few extra bytes to encode them. A random key costs roughly its full length. This marginal cost
per character is the string's novelty score. Scanning is map-only and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import (
    clean_text,
    apply_arrow_udf,
    replace_spans,
    unique_column_name,
    expand_struct,
)

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"
# Six bits per character, the entropy of random base64.
MIN_NOVELTY = 0.75

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
# Credential keywords, or the username in a URL. A candidate starts within _MAX_KEYWORD_DISTANCE characters after one.
_SENSITIVE_KEYWORD = re.compile(
    r"passw|passphrase|pwd|secret|token|key|credential|bearer|auth|://[\w.-]{1,64}:",
    re.ASCII | re.IGNORECASE,
)
_MAX_KEYWORD_DISTANCE = 32
# The lookbehind prevents a candidate from starting at the letter of an escaped line break or tab.
_CANDIDATE = re.compile(
    r"[\w+/~!#$%^&*-](?<!\\[nrt])[\w+/~!#$%^&*.-]{14,}[\w+/~!#$%^&*-]={0,2}", re.ASCII
)
# Syntax preceding a value, excluded from the keyword distance. The two-character forms are escapes and string prefixes.
_OPENING_SEQUENCE = re.compile(r"""\\[nrt]|\b[bru]["']""")
_OPENING_CHARS = "\"'`\\([{|>-" + "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
# Separators between list items, or between the lines of a multiline value.
_ITEM_SEPARATOR = re.compile(
    r"""(?: \\[nrt] | [\s"'`\\,;+(\[{-] | [)\]}]++(?=,)
    | (?<=["'])[\w+/.=-]++(?=\\?["'])  # A short item.
    | [bru]{1,2}(?=["'])               # A string's prefix.
    | (?:\#|//)[^\n]*+                 # A comment.
    )*+""",
    re.ASCII | re.VERBOSE,
)
_PREFILTER_PATTERN = (
    f"(?i:{_SENSITIVE_KEYWORD.pattern})|{_ACCESS_KEY.pattern}|{_HEX.pattern}"
)
_CONTEXT_CHARS = 512
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, novelty: double, match_start: long>>"

# Words commonly used in identifiers and placeholder values.
_IDENTIFIER_WORDS = """
access account address admin algorithm api application argument attribute authentication authorization backend base
bearer buffer builder cache callback certificate change class client config configuration connection constant context
controller create credential current data database default delete description development directory dummy element
encoded encryption endpoint environment error example exception expiration factory field file format from function
generate get handler hash header here host identifier index input insert instance interface internal key length load
local location manager message method missing model module name number object option output parameter parse password
path placeholder private production property provider public query read redacted refresh register replace repository
request required reset resource response result sample secret security server service session settings signature
source storage store string system temporary test timeout token type undefined update user validate value variable
verify version with write your
""".split()


class NoveltyScorer:
    """Scores strings by compressibility, using a Zstandard dictionary of common identifiers."""

    def __init__(self, identifiers: Sequence[str] = ()):
        words = _IDENTIFIER_WORDS
        case_variants = [
            "_".join(words).upper(),
            "-".join(words),
            "_".join(words),
            "".join(map(str.capitalize, words)),
        ]
        content = " ".join([*case_variants, *reversed(identifiers)]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=12, dict_data=dictionary, write_content_size=False
        )

    def novelties(self, text: str, spans: Sequence[tuple[int, int]]) -> Iterator[float]:
        """Yield the compressed bytes per character that each span adds to its context. ``spans`` must be sorted.

        All spans, and any other occurrences of the span being scored, are first removed from the context. Otherwise a
        repeated key would compress well and be missed, and a list of keys would lower the cost of random characters.
        """
        gaps = [
            text[end:start]
            for (_, end), (start, _) in pairwise([(0, 0), *spans, (len(text), 0)])
        ]
        remaining_text = "".join(gaps)
        for (start, end), offset in zip(spans, accumulate(map(len, gaps))):
            candidate = text[start:end]
            context = (
                remaining_text[offset : offset + _CONTEXT_CHARS]
                + remaining_text[max(0, offset - _CONTEXT_CHARS) : offset]
            ).replace(candidate, "")
            baseline_size, combined_size = (
                len(self._compressor.compress((context + suffix).encode()))
                for suffix in ("", candidate)
            )
            yield (combined_size - baseline_size) / len(candidate)


def find_frequent_identifiers(
    docs: DataFrame, *, text: str = "text", count: int = 2_048
) -> list[str]:
    """Return the top ``count`` snake_case and camelCase identifiers by document frequency, ties sorted alphabetically.

    Only identifiers made of whole words are counted, so a frequently copied key does not end up in the compression
    dictionary.
    """
    identifiers = F.regexp_extract_all(
        text, F.lit(r"\b[a-z]{2,16}+(?:[A-Z_][a-z]{2,16}+){1,6}+\b"), 0
    )
    texts_df = docs.select(clean_text(text).alias(text))
    counts_df = (
        texts_df.select(F.explode(F.array_distinct(identifiers)).alias("name"))
        .groupBy("name")
        .count()
    )
    return [row.name for row in counts_df.orderBy(F.desc("count"), "name").take(count)]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    *,
    text: str = "text",
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Add a ``spans`` column of detected secrets to ``docs``, sorted by start offset and then by kind.

    Each span has ``start`` and exclusive ``end`` offsets in code points, and one of these ``kind`` values:

    - assign: a value of 12 or more characters assigned to a password, secret, token or API key;
    - access: AKIA followed by 14 or more uppercase letters or digits;
    - hex: 16 or more lowercase hexadecimal digits;
    - novel: 16 or more characters with a ``novelty`` of at least ``min_novelty``, found shortly after a sensitive
      keyword or later in a list or block that starts after one.

    A span covers only the secret. ``match_start`` is the offset of the full match: the variable name for an
    assignment, and ``start`` for the other kinds.

    Spans of different kinds may overlap. ``identifiers``, such as the output of `find_frequent_identifiers`, are added
    to the compression dictionary alongside common programming words. Texts are never truncated, and null or empty
    texts have no spans. All rows are preserved, including duplicates, and an existing ``spans`` column is overwritten.
    Empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> dict:
        spans_by_row = {
            row_index: spans
            for row_index, _, spans in _scan_texts(texts, identifiers, min_novelty)
        }
        return {
            "spans": [
                spans_by_row.get(row_index, []) for row_index in range(len(texts))
            ]
        }

    return expand_struct(
        docs, apply_arrow_udf(scan_batch, _SPANS_SCHEMA, clean_text(text))
    )


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    *,
    text: str = "text",
    min_novelty: float = MIN_NOVELTY,
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects. Null texts and texts without secrets are left unchanged."""

    def redact_batch(texts: pa.Array) -> dict:
        scan_results = _scan_texts(texts, identifiers, min_novelty)
        redacted_by_row = {
            row_index: replace_spans(doc_text, spans, replacement)
            for row_index, doc_text, spans in scan_results
            if spans
        }
        return {
            redacted_col: [
                redacted_by_row.get(row_index) for row_index in range(len(texts))
            ]
        }

    redacted_col = unique_column_name(docs, "_redacted")
    docs = expand_struct(
        docs, apply_arrow_udf(redact_batch, f"{redacted_col} string", clean_text(text))
    )
    return docs.withColumn(text, F.coalesce(redacted_col, text)).drop(redacted_col)


def _scan_texts(
    texts: pa.Array, identifiers: Sequence[str], min_novelty: float
) -> Iterator[tuple[int, str, list[dict]]]:
    """Yield the row index, text and secret spans of each text that passes the regex prefilter."""
    scorer = NoveltyScorer(identifiers)
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).tolist():
        text = texts[row_index].as_py()
        matches = [
            ("assign", match, 2)
            for match in _ASSIGNMENT.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH
        ]
        matches += [("access", match, 0) for match in _ACCESS_KEY.finditer(text)]
        matches += [("hex", match, 0) for match in _HEX.finditer(text)]
        spans = [
            {
                "kind": kind,
                "start": match.start(secret_group),
                "end": match.end(),
                "match_start": match.start(),
            }
            for kind, match, secret_group in matches
        ]
        candidates = list(_candidates(text))
        for (start, end), novelty in zip(
            candidates, scorer.novelties(text, candidates)
        ):
            if novelty >= min_novelty:
                spans.append(
                    {
                        "kind": NOVEL_KIND,
                        "start": start,
                        "end": end,
                        "novelty": novelty,
                        "match_start": start,
                    }
                )
        yield row_index, text, sorted(spans, key=lambda span: span["start"])


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of long strings that follow a sensitive keyword or another candidate, as in a key list or file."""
    prev_end, is_sensitive = 0, False
    for match in _CANDIDATE.finditer(text):
        gap = text[prev_end : match.start()]
        if not (is_sensitive and _ITEM_SEPARATOR.fullmatch(gap)):
            context_end = prev_end + len(
                _OPENING_SEQUENCE.sub("  ", gap).rstrip(_OPENING_CHARS)
            )
            is_sensitive = bool(
                _SENSITIVE_KEYWORD.search(
                    text[
                        max(0, context_end - _MAX_KEYWORD_DISTANCE) : context_end
                    ].rpartition("\n")[2]
                )
            )
        prev_end = match.end()
        if is_sensitive:
            yield match.span()
