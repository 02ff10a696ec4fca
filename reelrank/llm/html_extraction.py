"""Main-text extraction from web pages, using a wrapper (site template) inferred per host from all of its pages.

Pages are deduplicated by content, keeping one pattern per group, and each task pre-aggregates patterns with the same
structure. A host's structures are then aligned in two stages, first within salt buckets (``lane``) and then across
them, so no single task receives all pages of a large host. The alignment order (``turn``) depends only on the
structures, which makes the wrapper independent of partitioning. Finally, each page is matched against its host's
wrapper.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest, xxh128_digest

from reelrank.llm.article_slots import find_article_blocks, extract_content_key
from reelrank.llm.columns import (
    clean_text,
    apply_arrow_udf,
    unique_column_name,
    expand_struct,
)
from reelrank.llm.html_tokens import tokenize
from reelrank.llm.wrappers import (
    WrapperNode,
    align,
    format_wrapper,
    from_json,
    build_page_pattern,
    prune,
    to_json,
)
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

# Broadcast the wrappers up to this total size to avoid shuffling the pages.
BROADCAST_BYTES = 32 << 20
_SALT_BUCKETS = 32
# A task flushes buffered patterns once their total JSON length exceeds this limit.
_MAX_BUFFERED_CHARS = 1 << 20
_PATTERN_SCHEMA = "host string, lane long, turn long, wrapper string"


def infer_wrappers(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return one row per ``host`` with its ``wrapper`` as JSON, a readable ``expression`` of it, and ``n_pages``.

    Pages whose URL is null or has no host are ignored. Null HTML is treated as an empty page. Duplicates count as one
    page, even if they differ in boilerplate such as menus and ads.
    """
    samples = pages.select(
        _parse_host(url).alias("host"), clean_text(html).alias("html")
    ).dropna(subset="host")
    patterns = expand_struct(
        samples,
        apply_arrow_udf(
            _build_page_patterns, "content binary, pattern string", F.col("html")
        ),
    )
    deduped_patterns = (
        patterns.groupBy("host", "content")
        .agg(F.min("pattern").alias("pattern"))
        .drop("content")
    )
    partial_wrappers = _merge_salted_wrappers(
        deduped_patterns.mapInArrow(_aggregate_structures, _PATTERN_SCHEMA)
    )
    wrappers = materialize(
        _merge_salted_wrappers(partial_wrappers).select("host", "wrapper")
    )

    def summarize_wrappers(wrapper_jsons: pa.Array) -> dict:
        parsed = [from_json(wrapper_json) for wrapper_json in wrapper_jsons.to_pylist()]
        return {
            "expression": [format_wrapper(root) for root in parsed],
            "n_pages": [root.pages for root in parsed],
        }

    summary = apply_arrow_udf(
        summarize_wrappers, "expression string, n_pages long", F.col("wrapper")
    )
    return wrappers.withColumns(
        {name: summary[name] for name in ("expression", "n_pages")}
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url: str = "url",
    html: str = "html",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``pages`` with a ``text`` column holding the article's blocks in page order, joined by newlines.

    Menus, headers, footers, sidebars, notices, ads, forms, comments and the site's static text are removed.
    ``wrappers`` is the output of `infer_wrappers` and is inferred from ``pages`` by default.

    Pages are never truncated. Null or empty HTML, or a page without an article, produces an empty string. A page
    without a host or a wrapper falls back to single-page extraction. All rows are preserved, including duplicates, and
    an existing ``text`` column is overwritten. Empty input produces empty output.
    """
    wrappers = (
        infer_wrappers(pages, url=url, html=html) if wrappers is None else wrappers
    ).select("host", "wrapper")
    wrappers = expand_struct(
        wrappers, apply_arrow_udf(_prune_wrappers, "wrapper string", F.col("wrapper"))
    )
    total_bytes = (
        wrappers.agg(F.sum(F.octet_length("host") + F.octet_length("wrapper"))).first()[
            0
        ]
        or 0
    )
    keyed_df = pages.select(F.struct("*").alias("page"), _parse_host(url).alias("host"))
    if total_bytes <= broadcast_bytes:
        joined_df = keyed_df.join(F.broadcast(wrappers), "host", "left")
    else:
        joined_df = lookup_join(keyed_df, wrappers, "host", "left")
    wrapper_col = unique_column_name(pages, "_wrapper")
    joined_df = joined_df.select("page.*", F.col("wrapper").alias(wrapper_col))
    return expand_struct(
        joined_df,
        apply_arrow_udf(
            _extract_article_texts, "text string", clean_text(html), F.col(wrapper_col)
        ),
    ).drop(wrapper_col)


def _parse_host(url: str) -> Column:
    host = F.regexp_extract(
        F.lower(clean_text(url)),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def _build_page_patterns(pages: pa.Array) -> dict:
    content_hashes, patterns = [], []
    for html in pages.to_pylist():
        pattern, _ = build_page_pattern(tokenize(html))
        patterns.append(to_json(pattern))
        content_hashes.append(xxh128_digest(extract_content_key(pattern)))
    return {"content": content_hashes, "pattern": patterns}


def _aggregate_structures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_partial_aggregates() -> Iterator[tuple]:
        patterns, sizes, buffered_chars = {}, {}, 0
        for host, pattern_json in _iter_rows(batches):
            pattern = from_json(pattern_json)
            structure_hash = (
                xxh64_intdigest(format_wrapper(pattern, literals=False)) >> 1
            )
            key = host, structure_hash % _SALT_BUCKETS, structure_hash
            if key in patterns:
                align(pattern, patterns.pop(key))
            patterns[key] = pattern
            buffered_chars += len(pattern_json) - sizes.get(key, 0)
            sizes[key] = len(pattern_json)
            while buffered_chars > _MAX_BUFFERED_CHARS:
                lru_key = next(iter(patterns))
                buffered_chars -= sizes.pop(lru_key)
                yield *lru_key, patterns.pop(lru_key)
        yield from ((*key, pattern) for key, pattern in patterns.items())

    return _to_record_batches(iter_partial_aggregates())


def _merge_salted_wrappers(patterns: DataFrame) -> DataFrame:
    """Merge patterns into one wrapper per host and salt bucket (``lane``).

    Every output row is assigned to bucket 0, with its previous bucket as the sort key (``turn``) for the next merge.
    """

    def merge_buckets(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (host, salt), bucket_rows in groupby(rows, itemgetter(0, 1)):
            partials = (
                _merge_patterns(from_json(row[3]) for row in group)
                for _, group in groupby(bucket_rows, itemgetter(2))
            )
            yield host, 0, salt, _merge_patterns(partials)

    sorted_df = patterns.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", "turn"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(merge_buckets(_iter_rows(batches))),
        _PATTERN_SCHEMA,
    )


def _merge_patterns(patterns: Iterator[WrapperNode]) -> WrapperNode:
    """Align patterns with a pairwise tree reduction, to avoid traversing the growing wrapper once per pattern."""
    stack = []
    for count, pattern in enumerate(patterns, 1):
        stack.append(pattern)
        while len(stack) > count.bit_count():
            align(stack[-2], stack.pop())
    while len(stack) > 1:
        align(stack[-2], stack.pop())
    return stack[0]


def _prune_wrappers(wrappers: pa.Array) -> dict:
    """Remove page-specific content from the wrappers, since each one is joined onto every page of its host."""

    def prune_json(wrapper_json: str) -> str:
        wrapper = from_json(wrapper_json)
        prune(wrapper)
        return to_json(wrapper)

    return {
        "wrapper": [
            wrapper_json and prune_json(wrapper_json)
            for wrapper_json in wrappers.to_pylist()
        ]
    }


def _extract_article_texts(pages: pa.Array, wrappers: pa.Array) -> dict:
    encoded = wrappers.dictionary_encode(null_encoding="encode")
    texts = [""] * len(pages)
    wrapper_ids = encoded.indices.to_pylist()
    for wrapper_id, rows in groupby(
        sorted(range(len(pages)), key=wrapper_ids.__getitem__), wrapper_ids.__getitem__
    ):
        wrapper_json = encoded.dictionary[wrapper_id].as_py()
        wrapper = wrapper_json and from_json(wrapper_json)
        for row in rows:
            pattern, blocks = build_page_pattern(tokenize(pages[row].as_py()))
            if wrapper:
                align(pattern, wrapper, grow=False)
            texts[row] = "\n".join(
                [
                    blocks[block_index].text
                    for block_index in find_article_blocks(pattern)
                ]
            )
    return {"text": texts}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    def serialize_next_batch() -> Iterator[tuple]:
        buffered_chars = 0
        for *key, pattern in rows:
            pattern_json = to_json(pattern)
            yield *key, pattern_json
            buffered_chars += len(pattern_json)
            if buffered_chars > _MAX_BUFFERED_CHARS:
                return

    while columns := list(zip(*serialize_next_batch())):
        yield pa.record_batch(
            [pa.array(column) for column in columns],
            ["host", "lane", "turn", "wrapper"],
        )
