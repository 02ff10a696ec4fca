"""Near-duplicate documents by SimHash fingerprints (Charikar, 2002).

Texts are read once, and only ids and fingerprints are shuffled to find the classes. Equal fingerprints become one
node before the search, so a group of exact copies costs no more than one document.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelrank.llm.columns import clean_text, apply_arrow_udf, unique_column_name
from reelrank.llm.components import with_component_id
from reelrank.llm.pigeonhole import TILE_ROWS, find_hamming_edges
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 65_535  # Their counts fit in 16 bits.


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """The SimHash of a text column, as a signed 64-bit integer.

    Words are separated by ASCII white space, with A-Z lowered. A shingle is ``shingle_words`` consecutive words joined
    by spaces, or all words if there are fewer. A bit is set if it is set in the XXH64 hashes of over half the
    shingles, repeats included. A null text or one without words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_texts(texts: pa.Array) -> dict:
        packed = b"".join(
            _simhash(one, shingle_words)
            for one in texts.cast(pa.large_binary()).to_pylist()
        )
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return apply_arrow_udf(hash_texts, "fingerprint long", clean_text(text))[
        "fingerprint"
    ]


def find_near_duplicate_clusters(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Each row's id, its ``fingerprint``, and ``component_id``, the smallest id that it reaches by links.

    Two rows are linked if their fingerprints differ in at most ``max_distance`` bits; no link is missed. Texts of any
    length are hashed whole. Null and empty texts have fingerprint zero and link like any other. Every row has its
    own result, also if it or its id is repeated. A null id is never the smallest, unless a class has no other.
    Other columns are ignored, and no rows give no rows.
    """
    rows = materialize(
        docs.select(
            F.col(doc_id).alias("id"), fingerprint(text, shingle_words).alias("node")
        )
    )
    classes = lookup_join(
        rows, _cluster_fingerprints(rows, max_distance, tile_rows), "node"
    )
    return classes.select(
        F.col("id").alias(doc_id), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """One whole, unchanged row of each of the `near_duplicate_classes`: that with the smallest id.

    A null id comes last. Among rows with the same id a hash of the text decides, and of rows that share both id and
    text any one stays. All texts without words form one class.
    """
    identity = F.struct(
        F.col(doc_id).isNull().alias("lacks_id"),
        F.col(doc_id).alias("id"),
        F.xxhash64(clean_text(text)).alias("text"),
    )
    rows = materialize(
        docs.select(
            identity.alias("id"), fingerprint(text, shingle_words).alias("node")
        )
    )
    name = unique_column_name(docs, "_identity")
    kept = _cluster_fingerprints(rows, max_distance, TILE_ROWS).filter(
        "first_id = component_id"
    )
    # Struct keys would be cast for the join, and the texts shuffled a second time.
    distinct = docs.withColumn(name, identity.cast("string")).dropDuplicates([name])
    return distinct.join(
        kept.select(F.col("first_id").cast("string").alias(name)), name
    ).drop(name)


def _cluster_fingerprints(
    rows: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    nodes = materialize(rows.groupBy("node").agg(F.min("id").alias("first_id")))
    return with_component_id(nodes, find_hamming_edges(nodes, max_distance, tile_rows))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, skip, None) for skip in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()
