"""Queries that apply each operator to a full table in a data directory, summarizing large outputs as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    html_extraction,
    language,
    licenses,
    secret_scan,
    simhash,
    warc,
)
from reelrank.llm.columns import clean_text
from reelrank.llm.sharding import assign_shards, jump_hash
from reelrank.sources.files import stamp
from reelrank.sources.output import JobOutput
from reelrank.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language identification training to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "start", "end").alias("removal_spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = html_extraction.extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archive_derivatives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive metadata and plain-text archives from the WARC files in ``archives``, and list their records.

    Records are written to the ``derived_records`` table and, as gzipped archives, to ``derived_archives``.
    """
    archives_path = f"{str(data_dir).rstrip('/')}/archives"
    output = JobOutput(spark, out_dir, stamp(spark, archives_path))
    derived_df = output.table(
        "derived_records", warc.derive_records(warc.read_archives(spark, archives_path))
    )
    output.step(
        "derived_archives",
        lambda target_path: warc.write_archives(derived_df, target_path),
    )
    return derived_df.drop("record")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer.from_file(TOKENIZER_FILE, tokenizer_dir)
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot by id, and compute its shard if one more shard were added."""
    text = clean_text("text")
    doc_stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        materialize(doc_stats_df).withColumn("law", F.lit("key")), "doc_id", shards
    )
    return sharded_df.withColumn("grown_shard", jump_hash(F.col("doc_id"), shards + 1))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, and select one to keep per cluster."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document, and each of its paragraphs and lines, against known licenses and notices."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on 75% of the documents, and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts per kind and a digest of the pattern-based matches.

    Each span covers the full match, so an assignment span starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_full_match(span: Column) -> Column:
        kind_order = F.array_position(
            F.lit([*secret_scan.PATTERN_KINDS, secret_scan.NOVEL_KIND]), span["kind"]
        )
        fields = {
            "start": span["match_start"],
            "order": kind_order,
            "kind": span["kind"],
            "end": span["end"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    secrets_df = secret_scan.find_secrets(
        docs, secret_scan.find_frequent_identifiers(docs)
    )
    return secrets_df.withColumn(
        "spans", F.sort_array(F.transform("spans", to_full_match))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(
            _format_spans(
                filter_spans(*secret_scan.PATTERN_KINDS), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        F.size(filter_spans(secret_scan.NOVEL_KIND)).cast("long").alias("n_novel"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Serialize spans to a string, with colons between fields and commas between spans."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
