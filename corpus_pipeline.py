"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes a session, the previous stage's output and the data directory. All stages but the last preserve the
input columns, regardless of their names. Empty input produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import cli
from reelrank.llm import bpe, decontamination, language, secret_scan, simhash
from reelrank.llm.queries import TOKENIZER_FILE, is_held_out, read_table
from reelrank.sources.dataset import Dataset
from reelrank.sources.output import JobOutput
from reelrank.sources.scratch import ScratchManager, materialize

# Minimum fraction of a text's n-grams that must match its language. Allows half of a text to be in another language.
MIN_LANGUAGE_SCORE = 0.3


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages labelled in ``docs``.

    The filter ignores a document's own label, null or not, and treats duplicate rows identically. If the model
    learns no languages, all documents with letters are kept.
    """
    model = language.train_language_model(docs.filter(~is_held_out()))
    scored_df = language.identify_languages(_nest_row_with_text(docs), model)
    min_score = MIN_LANGUAGE_SCORE if model.languages else 0
    return scored_df.filter(
        (F.col("n_grams") > 0) & (F.col("score") >= min_score)
    ).select("doc.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null ids sort last, identical rows collapse to one, and null and empty texts count as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the words overlap with benchmark passages.

    All other rows pass through unchanged, including null, empty and duplicate documents.
    """
    flagged_df = decontamination.find_contamination(
        _nest_row_with_text(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` where the text changed.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    redacted_df = secret_scan.redact_secrets(
        _nest_row_with_text(docs), secret_scan.find_frequent_identifiers(docs)
    )
    n_chars = F.when(F.col("text") != F.col("doc.text"), F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted_df.select(doc.alias("doc")).select("doc.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as little-endian 32-bit token ids, with SHA-256 digests of the ids and the decoded text.

    No rows are dropped. A null or empty text produces no tokens.
    """
    return bpe.encode_and_decode(
        docs, bpe.BpeTokenizer.from_file(TOKENIZER_FILE)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A stage's scratch tables are deleted as soon as the next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = ScratchManager()
    for _, stage in STAGES:
        current_scratch = ScratchManager()
        with current_scratch.collecting():
            docs = materialize(stage(spark, docs, sf_dir))
        previous_scratch.clear()
        previous_scratch = current_scratch
    return docs


def publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages, save each output under its stage name and return the document count per stage.

    Rerunning with the same ``out_dir`` resumes after the last completed stage. Changing the benchmark reruns only
    decontamination and later stages; changing the vocabulary reruns only the encoding.
    """
    dataset = Dataset(spark, data_dir)
    stage_dependencies = {
        filter_by_language: MIN_LANGUAGE_SCORE,
        drop_contaminated: dataset.stamp("benchmark"),
        encode_tokens: bpe.read_tokenizer_json(TOKENIZER_FILE),
    }
    docs = read_table(spark, data_dir, "documents")
    output = JobOutput(spark, out_dir, dataset.stamp("documents"))
    tables = {"documents": docs}
    for name, stage in STAGES:
        output = output.depending_on(name, stage_dependencies.get(stage))
        docs = tables[name] = output.table(name, partial(stage, spark, docs, data_dir))
    counts = (
        table.agg(
            F.lit(position).alias("position"),
            F.lit(name).alias("stage"),
            F.count("*").alias("n_documents"),
        )
        for position, (name, table) in enumerate(tables.items())
    )
    return reduce(DataFrame.union, counts).orderBy("position")


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside its ``text``, so operators cannot overwrite the original columns."""
    return docs.select(F.struct("*").alias("doc"), "text")


if __name__ == "__main__":
    cli.main(
        jobs={"publish": publish},
        program="corpus_pipeline.py",
        description=__doc__.splitlines()[0],
    )
