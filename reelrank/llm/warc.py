"""Derived WARC records: a metadata record and a plain-text conversion record for each response in a web archive.

Both reference the source response, and the metadata record also references the conversion record. Their ids are
derived deterministically from the response, so retries and reruns write identical bytes. Conversion needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.columns import BATCH_BYTES, apply_arrow_udf, explode_structs
from reelrank.llm.html_tokens import TextBlock, iter_start_tags, tokenize
from reelrank.llm.warc_records import (
    RECORD_END,
    MalformedRecordError,
    Message,
    iter_archive_records,
    decode_body,
    digest,
    verify_digest,
    format_record,
    parse_message,
    parse_record,
    extract_payload,
)

_DERIVED_RECORD_FIELDS = (
    "record_type: string, record_id: string, refers_to: string, target_uri: string, block_digest: string, "
    "source_payload_digest: string, source_intact: boolean, problem: string, record: binary"
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``record`` from the plain or gzipped archives at ``path``, with its ``file`` and ``position``.

    Archives are not splittable, so each is read by a single task and is limited to 2 GB. A corrupt or truncated section
    of a gzipped archive yields a null record, which `derive_records` reports; the surrounding records are still read.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, buffered_bytes = [], 0
                for position, record in enumerate(
                    iter_archive_records(memoryview(content.as_buffer()))
                ):
                    rows.append(
                        {"file": file_path, "position": position, "record": record}
                    )
                    buffered_bytes += len(record or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(
        split_archives, "file string, position long, record binary"
    )


def derive_records(records: DataFrame, *, record: str = "record") -> DataFrame:
    """Return a row with ``record_type`` metadata for each response, plus a conversion row if it contains HTML or text.

    A metadata record is JSON with all WARC and HTTP headers of the source, its digests, and the page's title, meta
    tags and links. A conversion record contains all visible text, one block per line. The following columns are added,
    replacing any with the same name; other input columns are copied to each output row:

    - ``record``: the complete new record, with its ``record_id`` and ``block_digest``;
    - ``refers_to``, ``target_uri`` and ``source_payload_digest``: taken from the source headers; the digest is
      computed if missing;
    - ``source_intact``: whether the source's declared digests match its content, or null if it declares none;
    - ``problem``: the reason no conversion record was produced.

    Non-response records are dropped. A record that is null, empty, malformed or missing an id yields a single row with
    only ``problem`` set. Bodies are never truncated, and an empty body yields empty text. Duplicate records yield
    duplicate output rows. Empty input yields an empty result.
    """
    source = F.coalesce(F.col(record).cast("binary"), F.lit(b""))

    def derive_batch(sources: pa.Array) -> dict:
        return {
            "derivatives": [
                _build_derived_records(data) for data in sources.to_pylist()
            ]
        }

    return explode_structs(
        records,
        apply_arrow_udf(
            derive_batch, f"derivatives array<struct<{_DERIVED_RECORD_FIELDS}>>", source
        )["derivatives"],
    )


def write_archives(derived_records: DataFrame, path: str) -> None:
    """Write the output of `derive_records` to a new directory as gzipped archives, partitioned by record type."""
    text = F.col("record").cast("string")
    df = derived_records.dropna(subset="record").select(
        "record_type", F.left(text, F.length(text) - len(RECORD_END))
    )
    df.write.partitionBy("record_type").text(
        path, compression="gzip", lineSep=RECORD_END
    )


def _build_derived_records(data: bytes) -> list[dict]:
    try:
        source = parse_record(data)
    except MalformedRecordError as error:
        return [{"problem": str(error)}]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    source_id, uri, date = (
        source.get(name) for name in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    if not source_id:
        return [{"problem": "no record id"}]

    metadata, text = _inspect_response(source)
    bodies = {
        "metadata": (
            "application/json",
            json.dumps(metadata, ensure_ascii=False, separators=(",", ":")).encode(),
        )
    }
    if text is not None:
        bodies["conversion"] = "text/plain; charset=utf-8", text.encode()
    ids = {
        record_type: f"<urn:uuid:{uuid5(NAMESPACE_URL, record_type + source_id + metadata['block_digest'])}>"
        for record_type in bodies
    }
    base_row = {
        "refers_to": source_id,
        "target_uri": uri,
        "source_payload_digest": source.get("WARC-Payload-Digest")
        or metadata["payload_digest"],
        "source_intact": metadata["intact"],
        "problem": metadata.get("problem"),
    }
    rows = []
    for record_type, (content_type, body) in bodies.items():
        row = base_row | {
            "record_type": record_type,
            "record_id": ids[record_type],
            "block_digest": digest(body),
        }
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": ids[record_type],
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                ids.get("conversion") if record_type == "metadata" else None
            ),
            "WARC-Block-Digest": row["block_digest"],
            "Content-Type": content_type,
        }
        rows.append(row | {"record": format_record(headers, body)})
    return rows


def _inspect_response(source: Message) -> tuple[dict, str | None]:
    """Return a response's metadata and its extracted text, if any."""
    metadata, text = {
        "warc_version": source.first_line,
        "warc_fields": source.fields,
    }, None
    raw_body = payload = source.body
    try:
        response = parse_message(source.body, "HTTP")
        raw_body, payload = response.body, extract_payload(response)
        metadata |= {"http_status": response.first_line, "http_fields": response.fields}
        media_type = (
            (response.get("Content-Type") or _HTML_TYPES[0])
            .partition(";")[0]
            .strip()
            .lower()
        )
        if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
            raise MalformedRecordError("not text")
        text = decode_body(response)
        if media_type in _HTML_TYPES:
            metadata["html"] = _extract_page_metadata(text)
            text = "\n".join(
                [token.text for token in tokenize(text) if isinstance(token, TextBlock)]
            )
    except MalformedRecordError as error:
        metadata["problem"] = str(error)

    # Crawlers differ on whether the payload digest includes the transfer encoding, so accept either form.
    declared_digest = source.get("WARC-Payload-Digest")
    payload_matches = verify_digest(declared_digest, payload) or verify_digest(
        declared_digest, raw_body
    )
    checks = {
        payload_matches,
        verify_digest(source.get("WARC-Block-Digest"), source.body),
    } - {None}
    metadata |= {
        "block_digest": digest(source.body),
        "payload_digest": digest(payload),
        "payload_bytes": len(payload),
    }
    return metadata | {"intact": all(checks) if checks else None}, text


def _extract_page_metadata(html: str) -> dict:
    metadata = {"title": None, "metas": [], "links": []}
    for tag, attributes in iter_start_tags(html, "title", "meta", "a", "link", "img"):
        if tag == "title":
            metadata["title"] = metadata["title"] or " ".join(
                attributes["text"].split()
            )
        elif tag == "meta":
            metadata["metas"].append(attributes)
        elif url := attributes.get("href") or attributes.get("src"):
            metadata["links"].append({"tag": tag, "url": url})
    return metadata
