"""WARC archives of web pages: a writer that deduplicates payloads, and a splittable reader."""

import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketweave.functions.frames import get_shuffle_partitions
from marketweave.llm.files import require_empty_folder, open_file, publish
from marketweave.llm.tasks import SLICE_BYTES, map_batches, slices
from marketweave.llm.warc_records import (
    WarcArchive,
    WarcRecord,
    encode_record,
    encode_message,
    parse_message,
)
from marketweave.operators.skew import lookup_join
from marketweave.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> None:
    """Write one record per row of ``pages`` to ``*.warc.gz`` files in a new folder.

    The payload is the UTF-8 encoded ``html``, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as a
    response and the others as revisits that refer to it. Null ids sort lowest, and duplicate rows
    produce identical records. Null ids and URLs are omitted from the header, and whitespace in URLs
    is percent-encoded. Other columns are not stored.
    """
    target = require_empty_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span].to_pylist()
            for batch in batches
            for span in slices(batch["payload"])
        )
        if (first := next(chunks, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
        with publish(target, name) as stream:
            for chunk in chain([first], chunks):
                stream.write(
                    b"".join(
                        _encode_page_record(page, warc_date, level) for page in chunk
                    )
                )
        yield pa.record_batch([[name]], names=["file"])

    output_files = map_batches(
        _with_originals(pages, min_revisit_bytes), write_partition, "file string"
    )
    output_files.write.format("noop").mode("overwrite").save()


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with their payload digest and, for revisits, the ``original`` page."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    duplicate_digests = materialize(
        originals.where(F.col("copies") > 1).drop("copies"), "originals"
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    joined = lookup_join(hashed_pages, duplicate_digests, "digest", "left")
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _encode_page_record(page: dict, warc_date: str, level: int) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = encode_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else payload
    )
    return encode_record(fields, block, level)


def _record_id(page: dict, digest: bytes) -> str:
    record_hash = sha1(digest + f"{page['page_id']} {page['url']}".encode()).digest()
    return f"<urn:uuid:{UUID(bytes=record_hash[:16], version=5)}>"


def _target_uri(page: dict) -> str | None:
    return page["url"] and _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"]
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Recursively read ``*.warc.gz`` files from any WARC writer into ``RECORD_SCHEMA`` rows.

    Files are divided into splits of ``split_bytes``, which tasks read independently without an
    index. The payload of an HTTP message is its body. A revisit has a null payload but reports the
    size and base32 SHA-1 of the payload it refers to. Missing fields are null. The read fails if a
    file is corrupt.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = files.where(F.col("length") > 0).select(
        "_metadata.file_path", starts.alias("start")
    )

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            path, start = split["file_path"], split["start"]
            with open_file(path) as file:
                for record in WarcArchive(file).records_between(
                    start, start + split_bytes
                ):
                    yield {"file": path, **_record_to_row(record)}

    repartitioned = splits.repartition(get_shuffle_partitions(spark))
    return map_batches(
        repartitioned,
        lambda batches: _batch_rows(read_splits(batches)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from response and revisit records.

    ``html`` is null for a revisit with no matching response.
    """
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop("payload")
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved = responses.unionByName(
        lookup_join(revisits, payloads, "payload_digest", "left")
    )
    html = F.make_valid_utf8(F.col("payload").cast("string"))
    return resolved.select("page_id", "url", html.alias("html"))


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_message(record.block) if is_http else ({}, record.block)
    )
    if fields.get("warc-type") == "revisit":
        digest = (
            fields.get("warc-payload-digest", "").upper().removeprefix("SHA1:") or None
        )
        size = _parse_int(http_headers.get("content-length"))
        payload = None
    else:
        size = len(payload)
        digest = b32encode(sha1(payload).digest()).decode()
    return {
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _batch_rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about ``SLICE_BYTES``, regardless of row count."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"") + 256
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
