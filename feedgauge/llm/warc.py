"""Write web pages to WARC archives and read the captures back.

A large record may be stored as segments: a first record plus continuation records that reference it
as their origin, in any files and in any order. The reader groups segments by origin, concatenates them
by segment number and validates the total length before decoding the HTTP body, because a segment
boundary can fall anywhere in the chunk framing. Unsegmented records are never shuffled.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.files import list_files, open_stream, write_files
from feedgauge.llm.rows import deduplicate_by_id
from feedgauge.llm.scratch import Store, Workspace
from feedgauge.llm.warc_format import (
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)
from feedgauge.operators.joins import broadcast_if_small, lookup_join

# Maps column names to the WARC header fields they are read from. "Page-ID" is an extension field.
FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_CAPTURE_FIELDS = (
    "record_id",
    "record_type",
    "url",
    "date",
    "page_id",
    "payload_digest",
    "refers_to",
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Target sizes for archive files, record segments and HTTP body chunks, plus the gzip compression level."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 1 << 20
    chunk_bytes: int = 4096
    compression_level: int = 1


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``page_id, url, html`` in a new folder, one gzip member per record, and return the file manifest.

    The payload is the UTF-8 html, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the highest page id is stored as a response and the rest as revisit records. A null
    url becomes ``about:blank``, and characters invalid in a header are percent-encoded. Rows with a null
    id are dropped, and duplicate ids are resolved by taking the maximum ``(url, html)``. Large pages are
    segmented, never truncated. Other columns are ignored, and empty input produces no files.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            for page in batch.to_pylist():
                records = _iter_page_records(page, date, layout)
                yield page["page_id"], b"".join(
                    zlib.compress(raw, layout.compression_level, 31) for raw in records
                )

    url = F.coalesce("url", F.lit("about:blank"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    deduped = deduplicate_by_id(
        pages.select("page_id", url.alias("url"), payload.alias("payload")), "page_id"
    )
    with Workspace() as store:
        revisits = _find_revisits(
            deduped.filter(F.length("payload") >= min_revisit_bytes), store
        )
        with_revisits = deduped.join(
            broadcast_if_small(revisits, revisits.count()), "page_id", "left"
        )
        return write_files(
            with_revisits, encode_pages, folder, ".warc.gz", layout.file_bytes
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder``, returning one row per logical record.

    The columns are ``record_id, record_type, url, date, page_id, refers_to, segments, payload``,
    ``payload_digest`` (base32 SHA-1; a revisit has its declared digest and no payload) and ``status``:

    - ``ok``;
    - ``damaged``: the file is truncated or corrupt, or the record has no valid length;
    - ``missing_segment``: segments 1 to n do not each appear exactly once, or none declares the total length;
    - ``wrong_length``: the segment lengths do not sum to the declared total;
    - ``broken_chunks``: the chunk framing of the HTTP body is invalid.

    Only ``ok`` records have a payload. Identical segments are deduplicated, but duplicate
    unsegmented records are all returned. Missing header fields are null.
    """
    files = list_files(spark, folder, "*.{warc,warc.gz}")
    file_count, total_bytes = files.agg(F.count("*"), F.sum("length")).first()
    target_partitions = max(
        (total_bytes or 0) // _TASK_BYTES, 2 * spark.sparkContext.defaultParallelism
    )
    files = files.repartition(max(min(file_count, target_partitions), 1))

    status = F.when(F.col("block").isNull(), "damaged").otherwise("ok")
    unsegmented = _scan_records(files, segmented=False).select(
        *_CAPTURE_FIELDS, F.lit(1).alias("segments"), status.alias("status"), "block"
    )
    records = unsegmented.unionByName(
        reassemble_segments(_scan_records(files, segmented=True))
    )
    decoded = records.mapInArrow(
        _decode_payloads, records.withColumnRenamed("block", "payload").schema
    )
    return decoded.withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "date": F.try_to_timestamp("date"),
        }
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge rows of :data:`FIELDS` and ``block`` into one row per origin, with ``segments, status, block``.

    Each group holds all segments of one record, so the reassembled record must fit in a single row.
    """
    segment_number = F.col("number").try_cast("long")
    total_length = F.col("total_length").try_cast("long")
    segment = F.struct(segment_number.alias("number"), "block")
    # A segment with neither an origin id nor a record id gets its own group, keyed by content hash.
    origin_id = F.coalesce(
        "origin_id", "record_id", F.concat(F.lit("sha1:"), F.sha1("block"))
    )
    grouped = segments.groupBy(origin_id.alias("origin")).agg(
        F.max(F.when(segment_number == 1, F.struct(*_CAPTURE_FIELDS[1:]))).alias(
            "first"
        ),
        F.max(total_length).alias("total"),
        F.sort_array(
            F.collect_set(segment.withField("block", F.col("block").cast("string")))
        ).alias("pieces"),
    )
    sorted_segments = F.col("pieces")
    reassembled = grouped.withColumn(
        "block", F.array_join(sorted_segments["block"], "").cast("binary")
    )
    is_contiguous = F.forall(
        F.transform(sorted_segments["number"], lambda n, i: n.eqNullSafe(i + 1)),
        lambda ok: ok,
    )
    status = (
        F.when(F.exists(sorted_segments["block"], Column.isNull), "damaged")
        .when(~is_contiguous | F.col("total").isNull(), "missing_segment")
        .when(F.length("block") != F.col("total"), "wrong_length")
        .otherwise("ok")
    )
    columns = [
        F.col("origin").alias("record_id"),
        "first.*",
        F.size(sorted_segments).alias("segments"),
        status.alias("status"),
    ]
    return reassembled.select(*columns, "block")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _find_revisits(pages: DataFrame, store: Store) -> DataFrame:
    """Return ``page_id, original_id`` for pages whose payload duplicates that of a page with a higher id."""
    hashes = store(
        pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("content"))
    )
    hash_groups = hashes.groupBy("content").agg(
        F.max("page_id").alias("original_id"), F.count("*").alias("pages")
    )
    originals = store(hash_groups.filter("pages > 1").drop("pages"))
    matched = lookup_join(hashes, originals, ["content"], originals.count(), "inner")
    return store(
        matched.filter("page_id != original_id").select("page_id", "original_id")
    )


def _record_id(page_id: int, segment_number: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{segment_number}').urn}>"


def _iter_page_records(page: dict, date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    origin_id = _record_id(page["page_id"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
    }
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": profile,
            "WARC-Refers-To": _record_id(page["original_id"]),
        }
        yield format_record(response_fields | revisit_fields, _HTTP_HEAD)
        return

    block = _HTTP_HEAD + encode_chunked(page["payload"], layout.chunk_bytes)
    starts = range(0, len(block), layout.segment_bytes)
    for segment_number, start in enumerate(starts, 1):
        fields = response_fields
        if segment_number > 1:
            continuation = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page["page_id"], segment_number),
            }
            fields = (
                continuation | common_fields | {"WARC-Segment-Origin-ID": origin_id}
            )
        if len(starts) > 1:
            fields["WARC-Segment-Number"] = segment_number
            if segment_number == len(starts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield format_record(fields, block[start : start + layout.segment_bytes])


def _scan_records(files: DataFrame, segmented: bool) -> DataFrame:
    """Read :data:`FIELDS` and ``block`` for either the segmented or the unsegmented records in ``files``."""
    schema = pa.schema(
        [*[(name, pa.string()) for name in FIELDS], ("block", pa.binary())]
    )

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_stream(path) as file:
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if path.endswith(".gz")
                    else io.BufferedReader(file)
                )
                for fields, block in parse_records(stream):
                    if (FIELDS["number"] in fields) == segmented:
                        rows.append((*map(fields.get, FIELDS.values()), block))
                        buffered_bytes += len(block or b"") + 512
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    return files.mapInArrow(
        scan_files, ", ".join(f"{field.name} {field.type}" for field in schema)
    )


def _decode_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each ``block`` into its ``payload`` and recompute the digest. Revisits keep their declared digest."""
    for batch in batches:
        records = batch.to_pylist()
        for record in records:
            block = record.pop("block")
            record_type = record["record_type"]
            declared_digest, record["payload_digest"] = record["payload_digest"], None
            if record_type == "revisit":
                record["payload_digest"] = (
                    declared_digest and declared_digest.rpartition(":")[2].upper()
                )
            elif record["status"] == "ok":
                if (
                    payload := (
                        extract_http_payload(block)
                        if record_type == "response"
                        else block
                    )
                ) is None:
                    record["status"] = "broken_chunks"
                else:
                    record |= {
                        "payload": payload,
                        "payload_digest": payload_digest(payload),
                    }
        field_index = batch.schema.get_field_index("block")
        yield pa.RecordBatch.from_pylist(
            records, batch.schema.set(field_index, pa.field("payload", pa.binary()))
        )
