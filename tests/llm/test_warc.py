"""Archives read back exactly, and damage is named. All pages and broken records are made up for the tests."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone
from pathlib import Path

import pytest

from feedgauge.llm.jobs import page_archive
from feedgauge.llm.warc import ArchiveLayout, read_warc, write_warc
from feedgauge.llm.warc_format import encode_chunked, extract_http_payload
from tests.llm.corpus import collect_by_id, make_dataframe, generate_text, write

SCHEMA = "page_id long, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
RESPONSE = (
    HTTP_HEADERS
    + b"4;name=value\r\n\xffiki\r\nA\r\npedia\r\n in\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"\xffikipedia\r\n in"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block, **fields):
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{headers}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segments(origin, total=len(RESPONSE)):
    """Split ``RESPONSE`` into at least 11 segment records, so numeric and lexicographic order differ."""
    first_block, *remaining_blocks = [
        RESPONSE[start : start + 9] for start in range(0, len(RESPONSE), 9)
    ]
    records = [record(first_block, Type="response", Record_ID=origin, Segment_Number=1)]
    for number, block in enumerate(remaining_blocks, 2):
        final_fields = (
            {"Segment_Total_Length": total} if number > len(remaining_blocks) else {}
        )
        records.append(
            record(
                block,
                Type="continuation",
                Segment_Origin_ID=origin,
                Segment_Number=number,
                **final_fields,
            )
        )
    return records


def test_pages_round_trip_across_segments_chunks_and_files(spark, out_dir):
    warc_like_html = "WARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\0é😀"
    htmls = [
        warc_like_html,
        warc_like_html * 20,
        generate_text(1, 40_000),
        "x" * 64,
        "same",
        "same",
        "tiny",
        None,
        "",
        warc_like_html,
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        rows[1],
        (None, None, "no id"),
        (20, "a b\r\nWARC-Type: é", "odd"),
        (21, None, "odd"),
    ]
    layout = ArchiveLayout(file_bytes=500, segment_bytes=100, chunk_bytes=16)
    captured_at = datetime(2022, 6, 1, tzinfo=timezone.utc)
    pages_df = make_dataframe(
        spark, rows, SCHEMA, ["payload", "original_id", "content"]
    )
    assert (
        write_warc(
            pages_df, out_dir, layout, min_revisit_bytes=4, captured_at=captured_at
        ).count()
        > 3
    )

    actual = collect_by_id(read_warc(spark, out_dir), "page_id")
    payloads = {
        page_id: (html or "").encode()
        for page_id, _, html in rows
        if page_id is not None
    }
    assert {page_id: row.payload_digest for page_id, row in actual.items()} == {
        page_id: digest(payload) for page_id, payload in payloads.items()
    }
    assert {page_id: row.payload for page_id, row in actual.items()} == payloads | {
        0: None,
        4: None,
    }
    assert {
        page_id: row.refers_to
        for page_id, row in actual.items()
        if row.record_type == "revisit"
    } == {
        0: actual[9].record_id,
        4: actual[5].record_id,
    }
    assert {(row.status, row.date.timestamp()) for row in actual.values()} == {
        ("ok", captured_at.timestamp())
    }
    assert (actual[20].url, actual[21].url) == (
        "a%20b%0D%0AWARC-Type:%20%C3%A9",
        "about:blank",
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    complete, missing_middle, missing_last, missing_first = map(
        segments, ("<whole>", "<gap>", "<open>", "<headless>")
    )
    plain_records = [
        *complete[::-2],
        *missing_middle[:3],
        *missing_middle[4:],
        *missing_last[:-1],
        b"noise between records\r\n",
        *missing_first[1:],
    ]
    gzip_records = [*complete[::2], *complete[1::2], *segments("<short>", total=999)]
    gzip_records += [
        record(HTTP_HEADERS + b"5\r\nab", Type="response", Record_ID="<chunks>")
    ]
    gzip_records += [record(b"about", Type="warcinfo", Record_ID="\r\n <folded>")]
    (tmp_path / "a.warc").write_bytes(
        b"".join(plain_records)
        + record(RESPONSE, Type="response", Record_ID="<cut>")[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    truncated_gzip = gzip.compress(
        record(generate_text(1, 9_000).encode(), Type="resource", Record_ID="<lost>")
    )[:-5_000]
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(record(b"fine", Type="resource", Record_ID="<fine>"))
        + truncated_gzip
    )

    actual = collect_by_id(read_warc(spark, str(tmp_path)), "record_id")
    assert {
        record_id: (row.status, row.payload) for record_id, row in actual.items()
    } == {
        "<whole>": ("ok", PAYLOAD),
        "<folded>": ("ok", b"about"),
        "<fine>": ("ok", b"fine"),
        "<gap>": ("missing_segment", None),
        "<open>": ("missing_segment", None),
        "<headless>": ("missing_segment", None),
        "<short>": ("wrong_length", None),
        "<chunks>": ("broken_chunks", None),
        "<cut>": ("damaged", None),
        "<lost>": ("damaged", None),
    }
    assert actual["<whole>"].segments == len(complete) > 10


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"zz\r\n",
        b"2\r\nabc\r\n0\r\n\r\n",
        b"2\r\nab\r\n",
        b"-1\r\n",
        b"F" * 30 + b"\r\n",
    ],
)
def test_malformed_chunked_encoding_returns_no_payload(body):
    assert extract_http_payload(HTTP_HEADERS + body) is None


def test_decodes_chunked_and_unchunked_bodies():
    assert [
        extract_http_payload(HTTP_HEADERS + encode_chunked(PAYLOAD[:size], 4))
        for size in range(10)
    ] == [PAYLOAD[:n] for n in range(10)]
    assert (
        extract_http_payload(b"HTTP/1.0 200 OK\nServer: old\n\n2\r\nab") == b"2\r\nab"
    )


def test_job_resolves_revisits_to_highest_page_id(spark, tmp_path, out_dir):
    pages = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", "é" * 9_000),
        *[(page_id, "u", "copy") for page_id in range(10, 700)],
    ]
    actual = collect_by_id(
        page_archive(spark, write(tmp_path, pages=pages), out_dir=out_dir), "page_id"
    )
    assert {page_id: row[1:5] for page_id, row in actual.items()} == {
        1: (0, digest(b""), "revisit", 2),
        2: (0, digest(b""), "response", None),
        3: (18_000, digest("é".encode() * 9_000), "response", None),
        **{page_id: (4, digest(b"copy"), "revisit", 699) for page_id in range(10, 699)},
        699: (4, digest(b"copy"), "response", None),
    }
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in Path(out_dir).rglob("*.gz")
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert page_archive(spark, write(tmp_path)).isEmpty()
