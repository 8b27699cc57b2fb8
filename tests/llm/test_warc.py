"""WARC archives round-trip, and each record is read exactly once regardless of split size."""

import gzip
import random
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pyarrow as pa
import pytest

from marketweave.llm.warc import read_archives, restore_pages, write_archives
from marketweave.llm.warc_records import (
    WarcArchive,
    CorruptArchiveError,
    encode_record,
    parse_message,
)
from tests.llm.corpus import generate_text
from tests.support import frame, rows

PAGES_SCHEMA = "page_id long, url string, html string, digest string, original string"


def generate_archive():
    """Build records of varied sizes; some embed gzip magic bytes or an archive, uncompressed."""
    rng = random.Random(4)
    nested_archive = b"".join(
        encode_record({"WARC-Type": "inner"}, rng.randbytes(90), 6) for _ in "abc"
    )
    blocks = [
        b"",
        nested_archive,
        rng.randbytes(150_000),
        b"\x1f\x8b\x08" * 30,
        nested_archive * 200,
        b"x",
        nested_archive,
    ]
    members = [encode_record({"WARC-Type": "resource"}, block, 0) for block in blocks]
    return blocks, b"".join(members)


def read_in_ranges(data, split_size):
    archive = WarcArchive(pa.BufferReader(data))
    starts = range(0, len(data), split_size)
    return [
        record.block
        for start in starts
        for record in archive.records_between(start, start + split_size)
    ]


@pytest.mark.parametrize("size", [173, 8_193, 70_000, 10**9])
def test_splits_read_each_record_exactly_once(size):
    blocks, data = generate_archive()
    assert read_in_ranges(data, size) == blocks


def test_split_can_start_at_any_byte_offset():
    blocks = [b"first", b"", b"third"]
    data = b"".join(encode_record({}, block, 6) for block in blocks)
    assert all(read_in_ranges(data, size) == blocks for size in range(1, len(data) + 1))


@pytest.mark.parametrize("size", [40, 100, 10**6])
def test_corrupt_archive_raises(size):
    members = [encode_record({}, b"record %d" % i, 6) for i in range(6)]
    # Simulate corruption: a truncated gzip member mid-file or at the end, and garbage bytes.
    truncated_mid_file = [*members[:3], members[3][:-9], *members[4:]]
    for corrupted in (truncated_mid_file, [*members, members[0][:20]], [b"?"]):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(b"".join(corrupted), size)


def test_parses_folded_and_mixed_case_headers():
    data = b"WARC/1.0\r\nwarc-TYPE:response\r\nNote: one\r\n\ttwo\r\nEmpty:\r\n\r\nbody\r\n\r\nend"
    headers = {"warc-type": "response", "note": "one two", "empty": ""}
    assert parse_message(data) == (headers, b"body\r\n\r\nend")


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip_with_deduplicated_payloads(
    at_scale, tmp_path, min_revisit_bytes
):
    bodies = ["<p>é🏠</p>"] * 30 + [
        "",
        None,
        "",
        "tiny",
        "tiny",
        "\r\n\r\nWARC/1.1\r\n\r\n",
    ]
    bodies.append(generate_text(random.Random(0), 30_000))
    pages = [
        (i - 2, f"https://site.example/{i}", body) for i, body in enumerate(bodies)
    ]
    pages += [pages[0], pages[29], (None, None, bodies[0]), (None, "", "only null")]
    pages_df = frame(
        at_scale, [(*page, "x", "y") for page in pages], PAGES_SCHEMA
    ).repartition(3)
    output_dir = tmp_path / "a folder"
    write_archives(pages_df, str(output_dir), min_revisit_bytes)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, h in pages
            if (h or "") == (html or "") and other_id is not None
        ]
        is_revisit = len(payload) >= min_revisit_bytes and page_id != max(
            matching_ids, default=None
        )
        type_and_ref = (
            ("revisit", max(matching_ids)) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    stored_df = read_archives(at_scale, str(output_dir), split_bytes=3_000)
    metadata_df = stored_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert Counter(rows(metadata_df)) == Counter(expected)
    assert Counter(rows(restore_pages(stored_df))) == Counter(
        (*p[:2], p[2] or "") for p in pages
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Record-ID") == len(pages)


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    # Synthetic malicious URL that attempts CRLF injection.
    pages_df = frame(
        spark,
        [(1, "http://a.example/b c\r\nWARC-Type: revisit", "x", None, None)],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path))
    actual_df = read_archives(spark, str(tmp_path)).select("record_type", "url")
    assert rows(actual_df) == [
        ("response", "http://a.example/b%20c%0D%0AWARC-Type:%20revisit")
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(frame(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert rows(read_archives(spark, str(tmp_path))) == []
