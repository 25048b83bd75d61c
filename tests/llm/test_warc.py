"""Tests for WARC round trips, revisit records and payloads that look like records."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from gaugeflow.llm.warc import read_archives, write_archives
from gaugeflow.llm.warc_records import format_record
from tests.build import make_df, collect_tuples
from tests.llm.build import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DATE = "2025-01-01T00:00:00Z"


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def record(page_id: int, payload: bytes) -> bytes:
    return format_record(page_id, "http://pages.example/", payload, None, DATE)


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    spark, tmp_path, compress
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(page_id, None, html) for page_id, html in enumerate(EDGE_CASE_TEXTS)]
    rows += [(page_id, "u", large_html) for page_id in (20, 20, 22, 22, None)]
    rows += [
        (30, "a b\r\nWARC-Type: x", small_html),
        (31, "", small_html),
        (40, "u", generate_text(1, 900) * 900),
    ]
    file_count = write_archives(
        make_pages_df(spark, rows).coalesce(2), str(tmp_path), 1000, compress, 2000
    )
    assert file_count == len(list(tmp_path.iterdir())) > 2

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        refers_to = 22 if page_id == 20 else None
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            stored_payload,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    actual = collect_tuples(read_archives(spark, str(tmp_path)), *columns, "url")
    rows.sort(key=lambda row: -1 if row[0] is None else row[0])
    assert [row[:-1] for row in actual] == [
        make_expected_row(page_id, html) for page_id, _, html in rows
    ]
    assert {row[-1] for row in actual} == {None, "u", "a%20b%0D%0AWARC-Type:%20x"}


def test_ignores_records_embedded_in_payloads(spark, tmp_path):
    # Synthetic payloads: sequences of well-formed records that end right at the next real record.
    rng = random.Random(5)
    embedded_records = [
        b"".join(record(-1, rng.randbytes(n * 40)) for _ in range(n)) for n in range(8)
    ]
    uncompressed = [
        record(page_id, payload[:-4])
        for page_id, payload in enumerate(embedded_records)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(uncompressed))
    gzip_members = gzip.compress(record(-1, b"decoy")) * 6
    gzipped = [
        gzip.compress(record(8 + i, gzip_members), compresslevel=0) for i in range(5)
    ]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(gzipped))
    (tmp_path / "empty.warc").touch()
    actual = collect_tuples(
        read_archives(spark, str(tmp_path), split_bytes=700), "page_id", "payload"
    )
    assert actual == list(
        enumerate(
            [*(payload[:-4] for payload in embedded_records), *[gzip_members] * 5]
        )
    )


def test_truncated_file_raises_if_strict_else_returns_complete_records(spark, tmp_path):
    third_party_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "cut.warc").write_bytes(
        third_party_record + record(1, b"one") + record(2, b"two")[:-9]
    )
    with pytest.raises(PythonException, match="no whole record at offset"):
        read_archives(spark, str(tmp_path)).collect()
    actual = collect_tuples(
        read_archives(spark, str(tmp_path), strict=False), "record_type", "payload"
    )
    assert actual == [("resource", b"hi"), ("response", b"one")]
