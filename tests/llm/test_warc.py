import gzip
from collections import Counter
from hashlib import sha1
from random import Random

import pyarrow as pa
import pytest

from tabscore.llm import queries
from tabscore.llm.warc import records_to_pages, list_archives, read_warc, write_warc
from tabscore.llm.warc_format import WarcReader, encode_record
from tabscore.sources.tables import read_table
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import make_random_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_resource_record(payload: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, payload)


def read_in_ranges(data: bytes, split_bytes: int) -> list[bytes]:
    reader = WarcReader(pa.BufferReader(data), "test")
    splits = (
        reader.records(start, start + split_bytes)
        for start in range(0, len(data), split_bytes)
    )
    return [record.payload for records in splits for record in records]


@pytest.mark.parametrize("size", [61, 5000, 10**7])
def test_splits_read_each_record_once_even_with_nested_archive(size):
    rng = Random(0)
    # The outer record is stored uncompressed so that the inner archive's bytes appear in it verbatim.
    inner = make_resource_record(b"inner") * 2
    nested = rng.randbytes(3000) + inner + rng.randbytes(3000)
    payloads = [
        b"",
        b"a\r\n\r\nb",
        nested,
        b"\x1f\x8b\x08" * 9,
        rng.randbytes(150_000),
        b"z",
    ]
    members = [make_resource_record(payload) for payload in payloads]
    members[2] = gzip.compress(gzip.decompress(members[2]), compresslevel=0)
    assert inner in members[2]
    assert read_in_ranges(b"".join(members), size) == payloads


@pytest.mark.parametrize("size", [50, 10**6])
def test_corrupt_records_raise_instead_of_being_skipped(size):
    data = b"".join(make_resource_record(b"%d" % n) for n in range(20))
    # Deliberately corrupted inputs: an overwritten byte range and a truncated file.
    for corrupted in (data[:700] + b"\x00" * 20 + data[720:], data[:-3]):
        with pytest.raises(ValueError, match="Damaged WARC record"):
            read_in_ranges(corrupted, size)


def test_round_trip_with_revisits_and_edge_cases(spark, cluttered, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    rows = [(n, f"https://a.example/{n}", large_html) for n in range(30)]
    rows += [
        (40, "u\r\nWARC-Type: x", small_html),
        (41, None, small_html),
        (42, "u", None),
        (43, "u", ""),
    ]
    rows += [
        (None, "u", large_html),
        (44, "u", make_random_text(300_000, 0)),
        rows[0],
        rows[29],
    ]
    write_warc(cluttered(PAGE_SCHEMA, rows).repartition(3), str(tmp_path / "a b"))
    records = read_warc(
        list_archives(spark, str(tmp_path / "a b")), split_bytes=100_000
    )

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 29
        record_fields = (
            ("revisit", 29, None) if is_revisit else ("response", None, html or "")
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *record_fields)
        )
    assert Counter(records_to_pages(records).drop("url").collect()) == Counter(expected)

    headers = [row.headers for row in records.select("headers").collect()]
    (target_id,) = {
        fields["warc-refers-to"] for fields in headers if "warc-refers-to" in fields
    }
    assert {
        fields["page-id"] for fields in headers if fields["warc-record-id"] == target_id
    } == {"29"}
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "a b").iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(cluttered(PAGE_SCHEMA, rows), str(tmp_path / "a b"))


def test_empty_input_produces_no_records(table, tmp_path):
    assert read_warc(write_warc(table(PAGE_SCHEMA, []), str(tmp_path))).isEmpty()


def test_round_trip_preserves_sample_page_digests(spark, small_tables):
    pages = read_table(spark, small_tables, "pages")
    expected = pages.selectExpr(
        "page_id", "octet_length(html)", "sha1(html)", "'response'", "NULL"
    )
    assert collect_sorted_tuples(
        queries.warc_round_trip(spark, small_tables)
    ) == collect_sorted_tuples(expected)
