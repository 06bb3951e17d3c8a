"""Tests use synthetic archives, some of which are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest

from candlemill.llm.archive_formats import ArcRecord, CorruptRange, read_arc, read_warc
from candlemill.llm.archives import (
    convert_arc_files,
    list_archives,
    read_warc_files,
    resolve_revisits,
)
from tests.llm.support import collect_row_counts, make_df

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LARGE, SMALL = b"L" * 1000, b"s" * 999
# A payload containing bytes that look like ARC and WARC record headers.
PAYLOAD_WITH_FAKE_HEADERS = b"\n\nhttp://fake.test/ 192.0.2.1 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\x00\xff"


def record(version, url, block, date="19970102030405", kind="text/html"):
    v2_fields = " 200 5d41402abc4b2a76 - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def filedesc_record(version):
    return record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL IP-address\n".encode(),
        kind="text/plain",
    )


def parse_arc_bytes(content):
    return list(read_arc(io.BytesIO(content)))


@pytest.mark.parametrize("version", [1, 2])
def test_splits_records_by_declared_length(version):
    record_with_spaces = record(
        version,
        "http://a.test/a 1 b",
        HTTP_HEADERS + PAYLOAD_WITH_FAKE_HEADERS,
        "199701020304",
        "text/html; charset=utf-8",
    )
    first, second = parse_arc_bytes(
        filedesc_record(version)
        + record_with_spaces
        + record(version, "dns:a.test", b"")
    )
    expected_fields = (
        "http://a.test/a 1 b",
        "192.0.2.1",
        "1997-01-02T03:04:00Z",
        "text/html; charset=utf-8",
        HTTP_HEADERS,
        PAYLOAD_WITH_FAKE_HEADERS,
    )
    assert first == ArcRecord(len(filedesc_record(version)), *expected_fields)
    assert (second.url, second.head, second.payload) == ("dns:a.test", b"", b"")


def test_reports_corruption_and_continues_reading():
    valid_record = record(1, "http://a.test/", b"x")
    content = (
        filedesc_record(2)
        + filedesc_record(1)
        + b"junk\nmore junk\n"
        + valid_record
        + record(1, "u", b"", "19971340000000")
    )
    parsed = parse_arc_bytes(content + valid_record + valid_record[:-2])
    assert [getattr(entry, "problem", "good") for entry in parsed] == [
        "bad_header",
        "good",
        "bad_date",
        "good",
        "cut_off",
    ]
    truncated_gzip = gzip.GzipFile(
        fileobj=io.BytesIO(
            gzip.compress(valid_record) + gzip.compress(valid_record)[:15]
        )
    )
    assert list(read_arc(truncated_gzip))[-1] == CorruptRange(
        len(valid_record), "bad_compression"
    )


@pytest.fixture
def legacy(spark, tmp_path):
    v1_records = [
        filedesc_record(1),
        record(1, "http://a.test/later", HTTP_HEADERS + LARGE, "19990101000000"),
        *[record(1, "http://a.test/small", HTTP_HEADERS + SMALL)] * 2,
        record(1, "http://a.test/mimic", HTTP_HEADERS + PAYLOAD_WITH_FAKE_HEADERS),
        record(1, "http://a.test/empty", HTTP_HEADERS),
    ]
    v2_records = [
        filedesc_record(2),
        *[record(2, "http://b.test/tied", HTTP_HEADERS + LARGE)] * 2,
        record(2, "ftp://b.test/long file", b"0123456789" * 1_000_000, kind="no-type"),
        b"junk\n",
    ]
    (tmp_path / "old" / "deeper").mkdir(parents=True)
    (tmp_path / "old" / "crawl.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "old" / "deeper" / "crawl.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    return list_archives(spark, str(tmp_path / "old"))


def test_round_trip_with_revisits_across_files(legacy, tmp_path, split_everything):
    converted = convert_arc_files(legacy, str(tmp_path / "new"))
    assert collect_row_counts(
        converted, "n_records", "n_revisits", "size(damage)"
    ) == Counter([(5, 1, 0), (3, 1, 1)])
    records = resolve_revisits(read_warc_files(converted), "url", "payload")
    assert collect_row_counts(
        records.filter("is_intact"),
        "url",
        "record_type",
        "original.url",
        "original.payload",
    ) == Counter(
        [
            ("http://a.test/later", "revisit", "http://b.test/tied", LARGE),
            *[("http://a.test/small", "response", "http://a.test/small", SMALL)] * 2,
            (
                "http://a.test/mimic",
                "response",
                "http://a.test/mimic",
                PAYLOAD_WITH_FAKE_HEADERS,
            ),
            ("http://a.test/empty", "response", "http://a.test/empty", b""),
            ("http://b.test/tied", "response", "http://b.test/tied", LARGE),
            ("http://b.test/tied", "revisit", "http://b.test/tied", LARGE),
            (
                "ftp://b.test/long%20file",
                "resource",
                "ftp://b.test/long%20file",
                b"0123456789" * 1_000_000,
            ),
        ]
    )


def test_conversion_is_idempotent_and_writes_standard_warc_records(
    spark, legacy, tmp_path
):
    convert_arc_files(legacy, str(tmp_path / "new"))
    first_output = {
        path.name: path.read_bytes() for path in (tmp_path / "new").iterdir()
    }
    paths = [tuple(row) for row in legacy.collect()]
    convert_arc_files(
        make_df(spark, [*paths, *paths, (None,)], "path string"), str(tmp_path / "new")
    )
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "new").iterdir()
    } == first_output

    records = [
        fields
        for content in first_output.values()
        for fields, _ in read_warc(io.BytesIO(gzip.decompress(content)))
    ]
    assert len({fields["warc-record-id"] for fields in records}) == 10
    (revisit,) = [
        fields
        for fields in records
        if fields.get("warc-target-uri") == "http://a.test/later"
    ]
    assert (
        revisit["warc-payload-digest"]
        == "sha1:" + base64.b32encode(hashlib.sha1(LARGE).digest()).decode()
    )
    assert (revisit["warc-date"], revisit["warc-refers-to-date"]) == (
        "1999-01-01T00:00:00Z",
        "1997-01-02T03:04:05Z",
    )
    assert revisit["content-length"] == str(len(HTTP_HEADERS))


def test_empty_input(spark, tmp_path):
    converted = convert_arc_files(
        make_df(spark, [], "path string"), str(tmp_path / "new")
    )
    assert read_warc_files(converted).collect() == []
