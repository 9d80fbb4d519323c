"""Tests for reading and writing WARC files. All archives, including the corrupt ones, are synthetic."""

import gzip
from collections import Counter

import pytest

from relval.llm import warc, warc_format
from tests.builders import frame
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import collect_sorted_rows

WARC_HEADERS = {
    "WARC-Type": "response",
    "WARC-Date": "2020-01-01T00:00:00Z",
    "WARC-Target-URI": "http://a.example/",
}


def test_edge_case_pages_round_trip_when_segments_span_files(
    spark, tmp_path, nothing_broadcastable
):
    long_page = generate_text(9000, 1, "fr")
    warc_like_page = "\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    expected = [
        (1, None, "revisit", 2),
        (2, "", "response", None),
        (3, long_page, "revisit", 9),
        (None, long_page, "revisit", 9),
        (9, long_page, "response", None),
        (9, long_page, "response", None),
        (9, warc_like_page, "response", None),
        (None, "😀", "response", None),
    ]
    urls = {1: None, 3: "http://é.example/a b\r\nBad: field"}
    rows = [(page_id, urls.get(page_id, "x"), html) for page_id, html, *_ in expected]
    pages = with_colliding_columns(
        frame(spark, "page_id long, url string, html string", rows)
    )
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        pages, str(archive_dir), segment_bytes=1001, chunk_bytes=333, file_bytes=20_000
    )

    records = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir))
    ).collect()
    actual = Counter(
        (row.page_id, row.payload.decode(), row.record_type, row.refers_to)
        for row in records
    )
    assert actual == Counter(
        (page_id, html or "", *rest) for page_id, html, *rest in expected
    )
    assert {row.problem for row in records} == {None}
    assert {row.url for row in records} == {
        "x",
        "about:blank",
        "http://%C3%A9.example/a%20b%0D%0ABad:%20field",
    }
    contents = [
        gzip.decompress(path.read_bytes())
        for path in archive_dir.glob("*.warc.gz")
        if path.stat().st_size
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in contents
    )
    assert any(
        content.startswith(b"WARC/1.1\r\nWARC-Type: continuation")
        for content in contents
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = frame(
        spark,
        "page_id long, html string, url string",
        enumerate(["abc", "abc", "abcd", "abcd"]),
    )
    warc.write_archives(pages, str(tmp_path / "out"), min_revisit_bytes=4)
    record_types = collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path / "out")), "page_id", "record_type"
    )
    assert record_types == list(
        enumerate(["response", "response", "revisit", "response"])
    )


def test_corruption_is_reported_per_record(spark, tmp_path):
    def make_segments(record_id: str, **extra_headers: str) -> list[bytes]:
        return list(
            warc_format.segments(
                WARC_HEADERS | {"WARC-Record-ID": record_id} | extra_headers,
                bytes(range(220, 250)),
                10,
            )
        )

    intact, missing_middle, missing_last, missing_first, bad_length = map(
        make_segments, ["intact", "gapped", "cut", "headless", "short"]
    )
    bad_length[2] = bad_length[2].replace(b"Total-Length: 30", b"Total-Length: 31")
    bad_digest = make_segments("forged", **{"WARC-Payload-Digest": "sha1:" + "A" * 32})
    orphan = warc_format.record(
        {"WARC-Type": "revisit", "WARC-Record-ID": "orphan", "WARC-Refers-To": "gone"},
        b"",
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                intact[2],
                *missing_middle[::2],
                *missing_last[:2],
                *missing_first[1:],
                *bad_length,
                orphan[:-9],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join([intact[1], intact[0], intact[1], *bad_digest, orphan]))
    )

    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).collect()
    assert {row.record_id: row.problem for row in records} == {
        "intact": None,
        "gapped": "missing or conflicting segments",
        "cut": "missing or conflicting segments",
        warc_format.record_id("headless", 2): "missing or conflicting segments",
        "short": "wrong total length",
        "forged": "wrong payload digest",
        "orphan": "missing response",
        None: "not a WARC record",
    }
    assert [row.payload for row in records if not row.problem] == [
        bytes(range(220, 250))
    ]


def test_payload_excludes_chunk_extensions_and_trailers():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
    chunked_body = b"A;note=1\r\n0123\r\n6789\r\n1\r\n!\r\n0\r\nA: b\r\n\r\n"
    assert warc_format.extract_http_payload(headers + chunked_body) == b"0123\r\n6789!"
    assert (
        warc_format.extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\n!") == b"1\r\n!"
    )
    for body in (b"", b"5\r\nabc", b"2\r\nabc\r\n0\r\n\r\n", b"zz\r\n"):
        with pytest.raises(warc_format.MalformedDataError):
            warc_format.extract_http_payload(headers + body)
