"""Exact round trips through the content-addressed archive."""

import base64
import hashlib
import re

import pytest

from libretto.llm.warc import (header_field, read_archive, referred_page, write_archive,
                               write_warc_files)

SCHEMA = "page_id long, url string, html string, digest string, payload string"
PAGES = [
    (1, "http://a/1", "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: none", "x", "x"),
    (2, "http://a/2", "same", "x", "x"), (3, None, "same", "x", "x"), (9, "u\r\nX: y", "same", "", None),
    (4, "http://a/4", None, "x", "x"), (5, "http://a/5", "", "x", "x"),
    (6, "http://a/6", "long " * 400_000, "x", "x"), (7, "http://a/7", "twice", "x", "x"),
    (7, "http://a/7", "twice", "x", "x"), (None, "http://a/0", "same", "x", "x"),
    (None, "http://a/0", "only without id", "x", "x"),
    # Made-up addresses that imitate header lines.
    (20, "http://a/WARC-Refers-To: <urn:page:5>", "imitated", "x", "x"),
    (21, "http://a/\u2028WARC-Payload-Digest: sha1:FALSE\u0085WARC-Type: none", "imitated too", "x", "x"),
] + [(i, "http://copy", "hot", None, None) for i in range(100, 400)]


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip(spark, tmp_path):
    path = f"{tmp_path}/archive"
    write_archive(spark.createDataFrame(PAGES, SCHEMA), path)
    found = read_archive(spark, path).select(
        "page_id", "payload", header_field("WARC-Type"), header_field("WARC-Payload-Digest"),
        referred_page()).collect()
    last = {}
    for page_id, _, html, *_ in PAGES:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    expected = []
    for page_id, _, html, *_ in PAGES:
        payload, to = (html or "").encode(), last[html or ""]
        first = to in (page_id, -1)
        expected.append((page_id, payload, "response" if first else "revisit",
                         "sha1:" + sha1(payload), None if first else to))
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in found), key=str) == sorted(expected, key=str)
    stored = spark.read.parquet(f"{path}/payloads")
    assert stored.count() == len(last)


def test_damaged_payload_is_refused(spark, tmp_path):
    path = f"{tmp_path}/archive"
    write_archive(spark.createDataFrame(PAGES[:2], SCHEMA), path)
    stored = spark.read.parquet(f"{path}/payloads")
    damaged = f"{tmp_path}/damaged"
    # A changed byte, made up for the test.
    stored.selectExpr("digest", "cast('altered' as binary) payload").write.parquet(f"{damaged}/payloads")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{damaged}/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, damaged).collect()


def test_plain_files(spark, tmp_path):
    write_archive(spark.createDataFrame(PAGES[:6], SCHEMA), f"{tmp_path}/archive")
    write_warc_files(read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/files")
    payloads = []
    for file in tmp_path.glob("files/*.txt"):
        data = file.read_bytes()
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", header)[1])
            if b"WARC-Type: response" in header:
                payloads.append(rest[:size])
                assert sha1(rest[:size]).encode() in header
            assert rest[size:size + 4] == b"\r\n\r\n"
            data = rest[size + 4:]
    assert sorted(payloads) == sorted({(p[2] or "").encode() for p in PAGES[:6]})


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/archive")
    assert read_archive(spark, f"{tmp_path}/archive").collect() == []
