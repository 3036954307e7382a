"""Revisits against a plain loop over small made-up captures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.revisits import canonical_url, resolve_revisits, revisit_report

SCHEMA = ("record_id long, url string, captured_at timestamp, warc_type string, status int, headers string, body string, "
          "outcome string")


def at(hour):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)


@pytest.mark.parametrize("url,want", [
    ("HTTP://Ex.com:80", "ex.com/"), ("https://ex.com:443/a?b=2&a=1#top", "ex.com/a?a=1&b=2"),
    ("http://ex.com:443/A", "ex.com:443/A"), ("//u:p@ex.com/?", "ex.com/"), (None, None), ("", None), ("no address", None)])
def test_canonical_url(spark, url, want):
    assert spark.createDataFrame([(url,)], "u string").select(canonical_url(F.col("u"))).first()[0] == want


def test_revisits(spark):
    rows = [
        (1, "http://a.com/x", at(0), "response", 200, 'ETag: "1"\r\nContent-Type: text/html\r\nAge: 3', "old", "mine"),
        (2, "http://a.com/x", at(5), "response", 404, "", "none", None),
        (3, "https://A.com/x#y", at(30), "revisit", 304, 'HTTP/1.1 304 Not Modified\r\netag: W/"1"\r\nAge: 9\r\nContent-Length: 0', None, None),
        (4, "http://a.com/x", at(31), "response", 200, 'ETag: "2"\nSet: a:b', "new é", None),
        (4, "http://a.com/x", at(31), "response", 200, 'ETag: "2"\nSet: a:b', "new é", None),
        (5, "http://a.com/x", at(31), "revisit", 304, 'ETag: "1"', None, None),
        (6, "http://a.com/x", at(99), "revisit", 304, 'ETag: "1"', None, None),
        (7, "http://a.com/x", at(200), "revisit", 304, None, None, None),
        (8, "http://b.com/", at(1), "revisit", 304, "", None, None),
        (9, None, at(1), "revisit", 304, "", None, None), (10, "http://a.com/x", None, "revisit", 304, "", None, None),
        (7, "http://a.com/x", at(200), "revisit", 304, None, None, None)]
    captures = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["record_id"], r["outcome"], r["body_of"], r["headers"], r["body_bytes"]) for r in revisit_report(captures).collect())
    assert got == [
        (3, "resolved", 1, 'content-type: text/html\netag: W/"1"\nage: 9', 3),
        (5, "resolved", 1, 'content-type: text/html\nage: 3\netag: "1"', 3),
        (6, "changed", None, 'etag: "1"', None),
        (7, "resolved", 4, 'etag: "2"\nset: a:b', 6), (7, "resolved", 4, 'etag: "2"\nset: a:b', 6),
        (8, "missing", None, "", None), (9, "missing", None, "", None), (10, "missing", None, "", None)]
    assert resolve_revisits(captures.limit(0)).count() == 0
