"""URL rules against SQL, archives against the pages they were made from."""

from __future__ import annotations

import io
import os

import duckdb
import pytest

from tabulon.llm import url_rules, warc

#: Made up for the tests: urls with odd hosts, paths and separators.
ODD_URLS = [
    None, "", "no-scheme.example.org/es/1", "http://Example.ORG/es/x?q=1", "https://a.b.example.org/en/12#top", "https://example.org?x=/es/",
    "ftp://org/", "http://notexample.org/es/", "http://example.com/fr/", "http://x.com/de", "http://x.com/de/y://z/", "http:///es/", "a\nb://x.com/de/\n1",
    "http://com/de/", "http://É.com/fr/é", "http://Example.ORG/es/x?q=1",
]


def pages(spark, urls, htmls=None):
    rows = [(i, u, (htmls or [u] * len(urls))[i], "x", "y") for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, rule string, digest string").repartition(3)


def expected(table) -> list:
    db = duckdb.connect()
    db.register("pages", table)
    return sorted(db.sql(url_rules.PAGE_VERDICTS_SQL).fetchall(), key=repr)


def rules(spark):
    return spark.createDataFrame(url_rules.PAGE_RULES, "rule string, verdict string")


def test_odd_urls_equal_sql(spark):
    table = pages(spark, ODD_URLS)
    got = url_rules.judge_urls(table, rules(spark)).collect()
    assert sorted(map(tuple, got), key=repr) == expected(table.toArrow())


def test_all_pages_equal_sql(spark, small_dir):
    got = url_rules.page_verdicts(spark, small_dir)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(duckdb.read_parquet(f"{small_dir}/pages.parquet").arrow())
    assert {r["verdict"] for r in got.collect()} == {"allow", "block"}


def test_long_lists_pass_the_filter_and_no_rules_allow_all(spark):
    listed = spark.range(5000).selectExpr("concat('h', id, '.net/') rule", "'block' verdict")
    table = pages(spark, [f"http://www.h{i}.net/a" for i in range(0, 10_000, 7)])
    judged = url_rules.judge_urls(table, listed).groupBy("verdict").count().collect()
    assert {r["verdict"]: r["count"] for r in judged} == {"block": 715, "allow": 714}
    assert {r["verdict"] for r in url_rules.judge_urls(table, listed.limit(0)).collect()} == {"allow"}
    assert url_rules.judge_urls(table.limit(0), listed).count() == 0


#: Made up for the test: (url, its canonical form).
SPELLINGS = [
    ("HTTP://Example.NET:80/a/./b/../c%7e%2fd?x=%41#top", "example.net/a/c~%2Fd?x=A"), ("https://example.net.:443", "example.net/"),
    ("https://example.net:80/a%", "example.net:80/a%"), ("http://example.net/a/b/..", "example.net/a/"), ("http://example.net/../../a/.", "example.net/a/"),
    ("http://example.net/%2e%2E/x/%zz?", "example.net/x/%zz"), ("http://example.net/a..b/.c//d", "example.net/a..b/.c//d"),
    ("http://example.net/é%c3%a9", "example.net/é%C3%A9"), ("example.net/a", None), ("http:///a", None), (None, None), ("", None),
]


def test_spellings_of_a_page_are_one(spark):
    table = pages(spark, [u for u, _ in SPELLINGS])
    got = dict(table.select("page_id", url_rules.canonical_url(table["url"])).collect())
    assert [got[i] for i in range(len(SPELLINGS))] == [c for _, c in SPELLINGS]


def test_single_urls_are_blocked_beside_the_rules(spark):
    urls = ["http://a.net/x/../y", "https://A.net:443/y#end", "http://a.net/y?z", "http://a.org/y", "http://b.com/de/1", None, None, "a.net/y", "http://a.net/z"]
    blocked = spark.createDataFrame([("http://a.net/%79",), ("http://a.org/y",), (None,), ("x",), ("http://a.net/%79",)], "url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages(spark, urls), rules(spark), blocked).collect()}
    none = (None, "allow")
    assert [got[i] for i in range(len(urls))] == [(None, "block"), (None, "block"), none, ("org/", "allow"), ("com/de/", "block"), none, none, none, none]
    assert url_rules.judge_urls(pages(spark, urls), rules(spark), blocked.limit(0)).where("verdict = 'block'").count() == 1


def test_archives_give_back_the_pages(spark, tmp_path, tiny_dir):
    found = [tuple(r) for r in spark.read.parquet(f"{tiny_dir}/pages.parquet").select("url", "html").collect()]
    odd = [("u", None), ("u", ""), (None, "same"), ("x\r\ny", "same"), ("é", "é" * 90_000), ("u", "same")]
    rows = found + odd + found[:7]
    table = pages(spark, [u for u, _ in rows], [h for _, h in rows])
    archives = warc.write_archives(table, f"file://{tmp_path}/warc")
    assert archives.agg({"n_records": "sum"}).collect()[0][0] == len(rows)
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    first: dict[str, int] = {}
    for page_id, (_, html) in enumerate(rows):
        row, payload = got.pop(page_id), (html or "").encode()
        origin = first.setdefault(html or "", page_id)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        assert (row["record_type"], row["refers_to"]) == (("response", None) if origin == page_id else ("revisit", origin))
    assert not got
    assert all(os.path.getsize(r["path"].removeprefix("file://")) for r in archives.collect())
    assert warc.read_archives(warc.write_archives(table.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_archive_carries_its_dictionary():
    # Made-up pages that share most of their words.
    records = [warc.page_record(i, None, f"<p>page {i} of the same words, {i * i}</p>".encode() * 9, None, "2020-01-01T00:00:00Z") for i in range(400)]
    sink = io.BytesIO()
    assert warc.write_archive(sink, iter(records)) == 400
    data = sink.getvalue()
    assert data[:4] == warc.DICTIONARY_MAGIC and int.from_bytes(data[4:8], "little") >= 1024
    assert [h["WARC-Record-ID"] for h, _ in warc.read_archive(io.BytesIO(data))] == [f"<urn:page:{i}>" for i in range(400)]
    with pytest.raises(ValueError, match="within a record"):
        list(warc.read_archive(io.BytesIO(data[:-3])))
