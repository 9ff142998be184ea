"""Captures match the entries in force at their time. All hosts are made up."""

from datetime import datetime

from tripwise.llm import url_lists


def day(n):
    return datetime(2024, 1, n)


def test_lists_by_time(spark):
    entries = [
        ("spam", "bad.example", True, day(5)),
        ("spam", "bad.example", False, day(10)),
        ("spam", "Bad.Example", True, day(20)),
        ("ads", "good.example/ads/", True, day(1)),
        ("ads", "bad.example", True, day(8)),
        ("ads", "both.example", True, day(3)),
        ("ads", "both.example", False, day(3)),
        ("ads", None, True, day(3)),
    ]
    captures = [
        (1, "https://www.BAD.example:8080/x?y", day(4), []),
        (2, "https://www.BAD.example./x?y", day(5), ["spam"]),
        (3, "http://me@bad.example", day(9), ["ads", "spam"]),
        (4, "http://bad.example/", day(10), ["ads"]),
        (5, "http://notbad.example/", day(25), []),
        (6, "http://good.example/ads/1/2.html", day(2), ["ads"]),
        (7, "http://good.example/other", day(2), []),
        (8, "http://both.example/", day(4), []),
        (9, None, day(4), []),
        (10, "no url", day(9), []),
        (11, "http://bad.example/", None, []),
        (1, "http://bad.example/", day(21), ["ads", "spam"]),
        (1, "http://bad.example/", day(21), ["ads", "spam"]),
    ]
    listed = spark.createDataFrame(entries, "list string, pattern string, added boolean, listed_at timestamp")
    pages = spark.createDataFrame([(*c[:3], "old") for c in captures], "page_id int, url string, fetched_at timestamp, Lists string")
    got = url_lists.judge(pages, listed).collect()
    assert sorted((r.page_id, r.url or "", r.lists) for r in got) == sorted((i, u or "", x) for i, u, _, x in captures)
    assert all(r.blocked == bool(r.lists) for r in got)
    assert url_lists.judge(pages, listed.limit(0)).filter("blocked").count() == 0
