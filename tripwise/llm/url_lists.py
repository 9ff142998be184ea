"""Captures of web pages judged by the URL lists in force when they were fetched.

List entries are dated: an entry adds a pattern to a list or takes it off. They become
intervals in which a pattern is in force, and an as-of join matches every capture
with the patterns that cover its URL at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators.joins import broadcast_if_small

# Scheme, sign-in, host, port, then the path up to the query.
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)"


def intervals(entries: DataFrame) -> DataFrame:
    """One row per pattern with the intervals in which some list holds it.

    ``entries`` have ``list``, ``pattern`` (a domain, or a host and path prefix such as
    ``example.org/ads/``), ``added`` (false: taken off) and ``listed_at``. An interval
    runs from an addition to the next entry of that list and pattern, exclusive; of
    entries at the same time the removal wins. Entries without pattern or time are ignored.
    """
    known = entries.filter("pattern is not null and listed_at is not null and added is not null")
    known = known.groupBy("list", F.lower("pattern").alias("pattern"), "listed_at").agg(F.min("added").alias("added"))
    turns = Window.partitionBy("list", "pattern").orderBy("listed_at")
    spans = known.withColumn("until", F.lead("listed_at").over(turns)).filter("added")
    return spans.groupBy("pattern").agg(F.collect_list(F.struct("list", "listed_at", "until")).alias("spans"))


def patterns_of(url: str) -> str:
    """SQL for all patterns that cover a URL: its host's domains, and the host with each part of the path."""
    host = f"rtrim('.', lower(regexp_extract({url}, r'{HOST}', 1)))"
    path = f"regexp_extract({url}, r'{PATH}', 1)"
    domains = f"transform(sequence(1, size(split({host}, '[.]'))), i -> array_join(slice(split({host}, '[.]'), i, 1000), '.'))"
    folders = f"transform(sequence(1, size(split({path}, '/'))), i -> concat({host}, lower(array_join(slice(split({path}, '/'), 1, i), '/')), '/'))"
    exact = f"array(concat({host}, lower({path})))"
    return f"array_distinct(concat({domains}, {folders}, {exact}))"


def judge(captures: DataFrame, entries: DataFrame, url: str = "url", at: str = "fetched_at") -> DataFrame:
    """Add ``lists``, the lists that cover each capture at its time, sorted, and ``blocked``.

    Every row of ``captures`` comes back once. A null URL or time is covered by
    nothing. Captures of one URL and time are looked up once; lists beyond the size
    that may be broadcast are joined by shuffling. Columns of these names are replaced.
    """
    captures = captures.drop(*[c for c in captures.columns if c.lower() in ("lists", "blocked")])
    wanted = captures.select(F.col(url).alias("_url"), F.col(at).alias("_at")).dropna().distinct()
    keys = wanted.withColumn("pattern", F.explode(F.expr(patterns_of("_url"))))
    active = "filter(spans, x -> _at >= x.listed_at and (x.until is null or _at < x.until))"
    held = keys.join(broadcast_if_small(intervals(entries)), "pattern").withColumn("active", F.expr(active))
    found = held.filter("size(active) > 0").groupBy("_url", "_at").agg(F.expr("array_sort(array_distinct(flatten(collect_list(active.list))))").alias("lists"))
    joined = captures.join(found, (F.col(url) == F.col("_url")) & (F.col(at) == F.col("_at")), "left").drop("_url", "_at")
    return joined.withColumns({"blocked": F.col("lists").isNotNull(), "lists": F.coalesce("lists", F.array().cast("array<string>"))})
