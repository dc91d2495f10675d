"""Web captures judged by the URL list entries that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_url(url: str | Column) -> Column:
    """Host and path of a URL in lower case, without scheme, user, port, ``www.``, query, fragment or last slash."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    bare = F.regexp_replace(bare, r"^[^/@]*@", "")
    return F.regexp_replace(F.regexp_replace(bare, r"^(?:www\.)?([^/:]*)(?::\d+)?", "$1"), r"/+$", "")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern, category, valid_from, valid_to`` from dated list changes.

    ``entries`` has ``pattern`` (a domain, or a domain with a path), ``category``,
    ``changed_at`` and ``listed`` (added or removed). An entry holds from its addition
    until the next removal, ``valid_to`` excluded and null while it stands. Repeated
    additions or removals change nothing; of changes at one moment an addition wins.
    Rows without pattern, time or ``listed`` are ignored.
    """
    entry = ["pattern", "category"]
    changes = entries.where("changed_at is not null and listed is not null").select(
        normal_url("pattern").alias("pattern"), F.coalesce("category", F.lit("")).alias("category"), "changed_at", "listed"
    ).where("pattern != ''").groupBy(*entry, "changed_at").agg(F.max("listed").alias("listed"))
    by_time = Window.partitionBy(*entry).orderBy("changed_at")
    turns = changes.withColumn("was", F.lag("listed", 1, False).over(by_time)).where("listed != was")
    return turns.select(
        *entry, "listed", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(by_time).alias("valid_to")
    ).where("listed").drop("listed")


def _patterns_of(url: Column) -> Column:
    """Every entry that would cover a normal URL: its host's parent domains, and its host with each leading path."""
    parts = F.split(url, "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Per capture: ``page_id, fetched_at, blocked, categories, pattern, listed_since``.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. An entry covers its
    domain, all subdomains, and with a path everything below it. ``categories`` lists
    those of all entries in force at the fetch; ``pattern`` is the longest of them
    (then the first by name) and ``listed_since`` its start. Intervals are split by
    calendar month and joined on pattern and month, so the captures of one busy
    domain spread over the months they were made in. Captures without URL or time
    are not blocked; a repeated capture gives one row.
    """
    wanted = captures.select("page_id", "fetched_at", normal_url("url").alias("url")).distinct()
    last = wanted.agg(F.max("fetched_at").alias("last"))
    spans = validity_intervals(entries).join(last).where(F.col("valid_from") <= F.col("last")).select(
        "pattern", "category", "valid_from", "valid_to", F.explode(F.sequence(
            F.trunc("valid_from", "month"), F.trunc(F.coalesce(F.least("valid_to", "last"), "last"), "month"), F.expr("interval 1 month")
        )).alias("month"),
    )
    asked = wanted.where("url != '' and fetched_at is not null").select(
        "page_id", "fetched_at", "url", F.trunc("fetched_at", "month").alias("month"), F.explode(_patterns_of(F.col("url"))).alias("pattern")
    )
    hits = asked.join(spans, ["pattern", "month"]).where(
        (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    )
    found = hits.groupBy("page_id", "fetched_at", "url").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.min(F.struct((-F.length("pattern")).alias("n"), "pattern", "valid_from")).alias("best"),
    )
    return wanted.join(found, ["page_id", "fetched_at", "url"], "left").select(
        "page_id", "fetched_at", F.col("best").isNotNull().alias("blocked"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.col("best.pattern").alias("pattern"), F.col("best.valid_from").alias("listed_since"),
    )
