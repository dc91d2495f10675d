"""Record linkage against a brute-force Python version on the small tables, plus hand-made cases."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _sim(a: str, b: str) -> float:
    if not a or not b:
        return 0.0
    return 1.0 - _lev(a, b) / max(len(a), len(b))


def test_badly_ordered_chain_is_one_component(spark):
    from carestat.operators.components import connected_components

    # Each record links to the next; ids along the chain alternate between both ends of the range.
    ids = [i // 2 if i % 2 else 2000 - i // 2 for i in range(1000)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(5000, 5001)], "src long, dst long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: min(ids) for i in ids}, 5000: 5000, 5001: 5000}


def _crowded_records(spark):
    """Made-up records: half without a birth date or under a placeholder, with names that differ by a few letters."""
    pick = random.Random(4)
    names = ["Ann", "Annabella", "Annabela", "Anabella", "Li", "Maximiliana Rosa", "Maximilianna Rosa", "Maximilana Rosas",
             "Wolfeschlegelsteinhausenberger", "Wolfeschlegelsteinhausnberger", "Wolfschlegelsteinhausenbergerr", ""]
    dates = ["", "1900-01-01", "1900-01-01", "2016-03-09", "2016-03-10", "2016-03-11", "2019-12-31"]
    rows = [
        (f"c{i:03d}", pick.choice(dates), pick.choice(["", "1234567890", "1234567891", f"{i:010d}"]), pick.choice(["", "7-1", f"7-{i}"]),
         pick.choice(names[:-1]), pick.choice(names), pick.choice(names[:-1]))
        for i in range(220)
    ]
    return spark.createDataFrame(rows, "child_id string, birthdate string, sasid string, unique_id string, "
                                       "first_name string, middle_name string, last_name string")


def _groups_of(links):
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def _named(spark, names):
    """Records made up for the test: one a day, with these first names."""
    rows = [(f"c{i:03}", f"2020-{i // 28 + 1:02}-{i % 28 + 1:02}", "", "", name, "", "") for i, name in enumerate(names)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["child_id", "birthdate", "sasid", "unique_id", "first_name", "middle_name", "last_name"]))
