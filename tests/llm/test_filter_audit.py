import itertools
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from carestat.llm.filter_audit import FILTERS, filter_audit

from .rows import odd_documents, prose

LABELS = "doc_id long, quality int, toxic int"


def _fails(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return {name for name, fails in rules.items() if fails}


def _by_hand(docs, labels) -> dict:
    """Applies the filters to the documents in each order, one after the other."""
    docs = [(d["doc_id"], d["text"] or "", d["source"] or "") for d in docs]
    good = {r[0] for r in labels if r[1] == 1}
    toxic = {r[0] for r in labels if r[2] == 1}
    fails = [_fails(t) | ({"E"} if i is not None and any(j is not None and j < i and t == u for j, u, _ in docs) else set())
             for i, t, _ in docs]
    out, removed_by = {}, Counter()
    for part in {d[2] for d in docs}:
        for order in itertools.permutations(FILTERS):
            left = {n for n, d in enumerate(docs) if d[2] == part}
            everything = set(left)
            for step, name in enumerate(order, 1):
                failing = {n for n in everything if name in fails[n]}
                gone = failing & left
                left -= gone
                removed_by[part, name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing - gone), sum(fails[n] == {name} for n in everything),
                    sum(docs[n][0] in good for n in gone), sum(docs[n][0] in toxic for n in gone),
                ]
    return {key: [*row, removed_by[key[0], key[1][key[2] - 1]]] for key, row in out.items()}


def _check(docs, labels):
    spark = docs.sparkSession
    rows = filter_audit(docs, spark.createDataFrame(labels, LABELS)).collect()
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = {(r["part"], r["filter_order"], r["step"]): [r[n] for n in names] for r in rows}
    assert len(found) == len(rows)
    assert found == _by_hand(docs.collect(), labels)


def test_equals_filtering_document_by_document(spark):
    varied = " ".join(f"w{i}" for i in range(60))
    texts = [prose(1, 80), varied, varied + " #", "A" * 40 + " " + varied, "short", "SHORT *", varied, prose(1, 80), "short", None, ""]
    docs = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    _check(spark.createDataFrame(docs, "doc_id long, text string, source string"), [(1, 1, 0), (4, 0, 1), (8, 1, 1), (9, None, None)])


def test_odd_rows(spark):
    docs = odd_documents(spark)
    unnumbered = docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long"))
    _check(docs.unionByName(unnumbered), [(4, 1, 0), (4, 0, 1), (7, 1, 1), (99, 1, 1)])


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit(docs, spark.createDataFrame([], LABELS)).count() == 0


def test_all_orders_share_what_they_remove(spark):
    docs = spark.createDataFrame([(i, "same", "a") for i in range(20)], "doc_id long, text string, source string")
    rows = filter_audit(docs, spark.createDataFrame([], LABELS)).collect()
    shares = {r["filter_order"][r["step"] - 1]: r["shapley"] for r in rows}
    assert sum(shares.values()) == 20 * math.factorial(5)
