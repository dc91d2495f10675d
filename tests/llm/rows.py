"""Small document tables for the tests; all text is made up."""

import random

from pyspark.sql import functions as F

WORDS = "the cat sat on a mat and saw two birds fly over old trees near cold water while rain fell all day long".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "er"]) for _ in range(n))


def odd_documents(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, and columns named like those jobs make."""
    long_text = prose(1, 30_000)
    rows = [
        (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", None, None), (4, prose(2, 80), "en", "a", 400),
        (4, prose(2, 80), "en", "a", 400), (5, prose(2, 80), None, "b", 400), (6, "é" * 300 + " ß" * 200, "de", "b", None),
        (7, long_text, "en", "c", len(long_text)), (8, "x" * 5000, "en", "c", 5000), (9, long_text, "fr", "c", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name in ("score", "part", "span", "kind", "label", "at", "n", "kept", "features", "_secrets"):
        docs = docs.withColumn(name, F.lit("own"))
    return docs.repartition(3)
