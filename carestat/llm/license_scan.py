"""License notices in documents: exact phrases, and templates found by votes along diagonals."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestat.llm import text_arrays as ta

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Names by which notices call each license. Any of ``LEADS`` may stand before them.
NAMES = {
    "agpl-3": ("GNU Affero General Public License", "AGPL v3", "AGPLv3", "AGPL-3.0"),
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0", "Apache License v2.0"),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "3-Clause BSD License", "2-Clause BSD License", "BSD-3-Clause", "BSD-2-Clause"),
    "cc-attribution": ("Creative Commons Attribution 4.0", "Creative Commons Attribution 3.0", "Creative Commons Attribution License"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0-1.0": ("CC0 1.0", "Creative Commons Zero"),
    "gpl-2": ("GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL v2", "GPL v2", "GPLv2", "GPL-2.0"),
    "gpl-3": ("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL v3", "GPL v3", "GPLv3", "GPL-3.0"),
    "isc": ("ISC License",),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "LGPL v3", "LGPL v2.1", "LGPLv3", "LGPL-3.0", "LGPL-2.1"),
    "mit": ("MIT License", "MIT/X11 License", "MIT Open Source License"),
    "mpl-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "unlicense": ("Unlicense license",),
}
LEADS = ("under", "under the", "under a", "under an", "terms of the", "subject to the", "governed by the", "covered by the", "SPDX-License-Identifier:")
#: Whole license texts, one file for each label.
TEXTS = Path(__file__).parent / "licenses"
GRAM = 3
#: So many hashes in a row identify a license text, however long it is.
PASSAGE = 20


def license_templates() -> list[tuple[str, str]]:
    """``(label, text)`` of all notices and whole license texts."""
    notices = [(label, f"{lead} {name}") for label, names in NAMES.items() for name in names for lead in LEADS]
    notices += [(label, f"SPDX-License-Identifier: {label}") for label in ("mit", "isc", "unlicense")]
    notices.append(("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"))
    return notices + [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]


def _word_hashes(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the alphanumeric words of runs of texts, A-Z in lower case, and where each text's begin."""
    for _, data, offsets in ta.groups(text):
        data = ta.LOWER[data]
        starts, ends, first = ta.words(data, offsets, ta.ALPHANUMERIC)
        yield ta.span_hashes(data, starts, ends), first


def _template_words(text: str) -> np.ndarray:
    return next(_word_hashes(pa.array([text])))[0]


def phrase_places(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels``: where phrases' words stand consecutively."""
    wanted = [(label, words := _template_words(text), ta.window_hashes(words, len(words))[0]) for label, text in sorted(phrases.items())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for hashes, first in _word_hashes(batch.column(1)):
                hits = []
                for k, (_, words, key) in enumerate(wanted):
                    at = np.flatnonzero(ta.window_hashes(hashes, len(words)) == key)
                    row = np.searchsorted(first, at, "right") - 1
                    inside = at + len(words) <= first[row + 1]
                    hits.append(np.stack([row[inside], (at - first[row])[inside], np.full(inside.sum(), k)]))
                row, at, kind = np.concatenate(hits, axis=1)
                by_row = {}
                for r, a, k in zip(row.tolist(), at.tolist(), kind.tolist()):
                    by_row.setdefault(r, []).append((a, k))
                for r, n in enumerate(np.diff(first).tolist()):
                    places = by_row.get(r, [])
                    rows.append((n, len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                                 [wanted[k][0] for k in sorted({k for _, k in places})]))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.list_(pa.string()))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>"
    )


def template_spans(
    docs: DataFrame, templates: Sequence[tuple[str, str]] | None = None, least: float = 0.8, drift: int = 3, gap: int = 12
) -> DataFrame:
    """``doc_id, label, first, last, found, score``: spans of documents (in words) that follow a template.

    Every 3-word hash of every text is joined to the places of that hash in the
    templates. A match votes for its diagonal, the offset between the two places;
    diagonals of one template at most ``drift`` words apart are merged, so that a few
    words added or left out do not split a span, and matches more than ``gap`` words
    apart are separate spans. ``found`` counts the template's hashes in the span, and
    ``score`` is their share of the span or of the template, whichever is longer; of a
    long template ``PASSAGE`` hashes are enough. Spans below ``least`` are dropped. The
    templates are a parameter, not data, so their table is broadcast.
    """
    spark = docs.sparkSession
    places = []
    for k, (label, text) in enumerate(license_templates() if templates is None else templates):
        grams = ta.window_hashes(_template_words(text), GRAM).astype(np.int64)
        places += [(int(g), k, label, i, len(grams)) for i, g in enumerate(grams)]
    known = np.unique(np.array([p[0] for p in places], np.int64))
    table = F.broadcast(spark.createDataFrame(places, "gram long, template int, label string, place int, grams int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, first in _word_hashes(batch.column(1)):
                rows = len(first) - 1
                grams = ta.window_hashes(hashes, GRAM).astype(np.int64)
                places = np.flatnonzero(known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams)
                row = np.searchsorted(first, places, "right") - 1
                inside = places + GRAM <= first[row + 1]
                places, row = places[inside], row[inside]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, rows).take(pa.array(row)), pa.array(places - first[row]), pa.array(grams[places])],
                    names=["doc_id", "at", "gram"],
                )
                at += rows

    grams = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, at long, gram long")
    votes = grams.join(table, "gram").select(
        "doc_id", "template", "label", "grams", "place", "at", (F.col("at") - F.col("place")).alias("diagonal")
    ).distinct()
    own = ["doc_id", "template"]
    ordered = Window.partitionBy(*own).orderBy("diagonal", "at")
    bands = votes.withColumn(
        "new", (F.col("diagonal") - F.lag("diagonal", 1, -(10**9)).over(ordered) > drift).cast("long")
    ).withColumn("band", F.sum("new").over(ordered))
    along = Window.partitionBy(*own, "band").orderBy("at", "place")
    runs = bands.withColumn("new", (F.col("at") - F.lag("at", 1, -(10**9)).over(along) > gap).cast("long")).withColumn(
        "run", F.sum("new").over(along)
    )
    return (
        runs.groupBy(*own, "label", "band", "run", "grams")
        .agg(F.countDistinct("place").alias("found"), F.min("at").alias("first"), (F.max("at") + GRAM - 1).alias("last"))
        .withColumn("score", F.least(F.lit(1.0), F.col("found") / F.greatest(
            F.col("last") - F.col("first") - GRAM + 2, F.least("grams", F.lit(PASSAGE)))))
        .where(F.col("score") >= least)
        .select("doc_id", "label", "first", "last", "found", "score")
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """Per document: phrase counts and places, ``base_labels``, ``labels`` and a ``score`` from 0 to 1.

    ``labels`` joins the phrases' labels and those of all templates found. Licenses share
    passages, so of overlapping spans the one that follows its template longest counts. The score
    is the best template's, and 1 where a phrase stands. Null texts count as empty;
    other columns are ignored. ``doc_id`` identifies a document.
    """
    spans = template_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("label", "first", "last", "found", "score")).alias("spans"))
    longest = F.filter("spans", lambda x: ~F.exists("spans", lambda y: (
        (y["first"] <= x["last"]) & (x["first"] <= y["last"]) & (y["found"] > x["found"]))))
    found = spans.select(
        "doc_id", F.array_distinct(F.transform(longest, lambda x: x["label"])).alias("more"),
        F.array_max(F.transform("spans", lambda x: x["score"])).alias("best"),
    )
    return phrase_places(docs).join(found, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
