"""Benchmark questions in documents, also with other numbers, names and units filled in."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm import text_arrays as ta
from carestat.storage import stored

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles meter meters kilometers g kg gram grams kilograms pound "
    "pounds ounce ounces ton tons ml l liter liters gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years dollar dollars cent cents euro euros percent degrees mph kmh"
).split()
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))


@dataclass(frozen=True)
class TemplateRules:
    """Words per template window, how many of them must be literal, and what convicts.

    That is a share of an item's windows or, as a quotation from a long item may hold few
    of them, a passage of so many words.
    """

    window: int = 8
    literal: int = 4
    share: float = 0.3
    passage: int = 40


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer("".join(UNITS).encode(), np.uint8)
    cuts = np.concatenate([[0], np.cumsum([len(u) for u in UNITS])])
    return np.sort(ta.span_hashes(data, cuts[:-1], cuts[1:]))


def template_words(data: np.ndarray, offsets: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its template hash, the hash of what fills its slot (0: literal), and where each text's words begin.

    Numbers, units and capitalized words are slots wherever they stand, so a word's
    type does not depend on what surrounds a passage. Words all in capitals are literal.
    """
    low = ta.LOWER[data]
    starts, ends, first = ta.words(low, offsets, ta.ALPHANUMERIC)
    hashes = ta.span_hashes(low, starts, ends)
    capital = (data >= 65) & (data <= 90)
    next_ = np.minimum(starts + 1, ends - 1)
    name = capital[starts] & (~capital[next_] | (ends - starts == 1))
    number = (low[starts] >= 48) & (low[starts] <= 57)
    at = np.minimum(np.searchsorted(units, hashes), len(units) - 1)
    template = np.where(number, _NUMBER, np.where(name, _NAME, np.where(units[at] == hashes, _UNIT, hashes)))
    return template, np.where(template == hashes, np.uint64(0), hashes), first


def _windows(texts: DataFrame, key: str, rules: TemplateRules, sizes: list[int] | None, wanted=None) -> DataFrame:
    """``key, size, at, gram, slots, of``: the template windows of every text, ``of`` how many it has.

    Without ``sizes`` a text shorter than a window is one window of its own length.
    ``wanted`` is a broadcast bit table; windows that are surely not in it are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _unit_hashes()
        for batch in batches:
            at_row = 0
            for _, data, offsets in ta.groups(batch.column(1)):
                template, slots, first = template_words(data, offsets, units)
                lengths = np.diff(first)
                row = np.repeat(np.arange(len(lengths)), lengths)
                literal = np.concatenate([[0], np.cumsum(slots == 0)])
                for size in sizes or [rules.window, *sorted({int(n) for n in lengths if rules.literal <= n < rules.window})]:
                    grams = ta.window_hashes(template, size)
                    good = np.ones(len(grams), bool)
                    if wanted is not None:
                        table = wanted.value
                        bit = grams & np.uint64(len(table) * 8 - 1)
                        good &= (table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    at = np.flatnonzero(good)
                    at = at[(row[at] == row[at + size - 1]) & (literal[at + size] - literal[at] >= rules.literal)]
                    if sizes is None and size < rules.window:
                        at = at[lengths[row[at]] == size]
                    values = slots[at[:, None] + np.arange(size)].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(at_row + row[at])), pa.array(np.full(len(at), size, np.int32)),
                            pa.array((at - first[row[at]]).astype(np.int32)), pa.array(grams[at].astype(np.int64)),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(values.reshape(-1))),
                            pa.array(np.maximum(1, lengths[row[at]] - size + 1).astype(np.int32)),
                        ],
                        names=[key, "size", "at", "gram", "slots", "of"],
                    )
                at_row += len(lengths)

    return texts.select(key, "text").mapInArrow(run, f"{key} long, size int, at int, gram long, slots array<long>, of int")


def _bit_table(items: DataFrame, most_bits: int = 1 << 29) -> np.ndarray:
    """A bit per hash value, set for those among ``items``; 64 MB at most, however many there are."""
    bits = 1 << 16
    while bits < min(most_bits, 32 * items.count()):
        bits *= 2
    place = F.col("gram").bitwiseAND(F.lit(bits - 1))
    rows = items.select(F.shiftright(place, 3).alias("byte"), F.pow(F.lit(2), place.bitwiseAND(F.lit(7))).cast("int").alias("bit"))
    rows = rows.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(bits // 8, np.uint8)
    table[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy()
    return table


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """Per document: ``doc_id, contaminated, items, share``.

    ``benchmark`` has ``item_id`` and ``text``. Items and documents are turned into
    templates, whose windows are joined by hash. The matches of one item that lie at
    one offset count only if each value of the item's slots always meets the same
    value in the document, as when a question is asked again with other figures.
    ``items`` lists those of which at least ``rules.share`` of all windows match, or so
    many at one offset as ``rules.passage`` words have; ``share`` is the highest. Items of fewer words than a window are one window;
    those with fewer literal words than ``rules.literal`` cannot be recognized. Null
    texts match nothing. ``doc_id`` identifies a document; other columns are ignored.
    """
    items = stored(_windows(benchmark, "item_id", rules, None).distinct())
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    if sizes:
        table = docs.sparkSession.sparkContext.broadcast(_bit_table(items))
        seen = _windows(docs, "doc_id", rules, sizes, table).drop("of")
    else:
        seen = _windows(docs, "doc_id", rules, [rules.window]).drop("of").limit(0)
    asked = items.select("item_id", "size", "gram", "of", F.col("at").alias("place"), F.col("slots").alias("filled"))
    pairs = F.filter(F.arrays_zip("filled", "slots"), lambda x: x["filled"] != 0)
    offsets = (
        seen.join(asked, ["size", "gram"])
        .groupBy("doc_id", "item_id", "of", (F.col("at") - F.col("place")).alias("offset"))
        .agg(F.collect_set("place").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
        .where(F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda x: x["filled"]))))
    )
    found = (
        offsets.groupBy("doc_id", "item_id", "of").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"), F.max(F.size("places")).alias("longest"))
        .withColumn("share", F.col("n") / F.col("of"))
        .where((F.col("share") >= rules.share) | (F.col("longest") > rules.passage - rules.window))
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"), F.max("share").alias("share"))
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"), F.coalesce("share", F.lit(0.0)).alias("share"),
    )
