"""Passages that repeat earlier text byte for byte, found by prefix doubling over thinned positions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm import text_arrays as ta
from carestat.storage import stored

#: Bytes of the first rank.
GRAM = 24
_STEP = ta.BLOCK - 4096
_PLACE = np.uint64((1 << 21) - 1)


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values, from running minima in blocks of that width."""
    n = len(x) - width + 1
    blocks = -(-len(x) // width)
    full = np.full(blocks * width, x[-1])
    full[: len(x)] = x
    full = full.reshape(blocks, width)
    ahead = np.minimum.accumulate(full, axis=1).reshape(-1)
    behind = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of ``length`` bytes by their anchor: text, anchor, first and last start.

    A stretch's anchor is the place in it where the ``GRAM`` bytes with the smallest
    hash begin, the first of equal ones. It depends on the stretch's own bytes alone,
    so equal stretches have it at the same place; neighbouring stretches mostly share
    theirs. Stretches do not cross texts.
    """
    firsts, places, before = [], [], -1
    for low in range(0, len(data) - length + 1, _STEP):
        part = data[low : low + _STEP + length - 1]
        keys = ta.gram_hashes(part, GRAM)
        keys &= ~_PLACE
        keys |= np.arange(len(keys), dtype=np.uint64)
        anchor = (_sliding_least(keys, length - GRAM + 1) & _PLACE).astype(np.int64) + low
        for end in offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, low + len(anchor) + length)]:
            anchor[max(0, end - length + 1 - low) : max(0, end - low)] = -1  # these would cross into the next text
        new = np.flatnonzero(anchor != np.concatenate([[before], anchor[:-1]]))
        firsts.append(new + low)
        places.append(anchor[new])
        before = anchor[-1]
    first = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
    at = np.concatenate(places) if places else np.zeros(0, np.int64)
    last = np.append(first[1:], max(0, len(data) - length + 1)) - 1
    real = at >= 0
    first, at, last = first[real], at[real], last[real]
    return np.searchsorted(offsets, first, "right") - 1, at, first, last


def _spans(first: np.ndarray, last: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Runs of starts that share an anchor, each in one integer that sorts by first start."""
    return (first << 24) | ((last - first) << 12) | (anchor - first)


def _unpacked(spans: list[int] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.sort(np.array(spans or [], np.int64))
    return x >> 24, (x >> 24) + ((x >> 12) & 4095), (x >> 24) + (x & 4095)


_RANKED = "doc_id long, span long, core long, whole long"


def _batch(ids: pa.Array, span: np.ndarray, core: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, *(pa.array(x.astype(np.int64)) for x in (span, core, whole))], names=["doc_id", "span", "core", "whole"])


def _anchor_ranks(docs: DataFrame, length: int) -> DataFrame:
    """A row per anchor: hashes of the bytes common to all stretches it stands for, and of all their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in ta.groups(batch.column(1)):
                text, at, first, last = anchored(data, offsets, length)
                whole = ta.mix(ta.span_hashes(data, first, last + length) + (at - first).astype(np.uint64))
                own = offsets[text]
                yield _batch(batch.column(0).take(pa.array(row + text)), _spans(first - own, last - own, at - own), ta.span_hashes(data, at, at + GRAM), whole)

    return docs.select("doc_id", "text").mapInArrow(run, _RANKED)


def _longer_ranks(packed: DataFrame, length: int, width: int) -> DataFrame:
    """The same for open runs cut into ``width`` starts, whose stretches share ``length - width + 1`` bytes.

    Cuts lie at fixed distances from the anchor, hence alike in equal stretches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans, cores, wholes = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                data = _unzipped(text)
                first, last, anchor = _unpacked(batch.column(2)[i].as_py())
                n = last - first + 1
                at = np.repeat(anchor, n)
                start = np.arange(len(at)) - np.repeat(np.cumsum(n) - n - first, n)
                block = (at - start) // width
                new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
                low, high = start[new], start[np.append(new[1:], len(start)) - 1]
                at, block = at[new], block[new]
                begin = at - block * width
                order, core = np.argsort(begin, kind="stable"), np.empty(len(begin), np.uint64)
                core[order] = ta.span_hashes(data, begin[order], begin[order] - width + 1 + length)
                rows.append(np.full(len(at), i))
                spans.append(_spans(low, high, at))
                cores.append(core + block.astype(np.uint64))
                wholes.append(ta.span_hashes(data, low, high + length) + (at - low).astype(np.uint64))
            if rows:
                yield _batch(batch.column(0).take(pa.array(np.concatenate(rows))), np.concatenate(spans),
                             ta.mix(np.concatenate(cores)), ta.mix(np.concatenate(wholes)))

    return packed.mapInArrow(run, _RANKED)


def _settled(ranked: DataFrame) -> DataFrame:
    """``doc_id, copied, open``: runs that start earlier as a whole, and runs that a longer rank must tell apart.

    Runs whose common bytes occur once are unique and drop out. Of the others, a run
    that equals an earlier one in all its bytes is a copy. What remains is open, unless
    all runs with the same common bytes are equal, when the first of them is settled.
    """
    place = F.struct("doc_id", "span")
    ranks = stored(
        ranked.groupBy("core").agg(F.min("whole").alias("a"), F.max("whole").alias("b"), F.min(place).alias("head"), F.max(place).alias("tail"))
        .where("head != tail").select("core", (F.col("a") == F.col("b")).alias("alike"), "head")
    )
    runs = stored(
        ranked.join(ranks, "core").where(~F.col("alike") | (place != F.col("head"))).select("doc_id", "span", "whole", "alike")
    )
    mixed = runs.where(~F.col("alike"))
    firsts = mixed.groupBy("whole").agg(F.min(place).alias("head"), F.max(place).alias("tail")).where("head != tail").select("whole", "head")
    copied = F.col("head").isNotNull() & (place != F.col("head"))
    known = runs.where("alike").select("doc_id", "span", F.lit(True).alias("copied")).unionByName(
        mixed.join(firsts, "whole", "left").select("doc_id", "span", copied.alias("copied"))
    )
    return stored(known.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("copied"), F.col("span"))).alias("copied"), F.collect_set(F.when(~F.col("copied"), F.col("span"))).alias("open")
    ))


def _zipped(docs: DataFrame) -> DataFrame:
    """Texts as compressed UTF-8 bytes, to shuffle less."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).fill_null(b"")
            zipped = [len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(zipped, pa.binary())], names=["doc_id", "zipped"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, zipped binary")


def _unzipped(text: pa.Scalar) -> np.ndarray:
    raw = text.as_py()
    return np.frombuffer(pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd", asbytes=True), np.uint8)


def _cut(packed: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, removed = [], [], []
            for i, text in enumerate(batch.column(1)):
                data = _unzipped(text)
                low, high, _ = _unpacked([s for runs in batch.column(2)[i].as_py() or [] for s in runs])
                depth = np.bincount(low, minlength=len(data) + 1) - np.bincount(high + length, minlength=len(data) + 1)
                gone = np.cumsum(depth[: len(data)]) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(np.int8)))
                sizes.append(len(data))
                kept.append(data[~gone].tobytes())
                removed.append([{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )

    return packed.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: ``doc_id, n_bytes, removed`` (byte spans) and ``kept`` (the remaining bytes).

    A byte is removed if ``length`` bytes that hold it also start earlier: in a
    document of smaller ``doc_id``, or before in the same one.

    Positions are ranked by the bytes that follow, over growing lengths, and drop out
    once their rank is unique. Ranking every position of a corpus by its first bytes
    would shuffle many times its size, so neighbouring positions are ranked together
    as long as they can be: first all that share an anchor, by the ``GRAM`` bytes they
    have in common, then eight at a time, then each by itself at the full length. A
    run of positions that occurred before as a whole is settled at once. Ranks are
    64-bit hashes of the bytes.

    Null and short texts lose nothing. Repeated rows count as one document. Other
    columns are ignored.
    """
    if not 2 * GRAM <= length < 4096:
        raise ValueError(f"length must be from {2 * GRAM} to 4095")
    texts = _zipped(docs)
    levels = [_settled(_anchor_ranks(docs, length))]
    for width in (8, 1):
        undecided = texts.join(levels[-1].where(F.size("open") > 0).select("doc_id", "open"), "doc_id")
        levels.append(_settled(stored(_longer_ranks(undecided.select("doc_id", "zipped", "open"), length, width))))
    copies = reduce(DataFrame.unionByName, levels).where(F.size("copied") > 0).groupBy("doc_id").agg(F.collect_list("copied").alias("copied"))
    return _cut(texts.join(copies, "doc_id", "left").select("doc_id", "zipped", "copied"), length)
