"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm import text_arrays as ta
from carestat.operators.components import connected_components
from carestat.storage import stored


@dataclass(frozen=True)
class NearDuplicates:
    """What counts as a near-duplicate, and how hard candidates are searched.

    With the defaults a pair at the threshold shares no band with a chance of about
    1 in 100,000. ``miss`` is the chance at which a candidate may be pruned although
    its similarity reaches the threshold.
    """

    words: int = 3
    percent: int = 85
    bands: int = 24
    rows: int = 6
    batch: int = 24
    miss: float = 1e-6

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def least_matches(self) -> list[tuple[int, int]]:
        """``(hashes compared, matches needed to go on)`` after each batch.

        After m of n equal hashes and a uniform prior, the similarity is Beta(m + 1,
        n - m + 1) distributed; a pair goes on while the mass above the threshold
        is at least ``miss``. That mass is a binomial sum.
        """
        t, out = self.percent / 100, []
        for n in range(self.batch, self.size + 1, self.batch):
            mass, m = 0.0, -1
            while mass < self.miss:
                m += 1
                mass += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            out.append((n, m))
        return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles, A-Z in lower case.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    for _, data, offsets in ta.groups(texts):
        data = ta.LOWER[data]
        starts, ends, first = ta.words(data, offsets, ta.SPACED)
        hashes = ta.span_hashes(data, starts, ends)
        windows = ta.window_hashes(hashes, size)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(windows[a : b - size + 1])
            elif b > a:
                yield ta.window_hashes(hashes[a:b], int(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray, size: int) -> np.ndarray:
    keys = ta.mix(np.arange(1, 2 * size + 1, dtype=np.uint64)).astype(np.uint32)
    factors, shifts = keys[:size] | np.uint32(1), keys[size:]
    low = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    out = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 256):
        out = np.minimum(out, (low[i : i + 256, None] * factors + shifts).min(axis=0))
    return out


def _sketches(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set, signature and one key per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures, keys = [], [], [], []
            for shingles in shingle_sets(batch.column(1), how.words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signature = _signature(shingles, how.size)
                signatures.append(signature.tobytes())
                parts = signature.astype(np.uint64).reshape(how.bands, how.rows)
                key = np.arange(1, how.bands + 1, dtype=np.uint64)
                for r in range(how.rows):
                    key = ta.mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, r])
                keys.append(key.astype(np.int64))
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(signatures, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * how.bands, pa.int32()), pa.array(flat)),
                ],
                names=["doc_id", "n_shingles", "digest", "signature", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
    )


def _possible(pairs: DataFrame, signatures: DataFrame, how: NearDuplicates) -> DataFrame:
    """Pairs that survive the batch-by-batch comparison of their signatures."""
    steps = how.least_matches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(-1, how.size) for c in batch.columns[2:])
            left, matches, done = np.arange(len(x)), np.zeros(len(x), int), 0
            for n, least in steps:
                matches = matches + (x[left, done:n] == y[left, done:n]).sum(axis=1)
                left, matches, done = left[matches >= least], matches[matches >= least], n
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(left)), batch.column(1).take(pa.array(left))], names=["a", "b"])

    both = pairs.join(signatures.select(F.col("doc_id").alias("b"), F.col("signature").alias("y")), "b").join(
        signatures.select(F.col("doc_id").alias("a"), F.col("signature").alias("x")), "a"
    )
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, np.zeros(0, np.uint64)
        for batch in batches:
            ids, keep = batch.column(0).to_pylist(), []
            for i, other in enumerate(shingle_sets(batch.column(3), how.words)):
                if ids[i] != last:  # rows with one ``a`` follow each other
                    last, last_set = ids[i], next(shingle_sets(batch.column(2).slice(i, 1), how.words))
                both = len(np.intersect1d(last_set, other, assume_unique=True))
                if 100 * both >= how.percent * (len(last_set) + len(other) - both):
                    keep.append(i)
            rows = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows)], names=["a", "b"])

    texts = docs.select("doc_id", "text")
    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b").join(
        texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a"
    )
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


class _Block:
    """Some documents' shingle sets, indexed so that another set meets all of them at once."""

    def __init__(self, how: NearDuplicates):
        self.how, self.ids, self.parts, self.sets = how, [], [], []
        self.joined: set[tuple[int, int]] = set()

    def add(self, doc_id: int, part: int, shingles: np.ndarray) -> None:
        self.ids.append(doc_id)
        self.parts.append(part)
        self.sets.append(shingles)

    def close(self) -> None:
        self.sizes = np.array([len(s) for s in self.sets])
        owners = np.repeat(np.arange(len(self.sets)), self.sizes)
        flat = np.concatenate(self.sets)
        order = np.argsort(flat, kind="stable")
        self.keys, self.owners = flat[order], owners[order]
        self.signatures = np.stack([_signature(s, self.how.size) for s in self.sets])
        self.part_of = np.array(self.parts)

    def links(self, doc_id: int, part: int, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links to documents of other parts, one for each pair of parts not joined before."""
        signature, matches, done = _signature(shingles, self.how.size), 0, 0
        left = np.flatnonzero(self.part_of != part)
        for n, least in self.how.least_matches():
            matches = matches + (self.signatures[left, done:n] == signature[done:n]).sum(axis=1)
            left, matches, done = left[matches >= least], matches[matches >= least], n
        left = [i for i in left if (self.parts[i], part) not in self.joined]
        if not left:
            return
        low, high = (np.searchsorted(self.keys, shingles, side) for side in ("left", "right"))
        n = high - low
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        both = np.bincount(self.owners[at], minlength=len(self.sets))
        for i in left:
            near = 100 * both[i] >= self.how.percent * (self.sizes[i] + len(shingles) - both[i])
            if near and (self.parts[i], part) not in self.joined:
                self.joined |= {(self.parts[i], part), (part, self.parts[i])}
                yield self.ids[i], doc_id


def _links_across(members: DataFrame, docs: DataFrame, how: NearDuplicates, block: int = 256, slice_: int = 20_000) -> DataFrame:
    """Links between the parts into which the members of a group (``a, doc_id, part``) still fall.

    Members outside the group's largest part form blocks that all members pass by,
    in slices, so that no task holds more than one block or reads more than one slice.
    """
    sizes = members.groupBy("a", "part").agg(F.count(F.lit(1)).alias("n"))
    groups = sizes.groupBy("a").agg(F.max(F.struct("n", "part")).alias("top"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).where(
        "parts > 1"
    ).select(
        "a", F.col("top.part").alias("main"), F.ceil((F.col("n") - F.col("top.n")) / block).alias("blocks"), F.ceil(F.col("n") / slice_).alias("slices")
    )
    split = members.join(groups, "a")
    dealt = lambda parts, salt: F.array(F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col(parts)))
    every = lambda parts: F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)
    rows = split.where("part != main").select("a", "doc_id", "part", dealt("blocks", 1).alias("b"), every("slices").alias("s"), F.lit(0).alias("role")).unionByName(
        split.select("a", "doc_id", "part", every("blocks").alias("b"), dealt("slices", 2).alias("s"), F.lit(1).alias("role"))
    )
    rows = rows.withColumn("b", F.explode("b")).withColumn("s", F.explode("s")).join(docs.select("doc_id", "text"), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, closed = None, _Block(how), False
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(6))))
            found = []
            for (a, b, s, role, doc_id, part), shingles in zip(keys, shingle_sets(batch.column(6), how.words)):
                if (a, b, s) != now:
                    now, held, closed = (a, b, s), _Block(how), False
                if role == 0:
                    held.add(doc_id, part, shingles)
                elif held.ids:
                    if not closed:
                        held.close()
                        closed = True
                    found += held.links(doc_id, part, shingles)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    task = ["a", "b", "s"]
    return rows.repartition(*task).sortWithinPartitions(*task, "role").select(*task, "role", "doc_id", "part", "text").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when the Jaccard similarity of their shingle sets reaches
    ``how.percent``; ``component_id`` is the smallest ``doc_id`` reachable over links
    and ``kept`` marks that document.

    Equal shingle sets are first folded into one class each. Within a band bucket
    every class is compared with the bucket's smallest class only. Members of such a
    group that this has not joined are then compared with all others of the group
    outside their own part, in blocks, and only links that join parts are kept. So no
    link that would change a component is lost, while a large group of copies costs
    about one comparison per member. Documents with a null or wordless text have no
    shingles and stay alone. ``doc_id`` identifies a document; repeated ids are
    treated as one document per id and set. Other columns are ignored.
    """
    sketches = stored(_sketches(docs, how))
    classes = stored(
        sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    leaders = sketches.join(classes.select("doc_id", "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id"])
    buckets = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    spokes = stored(
        buckets.join(hubs, "bucket").where(F.col("doc_id") != F.col("a")).select("a", F.col("doc_id").alias("b")).distinct()
    )
    links = stored(_confirmed(_possible(spokes, leaders, how), docs, how))
    parts = stored(connected_components(links, "a", "b"))

    groups = spokes.select("a", F.col("b").alias("doc_id")).unionByName(spokes.select("a", F.col("a").alias("doc_id")).distinct())
    members = stored(groups.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "a", "doc_id", F.coalesce("component", "doc_id").alias("part")
    ))
    groups = connected_components(links.unionByName(_links_across(members, docs, how)), "a", "b")

    by_set = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketches.select("doc_id", "n_shingles", "digest").join(by_set, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
