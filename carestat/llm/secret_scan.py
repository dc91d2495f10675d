"""Secrets in documents: known patterns, and strings too random for ordinary text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm import text_arrays as ta
from carestat.storage import stored

ASSIGN = re.compile(
    rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
KINDS = ("assign", "access", "hex", "random")
_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_TOKEN = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"))

# Characters in six cells: digits, frequent and rare letters of either case, marks. Ordinary words hardly use rare letters.
_FREQUENT, _RARE = "etaoinsrhldcu", "bfgjkmpqvwxyz"
_CELL = np.full(256, 5, np.uint8)
for _k, _letters in enumerate(("0123456789", _FREQUENT, _RARE, _FREQUENT.upper(), _RARE.upper())):
    _CELL[list(_letters.encode())] = _k
#: The share of each cell in a random string, by encoding. One without lower case is read as lower case.
ENCODINGS = {
    "digits": (10, 0, 0, 0, 0, 0), "hex": (10, 4, 2, 0, 0, 0), "base32": (6, 13, 13, 0, 0, 0), "base36": (10, 13, 13, 0, 0, 0),
    "lower": (0, 13, 13, 0, 0, 0), "letters": (0, 13, 13, 13, 13, 0), "base62": (10, 13, 13, 13, 13, 0), "base64": (10, 13, 13, 13, 13, 2),
}
_SHARES = np.array([np.array(x) / sum(x) for x in ENCODINGS.values()])
#: Dashes and underscores only separate the parts of a string.
_SPLIT = np.isin(np.arange(256), list(b"-_"))
_PLACE = np.zeros(256)
_PLACE[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/")] = np.arange(64)
#: Distances from randomness are counted in steps of a quarter of a standard deviation, up to so many.
STEPS = 40
_TEST = "start:long,end:long,encoding:int,size:int,step:int"
SCHEMA = (
    "doc_id long, n_assign long, n_access long, n_hex long, base array<struct<start:long,kind:int,end:long>>, "
    f"found array<struct<{_TEST}>>, ordinary array<struct<encoding:int,size:int,step:int,n:long>>"
)


@dataclass(frozen=True)
class SecretRules:
    """Shortest string tested for randomness, the accepted share of false finds, and the farthest a random string may be off.

    All three tests stay within ``deviations`` for about 98 of 100 random strings.
    """

    least: int = 20
    false_share: float = 0.05
    deviations: float = 3.0


def battery(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encoding of each string, and how far it is from a random one, in standard deviations.

    Strings follow each other in ``data``. Three tests compare each with a uniformly random
    string of the encoding: chi-squared of the alphabet's cells, the number of runs within
    cells, and the correlation of neighbouring characters. The largest deviation counts.
    """
    sizes = np.diff(np.append(starts, len(data)))
    n = sizes.astype(np.float64)
    total = lambda values, kind=np.int64: np.add.reduceat(values, starts, dtype=kind)
    cells = _CELL[data]
    counts = np.stack([total(cells == k) for k in range(6)], axis=1)
    single = counts[:, 1:3].sum(1) == 0  # no lower case
    upper = np.repeat(single, sizes) & (cells >= 3) & (cells <= 4)
    cells = np.where(upper, cells - 2, cells)
    counts[single, 1:3], counts[single, 3:5] = counts[single, 3:5], 0

    low = data | 0x20
    beyond_hex = total((cells != 0) & ((low < 97) | (low > 102)))
    beyond_32 = total((cells == 0) & ((data < 50) | (data > 55)))
    digits, letters, capitals, marks = counts[:, 0], counts[:, 1:3].sum(1), counts[:, 3:5].sum(1), counts[:, 5]
    names = list(ENCODINGS)
    encoding = np.select(
        [marks > 0, (capitals > 0) & (digits > 0), capitals > 0, digits == 0, letters == 0, beyond_hex == 0, single & (beyond_32 == 0)],
        [names.index(x) for x in ("base64", "base62", "letters", "lower", "digits", "hex", "base32")], names.index("base36"))

    share = _SHARES[encoding]
    expected = share * n[:, None]
    chi = np.where(share > 0, (counts - expected) ** 2 / np.where(share > 0, expected, 1), 0).sum(1)
    free = np.maximum((share > 0).sum(1) - 1, 1)
    uniform = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / np.sqrt(2 / (9 * free))  # close to normal

    last = np.append(starts[1:], len(data)) - 1
    changes = np.append(cells[1:] != cells[:-1], False)
    changes[last] = False
    same, thrice = (share**2).sum(1), (share**3).sum(1)
    spread = (n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same**2)
    runs = (total(changes) - (n - 1) * (1 - same)) / np.sqrt(np.maximum(spread, 1e-9))

    place = _PLACE[data] - np.where(upper, 26, 0)
    place -= np.repeat(total(place, np.float64) / n, sizes)
    beside = np.append(place[1:] * place[:-1], 0.0)
    beside[last] = 0.0
    varied = total(place**2, np.float64)
    serial = np.where(varied > 1e-9, total(beside, np.float64) / np.maximum(varied, 1e-9) + 1 / n, 1.0) * np.sqrt(n)
    return encoding, np.maximum(np.maximum(uniform, np.abs(runs)), np.abs(serial))


def _size_class(sizes: np.ndarray) -> np.ndarray:
    """Doublings of length; the longest strings share a class."""
    return np.minimum(np.log2(np.maximum(sizes, 1)).astype(np.int64), 7)


def _step(away: np.ndarray) -> np.ndarray:
    return np.minimum(np.maximum(4 * away, 0).astype(np.int64), STEPS)


def _ordinary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``encoding, size, step, n`` of strings made of the text's own words, run together and cut to the length of each class.

    Words from ``starts`` to ``ends``, the strings under test, are left out.
    """
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    glued = data[(_CELL[data] < 5) & (np.cumsum(edges[:-1], dtype=np.int8) == 0)]
    cells = np.zeros((len(ENCODINGS), 8, STEPS + 1), np.int64)
    for size in range(4, 8):
        length = 3 << (size - 1)
        for at in range(0, len(glued) - length + 1, length << 14):
            part = glued[at : at + (length << 14)]
            part = part[: len(part) // length * length]
            encoding, away = battery(part, np.arange(0, len(part), length))
            np.add.at(cells, (encoding, size, _step(away)), 1)
    found = np.argwhere(cells)
    return np.column_stack([found, cells[tuple(found.T)]])


def _tested(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Which strings have ``least`` characters besides separators, and their encodings, size classes and steps."""
    inside = np.concatenate([data[s:e] for s, e in zip(starts, ends)]) if len(starts) else np.zeros(0, np.uint8)
    kept = np.concatenate([[0], np.cumsum(~_SPLIT[inside])])
    bounds = kept[np.concatenate([[0], np.cumsum(ends - starts)])]
    sizes = np.diff(bounds)
    long = np.flatnonzero(sizes >= least)
    if not len(long):
        return long, long, long, long
    characters = inside[~_SPLIT[inside]][np.repeat(sizes >= least, sizes)]
    encoding, away = battery(characters, np.cumsum(sizes[long]) - sizes[long])
    return long, encoding, _size_class(sizes[long]), _step(away)


def _scan(docs: DataFrame, least: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, found, ordinary = [], [], [], []
            for _, data, offsets in ta.groups(batch.column(1)):
                hex_starts, hex_ends, hex_first = ta.words(data, offsets, _HEX)
                long_hex = hex_ends - hex_starts >= 24
                starts, ends, _ = ta.words(data, offsets, _TOKEN)
                starts, ends = starts[ends - starts >= least], ends[ends - starts >= least]
                usual = _ordinary(data, starts, ends).tolist()
                long, *results = _tested(data, starts, ends, least)
                starts, ends, results = starts[long], ends[long], np.column_stack(results).tolist()
                first = np.searchsorted(starts, offsets)
                whole = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    text = data[a:b].tobytes()
                    spans = [(a + m.start(), 0, a + m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
                    spans += [(a + m.start(), 1, a + m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
                    own = slice(hex_first[i], hex_first[i + 1])
                    spans += [(s, 2, e) for s, e in zip(hex_starts[own][long_hex[own]], hex_ends[own][long_hex[own]])]
                    point = lambda at: int(whole[at] - whole[a])
                    counts.append([sum(k == kind for _, k, _ in spans) for kind in range(3)])
                    base.append([{"start": point(s), "kind": k, "end": point(e)} for s, k, e in sorted(spans)])
                    found.append([
                        {"start": point(starts[k]), "end": point(ends[k]), **dict(zip(("encoding", "size", "step"), results[k]))}
                        for k in range(first[i], first[i + 1]) if not any(starts[k] < y and x < ends[k] for x, _, y in spans)
                    ])
                    ordinary.append([dict(zip(("encoding", "size", "step", "n"), x)) for x in usual])
                    usual = []  # told once for all texts of the group
            n = np.array(counts, np.int64).reshape(-1, 3)
            span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
            cell = [("encoding", pa.int32()), ("size", pa.int32()), ("step", pa.int32())]
            lists = [(base, span), (found, pa.struct([("start", pa.int64()), ("end", pa.int64()), *cell])), (ordinary, pa.struct([*cell, ("n", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(n[:, k]) for k in range(3)), *(pa.array(rows, pa.list_(kind)) for rows, kind in lists)],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base", "found", "ordinary"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _limits(scanned: DataFrame, rules: SecretRules) -> dict[tuple[int, int], int]:
    """Per encoding and length class, the step from which strings no longer count as random.

    Words run together show how often ordinary text of that length comes as close to a
    random string of the encoding. If all strings of the length were such text, at most
    the accepted share of the finds would be: the widest limit where that holds is taken.
    Only shares enter, so more rows of the same kind leave it where it is. Numbers are no
    secrets. The counts are a small table, taken over all documents.
    """
    shape = (len(ENCODINGS), 8, STEPS + 1)
    tables = []
    for column, n in (("found", F.lit(1)), ("ordinary", F.col("x.n"))):
        cells = scanned.select(F.explode(column).alias("x")).groupBy("x.encoding", "x.size", "x.step").agg(F.sum(n).alias("n")).collect()
        table = np.zeros(shape)
        for r in cells:
            table[r["encoding"], r["size"], r["step"]] = r["n"]
        tables.append(table)
    found, usual = tables
    # Fifty strings are added, so that a small table is no proof. Of words, which have letters only, one in ten may look random.
    wordlike = np.array([name in ("lower", "letters") for name in ENCODINGS])
    chance = (usual.cumsum(2) + np.where(wordlike, 5.0, 0.1)[:, None, None]) / (usual.sum((0, 2)) + 50)[None, :, None]
    false = found.sum((0, 2))[None, :, None] * chance
    fine = (found.cumsum(2) > 0) & (false <= rules.false_share * found.cumsum(2)) & (np.arange(STEPS + 1) < 4 * rules.deviations)
    fine[list(ENCODINGS).index("digits")] = False
    return {(int(e), int(s)): int(np.flatnonzero(fine[e, s]).max()) + 1 for e, s in np.argwhere(fine.any(2))}


def secret_spans(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Per document: ``doc_id, n_assign, n_access, n_hex``, ``base`` and ``spans`` (arrays of start, kind, end).

    ``base`` has credentials assigned to a name, access keys and long hexadecimal
    strings; ``spans`` adds strings that pass for random (kind 3). Positions count
    code points, ends are exclusive, spans are sorted. Null texts count as empty, a
    repeated row is scanned each time, and other columns are ignored.
    """
    scanned = stored(_scan(docs, rules.least))
    limits = _limits(scanned, rules)
    within = lambda x: F.coalesce(
        *[F.when((x["encoding"] == e) & (x["size"] == size), x["step"] < step) for (e, size), step in limits.items()], F.lit(False))
    random = F.transform(
        F.filter("found", within), lambda x: F.struct(x["start"].alias("start"), F.lit(3).alias("kind"), x["end"].alias("end"))
    )
    return scanned.withColumn("spans", F.array_sort(F.concat("base", random))).drop("found", "ordinary")


def spans_text(spans: str) -> F.Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ","
    )


def redacted(docs: DataFrame, rules: SecretRules = SecretRules(), mark: str = "<SECRET>") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; rows without secrets stay as they are."""
    found = secret_spans(docs, rules).where(F.size("spans") > 0).groupBy("doc_id").agg(F.first("spans").alias("spans"))
    text, spans = F.col("own.text"), F.col("found.spans")

    def step(done, x):
        late = F.greatest(x["start"], done["at"])
        return F.when(x["end"] <= done["at"], done).otherwise(F.struct(
            F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), (late - done["at"]).cast("int")), F.lit(mark)).alias("out"),
            x["end"].alias("at"),
        ))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    clean = F.when(spans.isNull(), text).otherwise(F.aggregate(spans, start, step, rest)).alias("text")
    return docs.alias("own").join(found.alias("found"), F.col("own.doc_id") == F.col("found.doc_id"), "left").select(
        *[clean if c == "text" else F.col(f"own.`{c}`") for c in docs.columns]
    )
