"""Quality rules: repetition and length counts, and bands of word-pair perplexity per language.

The language model is an interpolated modified Kneser-Ney model of adjacent tokens: words,
and runs of marks between them. Words that are rare in their language stand for all words
that begin and end alike, so the model knows where capitals, digits and marks belong even
if it never saw a word. Its pairs lie in sorted arrays, dealt into parts by a hash, whose
number grows with the corpus. Each text's pairs are sent to the parts that hold them. Only
tables of a fixed size go to every task: how often words occur, what may follow them, and
the pairs so frequent that there can't be many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm import text_arrays as ta
from carestat.storage import stored

U64 = np.uint64
#: Words are counted in 2^18 slots, languages in 2^16; those that share a slot count as one.
WORD_BITS, LANG_BITS = 18, 16
WORDS, LANGS = 1 << WORD_BITS, 1 << LANG_BITS
#: A token is a frequent word's slot, or beyond those the slot of a rare word's shape.
TOKEN_BITS = WORD_BITS + 1
#: A word is rare below this share of its language's tokens, a pair below this share of all pairs.
RARE_WORD, RARE_PAIR = 50_000, 1 << 20
#: Tokens for each part of the model, and for each block of texts that is scored together.
PART, BLOCK = 1 << 22, 1 << 21
_SLICE = 1 << 14

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_all = np.arange(256)
_WORDLY = ta.ALPHANUMERIC | ((_all >= 65) & (_all <= 90))
#: White space, word, mark.
_KIND = np.where(_WORDLY, 1, np.where(ta.SPACED, 2, 0)).astype(np.uint8)
#: Capital, small letter, digit, beyond ASCII, mark.
_SHAPE = np.select([(_all >= 65) & (_all <= 90), (_all >= 97) & (_all <= 122), (_all >= 48) & (_all <= 57), _all >= 128], [0, 1, 2, 3], 4)


@dataclass(frozen=True)
class QualityRules:
    """Least words, most percent of repeated words, and how far below and above the median perplexity may lie.

    The distances count in deviations of the language's own texts, taken from its quartiles.
    """

    least_words: int = 50
    most_repeated: int = 50
    below: float = 4.0
    above: float = 2.0


def language_slots(langs: pa.Array) -> np.ndarray:
    """A slot for each row's language; null is a language of its own."""
    coded = langs.fill_null("\0").dictionary_encode()
    names = [n.encode() for n in coded.dictionary.to_pylist()]
    cuts = np.concatenate([[0], np.cumsum([len(n) for n in names], dtype=np.int64)])
    hashes = ta.span_hashes(np.frombuffer(b"".join(names), np.uint8), cuts[:-1], cuts[1:])
    return (hashes >> U64(64 - LANG_BITS)).astype(np.int64)[coded.indices.to_numpy()]


def _tokens(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slot, shape slot and text of every token."""
    kind = _KIND[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    inside = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    text = np.searchsorted(offsets, starts, "right") - 1
    salt = ta.mix(langs.astype(U64) + U64(1))[text]
    word = ta.mix(ta.span_hashes(data, starts, ends) ^ salt) >> U64(64 - WORD_BITS)
    shape = ta.mix(salt + (_SHAPE[data[starts]] * 5 + _SHAPE[data[ends - 1]]).astype(U64)) >> U64(64 - WORD_BITS)
    return word.astype(np.int64), shape.astype(np.int64) + WORDS, text


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, bytes, offsets and language slots of runs of texts; columns are ``doc_id, lang, text``."""
    for batch in batches:
        langs = language_slots(batch.column(1))
        for at, data, offsets in ta.groups(batch.column(2)):
            rows = len(offsets) - 1
            yield batch.slice(at, rows), data, offsets, langs[at : at + rows]


def word_counts(docs: DataFrame) -> np.ndarray:
    """How many tokens fall into each word slot, then how many into each language slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS + LANGS, np.int64)
        for _, data, offsets, langs in _groups(batches):
            word, _, text = _tokens(data, offsets, langs)
            total += np.bincount(np.concatenate([word, langs[text] + WORDS]), minlength=len(total))
        yield from slices(dict(enumerate(total.reshape(-1, _SLICE))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[at] = held.get(at, 0) + np.frombuffer(n, np.int64)
        yield from slices(held)

    def slices(held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        used = {at: n.tobytes() for at, n in held.items() if n.any()}
        yield pa.RecordBatch.from_arrays([pa.array(list(used), pa.int32()), pa.array(list(used.values()), pa.binary())], names=["at", "n"])

    kind = "at int, n binary"
    found = docs.mapInArrow(count, kind).repartition((WORDS + LANGS) // _SLICE, "at").mapInArrow(add, kind).collect()
    total = np.zeros(((WORDS + LANGS) // _SLICE, _SLICE), np.int64)
    for row in found:
        total[row["at"]] = np.frombuffer(row["n"], np.int64)
    return total.reshape(-1)


def _pairs(counts: np.ndarray, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of adjacent tokens of one text, as one number, and its text."""
    word, shape, text = _tokens(data, offsets, langs)
    rare = counts[word] * RARE_WORD < counts[WORDS + langs[text]]
    token = np.where(rare, shape, word)
    same = text[1:] == text[:-1]
    return ((token[:-1] << TOKEN_BITS) | token[1:])[same], text[1:][same]


def _part(pairs: np.ndarray, parts: int) -> np.ndarray:
    return (ta.mix(pairs.astype(U64)) % U64(parts)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte, so that small ones are short."""
    return pa.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unpack(packed: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(pa.decompress(packed, n * 8, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(-1)


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=0))


def _unpack_sorted(packed: bytes, n: int) -> np.ndarray:
    return np.cumsum(_unpack(packed, n))


def _added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, ascending, with the sum of its counts."""
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


_MODEL = "lang int, part int, size int, pairs binary, counts binary"


def _model_rows(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    lang, part, pairs, counts = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays([
        pa.array(lang, pa.int32()), pa.array(part, pa.int32()), pa.array([len(p) for p in pairs], pa.int32()),
        pa.array([_pack_sorted(p) for p in pairs], pa.binary()), pa.array([_pack(c) for c in counts], pa.binary()),
    ], names=["lang", "part", "size", "pairs", "counts"])


def pair_counts(docs: DataFrame, counts: np.ndarray, parts: int) -> DataFrame:
    """``lang, part, size, pairs, counts``: the pairs of all texts, each once, as sorted arrays."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def rows() -> pa.RecordBatch:
            langs, pairs = (np.concatenate([h[k] for h in held]) for k in range(2))
            out = []
            for lang in np.unique(langs):
                found, n = np.unique(pairs[langs == lang], return_counts=True)
                where = _part(found, parts)
                order = np.argsort(where, kind="stable")
                for cut in np.split(order, np.flatnonzero(np.diff(where[order])) + 1):
                    if len(cut):
                        out.append((int(lang), int(where[cut[0]]), found[cut], n[cut]))
            return _model_rows(out)

        for _, data, offsets, langs in _groups(batches):
            pairs, text = _pairs(shared.value, data, offsets, langs)
            held.append((langs[text], pairs))
            if sum(len(h[1]) for h in held) > 2 * BLOCK:
                yield rows()
                held.clear()
        if held:
            yield rows()

    def merge(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        pairs = np.concatenate([_unpack_sorted(r["pairs"], r["size"]) for r in rows])
        n = np.concatenate([_unpack(r["counts"], r["size"]) for r in rows])
        return pa.Table.from_batches([_model_rows([(rows[0]["lang"], rows[0]["part"], *_added(pairs, n))])])

    return stored(docs.mapInArrow(count, _MODEL).groupBy("lang", "part").applyInArrow(merge, _MODEL))


@dataclass(frozen=True)
class KneserNey:
    """What the probability of a pair needs besides its count; every array has a fixed length."""

    total: np.ndarray  #: per token, how often another follows
    backoff: np.ndarray  #: per token, the probability left for pairs not seen
    before: np.ndarray  #: per token, how many different ones it follows
    kinds: np.ndarray  #: per language, how many different pairs it has
    discounts: np.ndarray  #: for counts of 0, 1, 2 and more

    @classmethod
    def fitted(cls, model: DataFrame) -> KneserNey:
        """Sums over all parts of the model."""
        names = ["total", "n1", "n2", "n3", "n4", "more", "before", "kinds"]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (r for b in batches for r in b.to_pylist()):
                pairs, n = _unpack_sorted(row["pairs"], row["size"]), _unpack(row["counts"], row["size"])
                ids, first, second = (lambda u, i: (u, i[: len(pairs)], i[len(pairs) :]))(
                    *np.unique(np.concatenate([pairs >> TOKEN_BITS, pairs & ((1 << TOKEN_BITS) - 1)]), return_inverse=True))
                sums = [np.bincount(first, n, len(ids))]
                sums += [np.bincount(first, hit, len(ids)) for hit in (n == 1, n == 2, n == 3, n == 4, n > 4)]
                sums += [np.bincount(second, minlength=len(ids)), np.zeros(len(ids))]
                whole = [[-1 - row["lang"]], *[[0]] * 7, [len(pairs)]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([a, b]).astype(np.int64)) for a, b in zip([ids, *sums], whole)], names=["id", *names])

        rows = model.mapInArrow(run, "id long, " + ", ".join(f"{n} long" for n in names))
        found = rows.groupBy("id").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
        tokens, langs = found[found["id"] >= 0], found[found["id"] < 0]
        kinds = np.zeros(LANGS)
        kinds[-1 - langs["id"].to_numpy(np.int64)] = langs["kinds"]
        n1, n2, n3, n4 = (max(1, int(tokens[k].sum())) for k in ("n1", "n2", "n3", "n4"))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])
        total, backoff, before = np.ones(1 << TOKEN_BITS), np.ones(1 << TOKEN_BITS), np.zeros(1 << TOKEN_BITS)
        at = tokens["id"].to_numpy(np.int64)
        total[at] = np.maximum(1, tokens["total"])
        taken = tokens["n1"] * discounts[1] + tokens["n2"] * discounts[2] + (tokens["n3"] + tokens["n4"] + tokens["more"]) * discounts[3]
        backoff[at] = np.where(tokens["total"] > 0, taken / total[at], 1)
        before[at] = tokens["before"]
        return cls(total, backoff, before, kinds, discounts)

    def bits(self, lang: int, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """-log2 of the probability of each pair's second token after its first."""
        first, second = pairs >> TOKEN_BITS, pairs & ((1 << TOKEN_BITS) - 1)
        seen = (n - self.discounts[np.minimum(n, 3)]) / self.total[first]
        return -np.log2(seen + self.backoff[first] * self.before[second] / self.kinds[lang])


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.float64 if flags.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, words in repeated three-word windows."""
    starts, ends, first = ta.words(data, offsets, ta.SPACED)
    n_words, texts = np.diff(first), len(offsets) - 1
    salt = ta.mix(np.arange(texts, dtype=np.uint64))
    chars = _sums(ta.SPACED[data] & ((data & 0xC0) != 0x80), offsets)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)],
                           offsets[1:][np.minimum(np.searchsorted(offsets, line_starts, "right") - 1, texts - 1)] if texts else 0)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    row = np.searchsorted(offsets, line_starts, "right") - 1
    keys = ta.span_hashes(data, line_starts, line_ends) ^ salt[row]
    _, earliest = np.unique(keys, return_index=True)
    lines = np.bincount(row, minlength=texts) - np.bincount(row[earliest], minlength=texts)

    windows = ta.window_hashes(ta.span_hashes(data, starts, ends), 3)
    row = np.repeat(np.arange(texts), n_words)
    whole = np.flatnonzero(row[: len(windows)] == row[2:]) if len(windows) else np.zeros(0, int)
    keys = windows[whole] ^ salt[row[whole]]
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[whole[twice] + k] = True
    return [n_words, chars, _sums(_SYMBOLS[data], offsets), lines, _sums(covered, first)]


def _scored_model(rows: list[dict], fit: KneserNey) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, counts and bits of some rows of the model, by ascending pair."""
    found = []
    for r in rows:
        pairs, n = _unpack_sorted(r["pairs"], r["size"]), _unpack(r["counts"], r["size"])
        found.append((pairs, n, fit.bits(r["lang"], pairs, n)))
    pairs, n, bits = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    order = np.argsort(pairs, kind="stable")
    return pairs[order], n[order], bits[order]


def _text_rows(docs: DataFrame, counts: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], parts: int) -> DataFrame:
    """Blocks of texts: one row with what is known of each text, and one for each part that must score the rest."""
    shared = docs.sparkSession.sparkContext.broadcast((counts, frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, (known, known_bits) = shared.value
        block = TaskContext.get().partitionId() << 32
        heads: list[pa.RecordBatch] = []
        rest: list[tuple[np.ndarray, np.ndarray]] = []
        rows = tokens = 0

        def out() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, heads[0].schema) as writer:
                for head in heads:
                    writer.write_batch(head)
            pairs, text = (np.concatenate([r[k] for r in rest]) for k in range(2))
            part = _part(pairs, parts)
            order = np.lexsort((pairs, part))
            cells = [c for c in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(c)]
            return pa.RecordBatch.from_arrays([
                pa.array([block] * (len(cells) + 1)), pa.array([-1, *(int(part[c[0]]) for c in cells)], pa.int32()),
                pa.array([rows, *map(len, cells)], pa.int32()),
                pa.array([sink.getvalue().to_pybytes(), *(_pack_sorted(pairs[c]) for c in cells)], pa.binary()),
                pa.array([b"", *(_pack(text[c]) for c in cells)], pa.binary()),
            ], names=["block", "part", "size", "pairs", "texts"])

        for batch, data, offsets, langs in _groups(batches):
            pairs, text = _pairs(counts, data, offsets, langs)
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            n = len(offsets) - 1
            bits = np.bincount(text[hit], known_bits[at[hit]], n) if hit.any() else np.zeros(n)
            heads.append(pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(langs), *(pa.array(c.astype(np.int64)) for c in text_counts(data, offsets)),
                 pa.array(np.bincount(text, minlength=n)), pa.array(bits)],
                names=["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_pairs", "bits"]))
            rest.append((pairs[~hit], text[~hit] + rows))
            rows, tokens = rows + n, tokens + n + len(pairs)
            if tokens > BLOCK:
                yield out()
                heads, rest, rows, tokens, block = [], [], 0, 0, block + 1
        if heads:
            yield out()

    return stored(docs.mapInArrow(run, "block long, part int, size int, pairs binary, texts binary"))


def text_perplexity(docs: DataFrame) -> DataFrame:
    """Per row: its counts, ``n_pairs`` and ``bits``, the sum of -log2 of its pairs' probabilities.

    The model is counted over all texts of ``docs`` (``doc_id, lang, text``). ``lang`` comes back as a slot number.
    """
    counts = word_counts(docs)
    tokens = int(counts[WORDS:].sum())
    parts = tokens // PART + 1
    model = pair_counts(docs, counts, parts)
    fit = docs.sparkSession.sparkContext.broadcast(KneserNey.fitted(model))
    least = tokens / RARE_PAIR  # fewer than RARE_PAIR pairs can occur more often than this

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n, bits = _scored_model(batch.to_pylist(), fit.value)
            most = n > least
            yield pa.RecordBatch.from_arrays([pa.array(pairs[most]), pa.array(bits[most])], names=["pair", "bits"])

    frequent = model.mapInArrow(often, "pair long, bits double").toPandas().sort_values("pair")
    texts = _text_rows(docs, counts, (frequent["pair"].to_numpy(np.int64), frequent["bits"].to_numpy(float)), parts)

    def look_up(cells: pa.Table, model: pa.Table) -> pa.Table:
        known, _, known_bits = _scored_model(model.to_pylist(), fit.value)
        blocks, found, sums = [], [], []
        for cell in cells.to_pylist():
            n = cell["size"]
            text, inverse = np.unique(_unpack(cell["texts"], n), return_inverse=True)
            bits = np.bincount(inverse, known_bits[np.searchsorted(known, _unpack_sorted(cell["pairs"], n))])
            blocks.append(cell["block"])
            found.append(_pack_sorted(text))
            sums.append(bits.astype(np.float32).tobytes())
        return pa.table([pa.array(blocks, pa.int64()), pa.array(found, pa.binary()), pa.array(sums, pa.binary())], names=["block", "texts", "bits"])

    found = texts.where("part >= 0").groupBy("part").cogroup(model.groupBy("part")).applyInArrow(
        look_up, "block long, texts binary, bits binary")

    def total(heads: pa.Table, found: pa.Table) -> pa.Table:
        rows = pa.ipc.open_stream(heads.column("pairs")[0].as_py()).read_all()
        bits = rows.column("bits").to_numpy().copy()
        for r in found.to_pylist():
            more = np.frombuffer(r["bits"], np.float32)
            bits[_unpack_sorted(r["texts"], len(more))] += more
        return rows.set_column(rows.num_columns - 1, "bits", pa.array(bits))

    return texts.where("part < 0").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        total, "doc_id long, lang long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "n_pairs long, bits double")


def quality_verdicts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per document: counts, ``base_failed``, ``perplexity`` and ``kept``.

    ``base_failed`` marks texts with too few words or too many repeated ones. The
    others are kept if their log-perplexity a word (marks add to their word's) lies
    within ``rules.below`` and ``rules.above`` deviations of the language's median.
    Models, medians and deviations are taken over all documents. Null texts count as
    empty, a null ``lang`` is a language of its own, other columns are ignored, and a
    repeated row is judged each time.
    """
    scored = stored(text_perplexity(docs.select("doc_id", "lang", "text")).withColumn(
        "bits", F.col("bits") / F.greatest("n_words", F.lit(1))
    ).withColumn(
        "base_failed",
        (F.col("n_words") < rules.least_words) | (100 * F.col("n_repeat_words") > rules.most_repeated * F.col("n_words")),
    ))
    quartiles = scored.where("not base_failed").groupBy("lang").agg(F.percentile_approx("bits", [0.25, 0.5, 0.75], 10_000).alias("q"))
    off = F.col("bits") - F.col("q")[1]
    width = F.when(off < 0, F.col("q")[1] - F.col("q")[0]).otherwise(F.col("q")[2] - F.col("q")[1]) / 0.6745
    away = off / F.greatest(width, F.lit(1e-3))
    return scored.join(F.broadcast(quartiles), "lang", "left").select(  # at most one row for each of LANGS slots
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(away.between(-rules.below, rules.above), F.lit(True))).alias("kept"),
        F.pow(F.lit(2.0), "bits").alias("perplexity"), away.alias("deviations"),
    )
