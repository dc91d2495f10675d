"""Toxicity scores from a learned lexicon whose terms are also found misspelled, weighed by their context."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm import text_arrays as ta
from carestat.storage import stored


@dataclass(frozen=True)
class ToxicityRules:
    """How the lexicon is learned and matched.

    ``sample`` bounds the labelled documents that are learned from (the ones with the
    smallest id hashes). A term is a word or the first 5 to 7 letters of one; it must
    occur in ``least`` toxic documents and be ``ratio`` times as frequent in toxic
    documents as in others. ``window`` is the context of a find, in words.
    """

    sample: int = 20_000
    least: int = 5
    ratio: float = 8.0
    edits: int = 1
    window: int = 6


class Automaton:
    """All Levenshtein automata of a lexicon run at once over its trie, as one table.

    A word is found if it begins with a term, or if it is a whole term of at least
    five bytes but for ``edits`` bytes inserted, left out or changed. Subsets of
    (trie node, edits so far) are the rows of a transition table, so that a batch of
    words is matched one character position at a time with array lookups. A transition
    is worked out when a word first needs it: the table follows the words that occur,
    not the size of the lexicon, and starts anew when it has ``most`` rows.
    """

    def __init__(self, terms: list[str], edits: int, most: int = 1 << 18):
        self.children: list[dict[int, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.longest = [0]
        self.edits, self.terms, self.most = edits, len(terms), most
        for k, term in enumerate(terms):
            at = 0
            for byte in term.encode():
                if byte not in self.children[at]:
                    self.children[at][byte] = len(self.children)
                    self.children.append({})
                    self.longest.append(self.longest[at] + 1)
                at = self.children[at][byte]
            self.ends[at] = k
        self.alphabet = [-1, *sorted({b for c in self.children for b in c})]
        self.symbols = np.zeros(256, np.int32)
        self.symbols[self.alphabet[1:]] = np.arange(1, len(self.alphabet))
        self._empty()

    def _empty(self) -> None:
        # Rows 0 and 1 .. n: no way to a find, and a term begun exactly; both stay.
        n = self.terms
        self.table = np.full((2 * n + 64, len(self.alphabet)), -1, np.int32)
        self.table[: n + 1] = np.arange(n + 1)[:, None]
        self.hits = np.zeros(len(self.table), np.int32)
        self.hits[: n + 1] = np.arange(n + 1)
        self.ids: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.start = self._row(self._closed({0: 0}))

    def _row(self, state: frozenset) -> int:
        """The row of a state; a new one ends in its own misspelled find."""
        if state not in self.ids:
            row = self.ids[state] = self.terms + 1 + len(self.states)
            self.states.append(state)
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
                self.hits = np.concatenate([self.hits, np.zeros_like(self.hits)])
            near = [self.ends[node] for node, _ in state if node in self.ends and self.longest[node] >= 5]
            self.hits[row] = self.terms + 1 + min(near) if near else 0
        return self.ids[state]

    def _closed(self, states: dict[int, int]) -> frozenset:
        """Adds what leaving out bytes reaches; keeps the fewest edits per node."""
        todo = list(states.items())
        while todo:
            node, used = todo.pop()
            if used < self.edits:
                for after in self.children[node].values():
                    if states.get(after, self.edits + 1) > used + 1:
                        states[after] = used + 1
                        todo.append((after, used + 1))
        return frozenset(states.items())

    def _step(self, row: int, symbol: int) -> int:
        out: dict[int, int] = {}
        for node, used in self.states[row - self.terms - 1]:
            exact = self.children[node].get(self.alphabet[symbol])
            if used == self.edits:
                if exact is not None and out.get(exact, used + 1) > used:
                    out[exact] = used
                continue
            for after in self.children[node].values():
                cost = used + (after != exact)
                if out.get(after, self.edits + 1) > cost:
                    out[after] = cost
            if out.get(node, self.edits + 1) > used + 1:
                out[node] = used + 1
        state = self._closed(out)
        begun = [self.ends[node] for node, used in state if not used and node in self.ends]
        return 1 + begun[0] if begun else self._row(state) if state else 0

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per word: 0, 1 + term where it begins with the term, or 1 + terms + term where it is misspelled."""
        if len(self.states) > self.most:
            self._empty()
        state = np.full(len(starts), self.start, np.int32)
        left, at = np.arange(len(starts)), 0
        while len(left):
            left = left[ends[left] - starts[left] > at]
            rows, symbols = state[left], self.symbols[data[starts[left] + at]]
            now = self.table[rows, symbols]
            new = now < 0
            if new.any():
                for pair in np.unique(rows[new].astype(np.int64) * len(self.alphabet) + symbols[new]).tolist():
                    row, symbol = divmod(pair, len(self.alphabet))
                    after = self._step(row, symbol)
                    self.table[row, symbol] = after
                now = self.table[rows, symbols]
            state[left] = now
            left, at = left[now > self.terms], at + 1
        return self.hits[state]


_QUOTES = np.zeros(256, bool)
_QUOTES[list(b'"')] = True
_ADDRESS = ("you", "your", "youre", "du", "dich", "ihr", "tu", "te", "toi", "vous", "usted", "eres")
FEATURES = 7


def _features(finds: np.ndarray, weights: np.ndarray, quoted: np.ndarray, addressed: np.ndarray, n_words: int, window: int) -> list[float]:
    """What a document's finds say: weights in and out of quotation, misspelled ones, address and company."""
    at = np.flatnonzero(finds)
    if not len(at):
        return [0.0] * FEATURES
    weight = weights[finds[at]]
    near = finds[at] > (len(weights) - 1) // 2
    count = np.searchsorted(at, at + window, "right") - np.searchsorted(at, at - window) - 1
    open_, inside = weight * ~quoted[at], weight * quoted[at]
    squash = lambda x: float(np.log1p(x.sum()))
    return [
        squash(open_ * ~near), squash(inside * ~near), squash(open_ * near), squash(inside * near),
        squash(weight * addressed[at]), squash(weight * (count > 0)), float(weight.sum() / np.sqrt(n_words)),
    ]


def _context(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int, address: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word: whether a quotation mark stands on both sides, and a word of address nearby, within the window."""
    marks = np.concatenate([[0], np.cumsum(_QUOTES[data])])
    n = len(starts)
    first, last = np.maximum(np.arange(n) - window, 0), np.minimum(np.arange(n) + window, n - 1)
    quoted = (marks[starts] > marks[starts[first]]) & (marks[ends[last]] > marks[ends]) if n else np.zeros(0, bool)
    hashes = ta.span_hashes(data, starts, ends)
    told = np.concatenate([[0], np.cumsum(np.isin(hashes, address))])
    return quoted, told[last + 1] > told[first] if n else np.zeros(0, bool)


def _finds(docs: DataFrame, terms: list[str], weights: np.ndarray, rules: ToxicityRules) -> DataFrame:
    """``doc_id``, the features of each document and the term classes found in it."""
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast((Automaton(terms, rules.edits), weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, weights = held.value
        words = np.frombuffer("".join(_ADDRESS).encode(), np.uint8)
        cuts = np.concatenate([[0], np.cumsum([len(w) for w in _ADDRESS])])
        address = ta.span_hashes(words, cuts[:-1], cuts[1:])
        for batch in batches:
            features, kinds = [], []
            for _, data, offsets in ta.groups(batch.column(1)):
                starts, ends, first = ta.words(data, offsets, ta.ALPHANUMERIC)
                finds = automaton.find(data, starts, ends)
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    own = finds[a:b]
                    if not own.any():
                        features.append([0.0] * FEATURES)
                        kinds.append([])
                        continue
                    context = _context(data[offsets[i] : offsets[i + 1]], starts[a:b] - offsets[i], ends[a:b] - offsets[i], rules.window, address)
                    features.append(_features(own, weights, *context, int(b - a), rules.window))
                    kinds.append(np.unique(own[own > 0]).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(features, pa.list_(pa.float64())), pa.array(kinds, pa.list_(pa.int32()))],
                names=["doc_id", "features", "kinds"],
            )

    plain = F.regexp_replace(F.lower("text"), "[\u201c\u201d\u201e\u00ab\u00bb]", '"')  # all quotation marks alike
    return docs.select("doc_id", plain.alias("text")).mapInArrow(run, "doc_id long, features array<double>, kinds array<int>")


def learned_terms(labelled: DataFrame, rules: ToxicityRules) -> list[str]:
    """Words and word beginnings that set toxic documents apart, the most telling first."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    # A beginning stands for all words that share it; whole words of four letters are terms too.
    terms = labelled.select("toxic", F.explode(words).alias("word")).select(
        "toxic", F.explode(F.array_distinct(F.array("word", *[F.substring("word", 1, n) for n in (5, 6, 7)]))).alias("term"), "word"
    ).where((F.length("term") >= 4) & (F.length("term") <= 12))
    total = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    odds = (F.col("bad") + 0.1) / (total.get(1, 0) + 1) / ((F.col("good") + 0.5) / (total.get(0, 0) + 1))
    found = (
        terms.groupBy("term").agg(F.sum((F.col("toxic") == 1).cast("int")).alias("bad"), F.sum((F.col("toxic") == 0).cast("int")).alias("good"))
        .where((F.col("bad") >= rules.least) & (odds >= rules.ratio))
        .orderBy((F.col("bad") * F.log(odds)).desc(), F.length("term"), "term").collect()  # bounded by the labelled sample
    )
    beginnings = lambda term: [term[:n] for n in range(4, len(term) + 1)]
    going_on: dict[str, list] = {}
    for row in found:
        for start in beginnings(row["term"]):
            going_on.setdefault(start, []).append(row)
    out: dict[str, None] = {}
    begun: set[str] = set()
    for row in found:
        # A beginning that nearly always goes on the same way gives way to the longer term, which can be found misspelled.
        term = max((r["term"] for r in going_on[row["term"]] if r["bad"] >= 0.9 * row["bad"]), key=len)
        if term not in begun and out.keys().isdisjoint(beginnings(term)):
            out[term] = None
            begun.update(beginnings(term))
    return list(out)


def toxicity_scores(docs: DataFrame, labels: DataFrame, rules: ToxicityRules = ToxicityRules()) -> DataFrame:
    """``doc_id`` and a toxicity ``score`` from 0 to 1 for every document.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) is what may be learned from: the lexicon,
    the weight of each term as written and misspelled, and a logistic regression over
    seven sums of weights that keep quotation apart from abuse. Scores depend on the
    text alone. Null and empty texts get the score of a text without finds. Without
    labels of both kinds every score is 0. Repeated rows are scored each time; other
    columns are ignored.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rules.sample)
    labelled = stored(docs.select("doc_id", "text").join(picked, "doc_id"))
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    terms = learned_terms(labelled, rules) if len(counts) == 2 else []
    if not terms:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    size = 2 * len(terms) + 1
    seen = _finds(labelled, terms, np.ones(size), rules).join(labelled.select("doc_id", "toxic"), "doc_id")
    weights = np.zeros(size)
    for row in seen.select("toxic", F.explode("kinds").alias("kind")).groupBy("kind").agg(
        F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")
    ).collect():
        good = row["n"] - row["bad"]
        weights[row["kind"]] = max(0.0, np.log((row["bad"] + 0.1) / (counts[1] + 1) * (counts[0] + 1) / (good + 0.5)))
    # A misspelling too rare to judge counts half of its term.
    judged = {r["kind"] for r in seen.select(F.explode("kinds").alias("kind")).groupBy("kind").count().where("count >= 5").collect()}
    for k in range(1, len(terms) + 1):
        if k + len(terms) not in judged:
            weights[k + len(terms)] = weights[k] / 2

    fitted = LogisticRegression(labelCol="toxic", regParam=1e-3).fit(
        stored(_finds(labelled, terms, weights, rules).join(labelled.select("doc_id", "toxic"), "doc_id")
               .select("toxic", array_to_vector("features").alias("features")))
    )
    sums = F.aggregate(
        F.zip_with("features", F.array(*[F.lit(float(c)) for c in fitted.coefficients]), lambda x, c: x * c), F.lit(float(fitted.intercept)), lambda a, x: a + x
    )
    return _finds(docs, terms, weights, rules).select("doc_id", (1 / (1 + F.exp(-sums))).alias("score"))
