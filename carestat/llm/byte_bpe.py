"""Byte-level BPE: texts to token ids, and ids back to bytes.

Token boundaries are found for whole batches of texts at once and without a regular
expression. Every character becomes a symbol for its class and what follows it, and
each symbol is a function from the state before it to the state after it. Composing
functions is associative, so the states at all characters come from a parallel scan
of table look-ups. The slices between boundaries then go through a cache of merged
byte pairs.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, product

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: Texts are scanned in groups of about so many characters; longer ones are cut where a token starts.
GROUP = 1 << 20
#: The cache of merged slices holds so many, none longer than so many characters.
CACHED, CACHED_LENGTH = 500_000, 64

LETTER, NUMBER, OTHER, WHITE, SPACE_BEFORE, WHITE_BEFORE, SHORT_SUFFIX, LONG_SUFFIX = range(8)
FREE, LETTERS, NUMBERS, OTHERS, JOINED, WHITES, ONE_LEFT, TWO_LEFT = range(8)


def _after(state: int, symbol: int) -> int:
    """The state after a symbol. FREE: the next character starts a token whatever it is."""
    if symbol == LETTER:
        return {TWO_LEFT: ONE_LEFT, ONE_LEFT: FREE}.get(state, LETTERS)
    if symbol in (SHORT_SUFFIX, LONG_SUFFIX):  # an apostrophe inside other signs does not start 's or 're
        return OTHERS if state in (OTHERS, JOINED) else ONE_LEFT if symbol == SHORT_SUFFIX else TWO_LEFT
    return {NUMBER: NUMBERS, OTHER: OTHERS, WHITE: WHITES, SPACE_BEFORE: JOINED, WHITE_BEFORE: FREE}[symbol]


def _continues(state: int, symbol: int) -> bool:
    """Whether a symbol belongs to the token before it."""
    run = {LETTER: (LETTERS, JOINED, ONE_LEFT, TWO_LEFT), NUMBER: (NUMBERS, JOINED), WHITE: (WHITES,)}
    signs = (OTHERS, JOINED) if symbol in (OTHER, SHORT_SUFFIX, LONG_SUFFIX) else ()
    return state in run.get(symbol, signs)


def _closure() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that symbols compose to: each symbol's, the same at a text's start, compositions, results from FREE."""
    states = range(8)
    symbols = [tuple(_after(s, x) for s in states) for x in range(8)]
    first = [(f[FREE],) * 8 for f in symbols]
    known = dict.fromkeys([tuple(states), *symbols, *first])
    while True:
        found = {tuple(g[f[s]] for s in states) for f, g in product(known, known)} - known.keys()
        if not found:
            break
        known |= dict.fromkeys(sorted(found))
    number = {f: i for i, f in enumerate(known)}
    then = np.array([[number[tuple(g[f[s]] for s in states)] for g in known] for f in known], np.uint8)
    return (np.array([number[f] for f in symbols], np.uint8), np.array([number[f] for f in first], np.uint8), then,
            np.array([f[FREE] for f in known], np.uint8))


_SYMBOL, _FIRST, _THEN, _FROM_FREE = _closure()
_CONTINUES = np.array([[_continues(s, x) for x in range(8)] for s in range(8)])
_IDENTITY = 0


def _compose(f: np.ndarray, g: np.ndarray) -> np.ndarray:
    return _THEN.ravel().take(f.astype(np.intp) * len(_THEN) + g)


def scan(functions: np.ndarray) -> np.ndarray:
    """At each place the composition of all functions up to it, in order."""
    width = int(len(functions) ** 0.5 / 2) + 2
    rows = -(-len(functions) // width)
    if rows < 4:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = _THEN[out[i - 1], out[i]]
        return out
    padded = np.full(rows * width, _IDENTITY, np.uint8)
    padded[: len(functions)] = functions
    steps = np.ascontiguousarray(padded.reshape(rows, width).T)
    for i in range(1, width):  # all rows advance together
        steps[i] = _compose(steps[i - 1], steps[i])
    before = np.concatenate([[np.uint8(_IDENTITY)], scan(steps[-1])[:-1]])
    return _compose(np.broadcast_to(before, steps.shape), steps).T.ravel()[: len(functions)]


@cache
def classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER of every code point, by the Unicode version of the tokenizer library."""
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
        only = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        members = bytes(only.encode_ordinary(everything)).decode()
        table[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return table


def token_starts(text: str, offsets: np.ndarray) -> np.ndarray:
    """Where tokens start in texts that follow each other in ``text``; each begins at one of ``offsets``."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64)
    begins = np.unique(offsets[offsets < len(points)])
    last = np.append(begins[1:], len(points)) - 1
    following = np.append(points[1:], np.uint32(0))
    following[last] = 0
    second = np.append(following[1:], np.uint32(0))
    second[last] = 0
    symbols = classes()[points]
    next_white = symbols[1:] == WHITE
    before_word = (symbols == WHITE) & ~np.append(next_white, True)
    before_word[last] = False
    symbols[before_word] = np.where(points[before_word] == ord(" "), SPACE_BEFORE, WHITE_BEFORE)
    quotes = np.flatnonzero(points == ord("'"))
    one, two = following[quotes], second[quotes]
    symbols[quotes[np.isin(one, [*map(ord, "stmd")])]] = SHORT_SUFFIX
    pairs = np.array([ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")], np.uint64)
    symbols[quotes[np.isin(one.astype(np.uint64) << np.uint64(32) | two, pairs)]] = LONG_SUFFIX
    functions = _SYMBOL[symbols]
    functions[begins] = _FIRST[symbols[begins]]
    states = np.append(np.uint8(FREE), _FROM_FREE[scan(functions)[:-1]])
    states[begins] = FREE
    return np.flatnonzero(~_CONTINUES[states, symbols])


def parts(text: str) -> Iterator[str]:
    """A text in parts of about ``GROUP`` characters, cut where a token starts."""
    at, size = 0, GROUP
    while len(text) - at > size:
        starts = token_starts(text[at : at + size], np.zeros(1, np.int64))
        cut = int(starts[starts < size - 3][-1])  # what follows decides about the last characters
        if cut:
            yield text[at : at + cut]
            at, size = at + cut, GROUP
        else:
            size *= 2
    yield text[at:]


class Vocabulary(dict):
    """Token ids of slices, merged when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = sorted(self.ranks, key=self.ranks.get)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.lengths[[self.ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.decimals = [str(i) for i in range(len(self.lengths))]

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.merged(piece.encode())
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED:
                self.clear()
            self[piece] = ids
        return ids

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Joins neighbours whose union has the lowest rank, leftmost first, until no union is a token."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        size, rank = len(piece), self.ranks.get
        right, left = [*range(1, size + 1), size], [*range(-1, size)]
        waiting = [(r, i, i + 2) for i in range(size - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, start, end = heapq.heappop(waiting)
            middle = right[start]
            if middle is None or middle == size or right[middle] != end:
                continue  # one of the two has been joined since
            right[start], right[middle], left[end] = end, None, start
            around = [(left[start], end)] if start else []
            around += [(start, right[end])] if end < size else []
            for a, b in around:
                if (r := rank(piece[a:b])) is not None:
                    heapq.heappush(waiting, (r, a, b))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[piece[at : right[at]]])
            at = right[at]
        return tuple(ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids begin and end in them."""
        offsets = np.cumsum([0, *map(len, texts)])
        text = "".join(texts)
        starts = token_starts(text, offsets)
        cuts = [*starts.tolist(), len(text)]
        ids = [self[text[a:b]] for a, b in zip(cuts, cuts[1:])]
        counts = np.cumsum([0, *map(len, ids)])
        return np.fromiter(chain.from_iterable(ids), np.int32, counts[-1]), counts[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of ids, each laid at its offset."""
        out = []
        for at in range(0, len(ids), GROUP):
            some, places = ids[at : at + GROUP], offsets[at : at + GROUP].astype(np.int64)
            lengths = self.lengths[some]
            total = np.arange(places[0], places[-1] + lengths[-1])
            out.append(self.bytes[np.repeat(self.begins[some] - places, lengths) + total].tobytes())
        return b"".join(out)


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _text_groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``GROUP`` characters; a longer text stands alone."""
    start = size = 0
    for row, text in enumerate(texts):
        if row > start and size + len(text) > GROUP:
            yield start, row
            start, size = row, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def encoded(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids, offsets``: each text's token ids, and the byte at which each token starts in the text.

    ``path`` is a rank file (one base64 token and its rank per line), by default the
    byte-level one in the folder that TOKENIZER_DIR names. Names of special tokens
    are ordinary text. Null and empty texts have no tokens; repeated rows are encoded
    as often as they occur; other columns are ignored.
    """
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for a, b in _text_groups(texts):
                if len(texts[a]) > GROUP:
                    ids = np.concatenate([words.encode([part])[0] for part in parts(texts[a])])
                    cuts = np.array([0, len(ids)])
                else:
                    ids, cuts = words.encode(texts[a:b])
                ends = np.concatenate([[0], np.cumsum(words.lengths[ids])])
                offsets = ends[:-1] - np.repeat(ends[cuts[:-1]], np.diff(cuts))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, pa.int32())) for x in (ids, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *lists], names=["doc_id", "ids", "offsets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, offsets array<int>")


def _decoded_rows(batch: pa.RecordBatch, words: Vocabulary) -> Iterator[tuple[np.ndarray, bytes]]:
    ids, offsets = batch.column("ids"), batch.column("offsets")
    for row in range(len(batch)):
        some = ids[row].values.to_numpy()
        yield some, words.decode(some, offsets[row].values.to_numpy())


def decoded(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, text`` from what ``encoded`` returns."""
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.decode() for _, text in _decoded_rows(batch, vocabulary(path))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return tokens.select("doc_id", "ids", "offsets").mapInArrow(run, "doc_id long, text string")


def digests(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` from what ``encoded`` returns.

    The digests are those of the decimal ids joined by spaces, and of the decoded bytes.
    """
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            rows = [
                (len(ids), hashlib.sha256(" ".join([words.decimals[i] for i in ids.tolist()]).encode()).hexdigest(), hashlib.sha256(data).hexdigest())
                for ids, data in _decoded_rows(batch, words)
            ]
            counts, encodings, decodings = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encodings, pa.string()), pa.array(decodings, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return tokens.select("doc_id", "ids", "offsets").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
