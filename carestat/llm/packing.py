"""Packing tokenized documents into fixed-length training sequences, best fit first."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.storage import stored

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
SEPARATOR_ID = 0
#: Longer texts are encoded in parts, cut where the split pattern always ends a token.
PART = 1 << 20
_CUT = re.compile(r"(?<=[a-z])(?= [a-z])")


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    parts, at = [], 0
    while len(text) - at > PART and (cut := _CUT.search(text, at + PART)):
        parts.append(text[at : cut.start()])
        at = cut.start()
    parts.append(text[at:])
    return np.concatenate([encoding.encode_to_numpy(p, allowed_special="all") for p in parts]).astype("<u4")


def pieces(docs: DataFrame, capacity: int, vocabulary: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and separator, cut only if too long.

    A document beyond ``capacity`` ids is cut from its end, so only its first piece can be shorter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(vocabulary)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(encoding, text.as_py() or ""), np.uint32(SEPARATOR_ID)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(row, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            table = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                 *(pa.array(table[:, i]) for i in (2, 3, 4))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class OpenBins:
    """Counts of open bins by remaining room, in a segment tree: the tightest fit takes O(log capacity)."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)

    def add(self, room: int, bins: int) -> None:
        at = room + self.size
        while at:
            self.tree[at] += bins
            at >>= 1

    def tightest(self, length: int) -> int | None:
        """The smallest room of ``length`` or more that an open bin has."""
        at, tree = length + self.size, self.tree
        while not tree[at]:
            while at & 1:  # a right child: nothing larger below its parent
                at >>= 1
            if not at:
                return None
            at += 1
            if at & (at - 1) == 0:  # past the last leaf of this level
                return None
        while at < self.size:
            at = 2 * at if tree[2 * at] else 2 * at + 1
        return at - self.size


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, packed in order of decreasing length."""
    open_bins, with_room = OpenBins(capacity), [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        room = open_bins.tightest(length)
        if room is None:
            room, to = capacity, made
            made += 1
        else:
            to = with_room[room].pop()
            open_bins.add(room, -1)
        bins[i], offsets[i] = to, capacity - room
        if room > length:
            with_room[room - length].append(to)
            open_bins.add(room - length, 1)
    return bins, offsets


def packed_sequences(
    docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, group: int = 100_000
) -> DataFrame:
    """Per piece of a document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``vocabulary`` is a rank file; by default the byte-level one in the folder that
    TOKENIZER_DIR names. Pieces are dealt by hash into groups of about ``group``
    pieces, each packed by itself: a group wastes at most a few sequences' room, so
    the loss against packing everything at once stays near one in ten thousand.
    A null text counts as empty and takes one id, the separator. Repeated rows are
    packed as often as they occur; other columns are ignored.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut = stored(pieces(docs, capacity, vocabulary))
    groups = -(-cut.count() // group) or 1

    def pack(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column("length").to_numpy(), capacity)
        first = table.column("part")[0].as_py() << 32
        return table.drop_columns(["part"]).append_column("sequence_id", pa.array(bins + first)).append_column(
            "offset", pa.array(offsets)
        )

    return cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("part").applyInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
