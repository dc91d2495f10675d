import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from carestat.llm.packing import OpenBins, best_fit, packed_sequences

from .rows import prose


def test_pieces_rebuild_every_document(spark):
    texts = [prose(i, n) for i, n in enumerate([3, 50, 400, 900, 64, 2500, 700] * 4)] + [None, "", "a <|endoftext|> b", "Ünï 12'll  \n x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packed_sequences(docs, capacity=256, group=20).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == 256 for r in pieces[1:])
        for r in pieces:
            assert zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256


def test_tightest_bin_equals_a_scan():
    pick, bins, held = random.Random(1), OpenBins(100), []
    for _ in range(2000):
        length = pick.randint(1, 100)
        assert bins.tightest(length) == min((r for r in held if r >= length), default=None)
        if held and pick.random() < 0.4:
            bins.add(held.pop(pick.randrange(len(held))), -1)
        else:
            held.append(pick.randint(1, 100))
            bins.add(held[-1], 1)


def test_few_bins():
    lengths = np.random.default_rng(0).integers(1, 2049, 5000)
    bins, _ = best_fit(lengths, 2048)
    assert bins.max() + 1 <= 1.02 * lengths.sum() / 2048
