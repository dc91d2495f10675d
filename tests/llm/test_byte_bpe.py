import os
import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carestat.llm import byte_bpe
from carestat.llm.packing import SPLIT

from .rows import odd_documents, prose


def _peer() -> tiktoken.Encoding:
    """The same vocabulary in a library that splits by a regular expression."""
    return tiktoken.Encoding("peer", pat_str=SPLIT, mergeable_ranks=byte_bpe.vocabulary(byte_bpe.default_vocabulary()).ranks, special_tokens={})


def _same(texts: list[str]) -> None:
    ids, cuts = byte_bpe.vocabulary(byte_bpe.default_vocabulary()).encode(texts)
    peer = _peer()
    for text, a, b in zip(texts, cuts, cuts[1:]):
        assert ids[a:b].tolist() == peer.encode_ordinary(text), repr(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("'strevmdlaLé漢5²   \n\t 　.!😀\x1c\x85"), max_size=12), min_size=1, max_size=6))
def test_boundaries_of_awkward_texts(texts):
    _same(texts)


def test_every_character(spark):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    random.Random(1).shuffle(points)
    _same(["".join(points[i : i + 50_000]) for i in range(0, len(points), 50_000)])


def test_long_texts_are_cut_where_tokens_start(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "GROUP", 50)
    text = prose(3, 300) + "  \n\n  it's" + "x" * 400 + "'ll we''re 12345 " + " " * 120 + "end" + " " * 60
    parts = list(byte_bpe.parts(text))
    assert "".join(parts) == text and len(parts) > 10
    docs = spark.createDataFrame([(1, text), (2, "a b"), (3, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in byte_bpe.encoded(docs).collect()}
    assert rows[1]["ids"] == _peer().encode_ordinary(text)
    assert [r["text"] for r in byte_bpe.decoded(byte_bpe.encoded(docs)).orderBy("doc_id").collect()] == [text, "a b", ""]


def test_joins_of_random_bytes():
    words = byte_bpe.vocabulary(byte_bpe.default_vocabulary())
    pick, peer = random.Random(2), _peer()
    for _ in range(300):
        text = "".join(pick.choice("abinertho") for _ in range(pick.randint(1, 200)))
        assert list(words.merged(text.encode())) == peer.encode_ordinary(text)


def test_offsets_point_into_the_text(spark):
    text = "Ünï 12'll  \n x <|endoftext|> 漢字"
    docs = spark.createDataFrame([(0, "before"), (1, text)], "doc_id long, text string").coalesce(1)
    row = byte_bpe.encoded(docs).where("doc_id = 1").first()
    tokens = [_peer().decode_single_token_bytes(i) for i in row["ids"]]
    assert row["offsets"] == np.cumsum([0, *map(len, tokens)])[:-1].tolist()
    assert b"".join(tokens).decode() == text


def test_odd_rows_come_back(spark):
    docs = odd_documents(spark)
    back = byte_bpe.decoded(byte_bpe.encoded(docs)).collect()
    assert sorted(map(tuple, back)) == sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    assert byte_bpe.digests(byte_bpe.encoded(docs.where("false"))).count() == 0
    assert os.path.basename(byte_bpe.default_vocabulary()).startswith("byte_bpe")
