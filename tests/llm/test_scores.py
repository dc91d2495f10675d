import datetime as dt
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carestat.llm import co_training, jobs, near_duplicates, packing, perplexity, repeated_text, secret_scan, toxicity, url_lists
from carestat.llm import decontamination, license_scan

from .rows import odd_documents, prose

LARGER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def area_under_curve(scores, labels, label):
    rows = scores.join(labels, "doc_id").where(jobs.held_out()).select("score", F.col(label).cast("double").alias("y"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(rows)


def test_toxicity_on_held_out_labels(spark):
    scores, labels = jobs.toxic_documents(spark, LARGER), jobs.table(spark, LARGER, "labels")
    assert area_under_curve(scores, labels, "toxic") > 0.95


def test_quality_on_held_out_labels(spark):
    scores, labels = jobs.document_quality(spark, LARGER), jobs.table(spark, LARGER, "labels")
    assert area_under_curve(scores, labels, "quality") > 0.97


def test_automaton_finds_terms_one_edit_away():
    import numpy as np

    words = ["idiot", "idiots", "idi0t", "idot", "idiiot", "xidiot", "idxxt", "scum", "scam", "clown", "cown", "ido"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    cuts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    found = toxicity.Automaton(["idiot", "scum", "clown"], 1).find(data, cuts[:-1], cuts[1:])
    assert found.tolist() == [1, 1, 4, 4, 4, 4, 0, 2, 0, 3, 6, 0]


def test_quality_counts(spark):
    texts = ["a b c a b c\nx\nx\n\n \n#1 $é", prose(1, 120), "go " * 100, None, "", "x\ny\nx\n x"]
    got = {r["doc_id"]: r for r in perplexity.quality_verdicts(spark.createDataFrame(
        [(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][1:6]) == expected
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_pair_model_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "RARE_PAIR", 60)  # so that most pairs are looked up in the parts of the model
    texts = [(i, "en" if i % 3 else None, prose(i, 30 + i) + ", and so on... Ünder 42") for i in range(80)] + [(90, "en", None), (91, "xx", "one")]
    pairs, by_text = Counter(), {}
    for i, lang, text in texts:
        tokens = [(lang, t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[!-/:-@\[-`{-~]+", text or "")]
        by_text[i] = list(zip(tokens, tokens[1:]))
        pairs.update(by_text[i])
    n1, n2, n3, n4 = (sum(n == k for n in pairs.values()) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    discount = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    follows, taken, before, kinds = Counter(), Counter(), Counter(), Counter()
    for (a, b), n in pairs.items():
        follows[a] += n
        taken[a] += discount[min(n, 3)]
        before[b] += 1
        kinds[a[0]] += 1
    share = lambda a, b: (max(0, pairs[a, b] - discount[min(pairs[a, b], 3)]) + taken[a] * before[b] / kinds[a[0]]) / follows[a]
    first = next(iter(pairs))[0]
    assert sum(share(first, b) for b in before if b[0] == first[0]) == pytest.approx(1)
    found = {r["doc_id"]: r["bits"] for r in perplexity.text_perplexity(
        spark.createDataFrame(texts, "doc_id long, lang string, text string").repartition(3)).collect()}
    assert found == pytest.approx({i: -sum(math.log2(share(a, b)) for a, b in p) for i, p in by_text.items()}, rel=1e-5)


def test_shuffled_words_are_rejected_and_good_texts_kept(spark):
    def shuffled(frames):
        for rows in frames:
            mixed = rows["doc_id"] % 20 == 3
            rows.loc[mixed, "text"] = [" ".join(random.Random(i).sample(t.split(), len(t.split()))) for i, t in enumerate(rows.loc[mixed, "text"])]
            yield rows

    docs = jobs.table(spark, LARGER, "documents").select("doc_id", "lang", "text").mapInPandas(shuffled, "doc_id long, lang string, text string")
    found = perplexity.quality_verdicts(docs).where("not base_failed").join(jobs.table(spark, LARGER, "labels"), "doc_id", "left")
    share = lambda rows: found.where(rows).agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert share("doc_id % 20 = 3") < 0.1
    assert share("doc_id % 20 != 3 and quality = 1") > 0.95
    assert share("doc_id % 20 != 3 and quality = 0") < 0.4


def test_captures_follow_the_lists_of_their_time(spark):
    day = lambda n: dt.datetime(2021, 1, 1) + dt.timedelta(days=n)
    entries = spark.createDataFrame([
        ("Bad.example", "spam", day(10), True), ("bad.example", "spam", day(40), False), ("bad.example", "spam", day(20), True),
        ("bad.example", "spam", day(90), True), ("ok.example/ads/", "ads", day(0), True), (None, "x", day(0), True), ("late.example", "x", None, True),
    ], "pattern string, category string, changed_at timestamp, listed boolean")
    cases = [("http://www.bad.example/a?b", 9, False), ("https://x.bad.example:8080", 10, True), ("http://bad.example", 39, True),
             ("http://bad.example/", 40, False), ("http://bad.example", 400, True), ("http://notbad.example", 20, False),
             ("http://ok.example/ads/x", 5, True), ("http://ok.example/adsx", 5, False), (None, 5, False), ("http://late.example", 5, False)]
    captures = spark.createDataFrame([(i, u, day(n)) for i, (u, n, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp")
    got = {r["page_id"]: r["blocked"] for r in url_lists.judged_captures(captures, entries).collect()}
    assert got == {i: blocked for i, (_, _, blocked) in enumerate(cases)}


@pytest.mark.parametrize("operator", [
    lambda d, labels, items: near_duplicates.near_duplicate_groups(d), lambda d, labels, items: decontamination.contaminated_documents(d, items),
    lambda d, labels, items: secret_scan.secret_spans(d), lambda d, labels, items: secret_scan.redacted(d),
    lambda d, labels, items: license_scan.license_labels(d), lambda d, labels, items: perplexity.quality_verdicts(d),
    lambda d, labels, items: repeated_text.without_repeats(d), lambda d, labels, items: toxicity.toxicity_scores(d, labels),
    lambda d, labels, items: co_training.quality_scores(d, labels), lambda d, labels, items: packing.packed_sequences(d),
], ids=["near", "benchmark", "secrets", "redacted", "license", "quality", "repeats", "toxicity", "co-training", "packing"])
def test_odd_and_empty_tables(spark, operator):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(4, 1, 0), (5, 0, 1), (7, None, None), (99, 1, 1)], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([(1, prose(2, 40)), (2, None), (2, ""), (3, "x")], "item_id long, text string")
    assert {r["doc_id"] for r in operator(docs, labels, items).select("doc_id").collect()} == set(range(1, 10))
    assert operator(docs.limit(0), labels.limit(0), items.limit(0)).count() == 0


def _edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def test_automaton_equals_plain_edit_distance():
    import numpy as np

    pick = random.Random(3)
    draw = lambda low, high: "".join(pick.choice("abc") for _ in range(pick.randint(low, high)))
    terms = ["abcab", "ccbaab", "bbbb", "cacacac"]
    words = [draw(1, 9) for _ in range(4000)]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    cuts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    automaton = toxicity.Automaton(terms, 1, most=5)
    for _ in range(2):  # the second time the table starts anew
        for word, found in zip(words, automaton.find(data, cuts[:-1], cuts[1:]).tolist()):
            begun = [k for k, t in enumerate(terms, 1) if word.startswith(t)]
            near = [k + len(terms) for k, t in enumerate(terms, 1) if len(t) >= 5 and _edits(word, t) <= 1]
            assert found in (begun or near or [0])


def test_rare_terms_of_a_large_lexicon_are_found(spark):
    # Made-up insults: a thousand words, each in six toxic documents, one script among them beyond ASCII.
    pick = random.Random(8)
    terms = list({"".join(pick.choice("bdfgklmnprstv") + pick.choice("aeiou") for _ in range(4)) for _ in range(1010)})[:999] + ["дурачина"]
    rows = [(k * 6 + i, f"{prose(k * 6 + i, 20)} {t} {prose(k, 5)}", 1) for k, t in enumerate(terms) for i in range(6)]
    rows += [(10_000 + i, prose(50_000 + i, 26), 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.learned_terms(docs, toxicity.ToxicityRules())
    assert sum(any(t.startswith(f) for f in found) for t in terms) >= 990
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(20_000, f"{prose(1, 20)} ДУРАЧИНА"), (20_001, f"{prose(1, 20)} {terms[5]}"), (20_002, prose(1, 21))], "doc_id long, text string"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(more, docs.select("doc_id", "toxic")).where("doc_id >= 20000").collect()}
    assert min(scores[20_000], scores[20_001]) > 0.5 > scores[20_002]
