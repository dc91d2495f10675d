import re
from itertools import combinations

from carestat.llm.near_duplicates import NearDuplicates, near_duplicate_groups

from .rows import prose


def shingles(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def edited(text, every, seed):
    words = text.split()
    for i in range(seed, len(words), every):
        words[i] = f"w{seed}x{i}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    base = prose(3, 400)
    texts = [base, base.upper(), None, "", "one", "ONE", "one two", base + " end"]
    texts += [edited(base, every, seed) for seed in range(12) for every in (19, 37, 45, 61, 90, 150)]
    texts += [prose(seed, 60) for seed in range(10, 20)]
    texts += [edited(edited(base, 90, 5), 90, s) for s in range(20, 40)]
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(sets, 2):
        both = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicate_groups(docs).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in sets
    }


def test_pruning_bound_keeps_pairs_at_the_threshold():
    steps = NearDuplicates().least_matches()
    assert steps[-1][0] == NearDuplicates().size
    assert all(least < 0.85 * n for n, least in steps) and steps[-1][1] > 0.65 * steps[-1][0]
