import random

import numpy as np

from carestat.llm.repeated_text import without_repeats


def test_kept_bytes_equal_a_scan_of_all_stretches(spark):
    pick = random.Random(5)
    some = lambda n: "".join(pick.choice("abcd efgh ") for _ in range(n))
    base = some(900)
    texts = [base, "x" * 250, base[100:420] + "Q" + base[421:700], None, "", base[300:399], base[300:400],
             "é" * 120 + base[:150] + base[50:260], "x" * 99 + "y" * 130 + base[850:] + base[:90]]
    texts += [some(60) + base[200 + i * 7 : 330 + i * 9] + some(60) for i in range(12)] + [base] * 3
    got = {r["doc_id"]: r for r in without_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        assert bytes(got[i]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes(), i
        assert got[i]["n_bytes"] == len(data)
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == gone.sum()
