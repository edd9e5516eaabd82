"""Backoff scores against sums worked out in plain Python."""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from pitchlake.llm.backoff import score_documents
from pitchlake.llm.counts import added_up


def test_totals_beyond_32_bits_are_exact():
    # Two parts of a made-up corpus ask for the keys 0 and 5; key 0 occurs six billion times.
    keys = np.array([0, 5], "<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
    counts = [np.array(c, "<u4").tobytes() for c in ([3_000_000_000, 1], [3_000_000_000, 2])]
    got = added_up(pa.table({"part": [0, 1], "block": [0, 0], "keys": [keys, keys], "counts": counts}))
    for wide, totals in zip(got["wide"].to_pylist(), got["totals"].to_pylist(), strict=True):
        assert np.frombuffer(totals, "<u8" if wide else "<u4").tolist() == [6_000_000_000, 3]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_of_any_order(spark, order):
    texts = ["a b c d", "a b c e", "x a b c d", "b c", "d", "", None, "A b\nq a b"]
    words = [(t or "").lower().split() for t in texts]
    count = Counter(tuple(w[i:i + n]) for w in words for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, words))

    def score(gram):
        if len(gram) == 1:
            return log(count[gram] / total)
        return log(count[gram] / count[gram[:-1]]) if count[gram] >= 2 else log(0.4) + score(gram[1:])

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(rows, order=order).collect()}
    for i, w in enumerate(words):
        expected = sum(score(tuple(w[max(0, k - order + 1):k + 1])) for k in range(len(w)))
        assert got[i].n_words == len(w) and got[i].log_score == pytest.approx(expected)
