"""The filter audit equals a plain count over all orders."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from pitchlake.llm.audit import audit_orders, failure_counts

DOCS = "doc_id long, text string, lang string, part string"


def plain_audit(docs, labels):
    """The same counts, document by document."""
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    late = float("inf")
    least = {}
    for doc_id, text, *_ in docs:
        key = late if doc_id is None else doc_id
        least[text or ""] = min(least.get(text or "", late), key)
    out = Counter()
    for doc_id, text, lang, *_ in docs:
        text, part = text or "", lang or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {name for name, holds in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
            "E": (late if doc_id is None else doc_id) > least[text]}.items() if holds}
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                key, hit = (part, order, step), name in fails
                out[*key, "kept"] += not gone and not hit
                out[*key, "removed"] += not gone and hit
                out[*key, "redundant"] += gone and hit
                out[*key, "unique_fails"] += fails == {name}
                out[*key, "good_lost"] += not gone and hit and doc_id in good
                out[*key, "toxic_lost"] += not gone and hit and doc_id in toxic
                out[part, name, "shapley"] += not gone and hit
                gone = gone or hit
    return out


def assert_equal_audit(spark, docs, labels):
    rows = audit_orders(failure_counts(spark.createDataFrame(docs, DOCS),
                                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    expected = plain_audit(docs, labels)
    assert len(rows) == 600 * len({d[2] or "" for d in docs})
    for r in rows:
        for count in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[count] == expected[r.part, r.filter_order, r.step, count], (r, count)
        assert r.shapley == expected[r.part, r.filter_order[r.step - 1], "shapley"]


def test_audit_of_odd_documents(spark):
    """Copies, repeated rows, nulls, an empty and a very long text, and a column named like a result."""
    prose = " ".join(f"word{i}" for i in range(120))
    docs = [
        (1, prose, "en", "x"), (2, prose, "en", "x"), (2, prose, "en", "x"), (3, prose, "de", None), (None, prose, "en", "x"),
        (4, prose + " #tag", "en", "x"), (5, "SHORT AND LOUD", "en", "x"), (6, None, None, "x"), (7, "", "", "x"),
        (8, "same words " * 200, "de", "x"), (9, "a b\x0bc\td\n\x1ce " * 50_000, "en", "x"), (10, " \n ", "en", "x")]
    assert_equal_audit(spark, docs, [(2, 1, 0), (2, 0, 1), (4, 1, 1), (5, 0, 1), (9, None, 1), (99, 1, 1)])


@pytest.mark.parametrize("docs", [[], [(1, None, None, None)]])
def test_audit_of_hardly_any_documents(spark, docs):
    assert_equal_audit(spark, docs, [])
