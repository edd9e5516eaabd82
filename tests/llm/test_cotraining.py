"""Co-training on made-up documents whose source says as much as their text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitchlake.llm.cotraining import fit_on, with_quality


def test_held_out_accuracy_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(900):
        good = i % 3 > 0
        words = ["".join(rng.choice(list("aeiourstn"), 6)) for _ in range(40)]
        text = " ".join(words) + "." if good or i % 7 == 0 else " ".join(w.upper() + "$$" for w in words[:8] * 5)
        rows.append((i, text, f"site{i % 3}", "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.where("doc_id % 4 = 0").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = fit_on(docs, labels)
    odd = spark.createDataFrame([(1000, None, None, None), (1001, "", "site1", None), (1001, "", "site1", None)], docs.schema)
    got = {r.doc_id: r.score for r in with_quality(docs.unionByName(odd).withColumn("score", F.lit("x")), model).collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 3 > 0) for i in range(900) if i % 4]) > 0.95
    assert with_quality(docs.limit(0), model).collect() == []


def test_few_labels_and_none_give_defined_scores(spark):
    docs = spark.createDataFrame([(i, f"made up text {i} " * (i + 1), f"site{i % 2}", "en") for i in range(12)],
                                 "doc_id long, text string, source string, lang string")
    for given in ([], [(0, 1)], [(0, 1), (1, 0)]):
        labels = spark.createDataFrame(given, "doc_id long, quality int")
        got = {r.doc_id: r.score for r in with_quality(docs, fit_on(docs, labels)).collect()}
        assert len(got) == 12 and all(0 <= s <= 1 for s in got.values())
        if not given:
            assert set(got.values()) == {0.5}
        if len(given) == 2:
            assert got[0] > got[1]
    assert not fit_on(docs.limit(0), labels.limit(0)).text.weight.any()
