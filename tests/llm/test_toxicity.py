"""The recurrent network's gradients, and held-out accuracy of toxicity scores on made-up texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pitchlake.llm.recurrent import gradients, logits, new_network
from pitchlake.llm.toxicity import fit, fit_on, scores, with_toxicity


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in new_network(2, 3).items()}
    x, label = rng.normal(size=(4, 5, 2)), np.array([0, 1, 1, 0])

    def loss(n):
        p = 1 / (1 + np.exp(-logits(n, x)))
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    for name, grad in gradients(net, x, label).items():
        for at in np.ndindex(net[name].shape):
            up, down = ({k: v.copy() for k, v in net.items()} for _ in range(2))
            up[name][at] += 1e-2
            down[name][at] -= 1e-2
            assert abs((loss(up) - loss(down)) / 2e-2 - grad[at]) < 1e-3


def made_up(rng, toxic):
    """A text of invented words; ``toxic`` ones get two to four words with an invented offensive stem."""
    words = ["".join(rng.choice(list("aeioustrnl"), 5)) for _ in range(rng.integers(20, 150))]
    for _ in range(rng.integers(2, 5) if toxic else 0):
        words[rng.integers(len(words))] = "grumfx" + "".join(rng.choice(list("aeiou"), 2))
    return " ".join(words)


def test_new_texts_are_told_apart(spark):
    rng = np.random.default_rng(1)
    label = np.arange(600) % 5 == 0
    texts = [made_up(rng, t) for t in label]
    model = fit(pa.array(texts[:400]), label[:400])
    assert np.mean((scores(model, pa.array(texts[400:])) >= 0.7) == label[400:]) > 0.97

    odd = [(1, None), (2, ""), (3, " \n"), (4, texts[400]), (4, texts[400]), (5, "x" * 5000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string").withColumn("score", F.lit("other"))
    got = with_toxicity(docs, model).orderBy("doc_id").collect()
    assert [r.score for r in got[:3]] == [0, 0, 0] and got[3] == got[4] and len(got) == 6
    assert with_toxicity(docs.limit(0), model).collect() == []


def test_few_labels_and_none_give_defined_scores(spark):
    docs = spark.createDataFrame([(1, "made up words"), (2, "other made up words"), (3, None)], "doc_id long, text string")
    for given in ([], [(1, 1)], [(1, 1), (2, 0)]):
        labels = spark.createDataFrame(given, "doc_id long, toxic int")
        got = [r.score for r in with_toxicity(docs, fit_on(docs, labels)).collect()]
        assert len(got) == 3 and all(0 <= s <= 1 for s in got)
        assert len(given) == 2 or got == [0, 0, 0]
