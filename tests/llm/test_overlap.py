"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from pitchlake.llm.overlap import linked_documents
from season_tables import data_dir

DOCS = "doc_id long, text string, component_id string"


def shingle_sets(docs) -> dict[int, set]:
    out = {}
    for doc_id, text, *_ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        out[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    return out


def plain_components(docs) -> list[tuple]:
    """Every pair is compared, and links are followed to the smallest doc_id."""
    sets = shingle_sets(docs)
    least = {d: d for d in sets}

    def root(d):
        while least[d] != d:
            d = least[d]
        return d

    ids = sorted(d for d in sets if sets[d])
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((root(a), root(b)))
                    least[high] = low
    return sorted((d, len(sets[d]), root(d)) for d in sets)


def changed_copies(seed: int):
    """Made-up texts: chains of copies with a few words changed, short texts, odd rows."""
    rng = random.Random(seed)
    number = 0
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 6, 40, 120]))]
        for _ in range(rng.randrange(1, 9)):
            number += 1
            yield number, " ".join(words), "x"
            words = list(words)
            words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
    yield from [(901, None, "x"), (902, "", "x"), (903, " \n", None), (904, "One two", "x"), (905, "one\ttwo ", "x"), (906, "long " * 30_000, "x")]


@pytest.mark.parametrize("seed, group_sets", [(1, 1000), (2, 3)])
def test_components_of_changed_copies(spark, seed, group_sets):
    docs = list(changed_copies(seed))
    got = linked_documents(spark.createDataFrame(docs, DOCS), group_sets=group_sets).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect())) == plain_components(docs)


def test_components_of_a_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    assert sorted(map(tuple, linked_documents(docs).collect())) == plain_components(docs.select("doc_id", "text").collect())


def test_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], DOCS)).select(F.count("*")).first()[0] == 0
