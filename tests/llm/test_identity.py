"""Exact deduplication against a plain grouping of the same texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitchlake.llm.identity import equal_documents

TEXTS = [(1, "one two"), (2, "one  two "), (3, "onetwo"), (4, None), (5, ""), (6, " \n\t"), (7, "x" * 50),
         (8, "x" * 49 + " x"), (9, "x" * 49), (10, "abcabcabd"), (11, "abcabcabc"), (12, "é é"), (13, "éé"),
         (14, "x" * 49), (14, "x" * 49)]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted((doc_id, min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
                  for k, g in groups.items() for _, doc_id in g)


@pytest.mark.parametrize("short_key", [None, "cast(length(block) as long)"])
@pytest.mark.parametrize("block_chars", [3, 4096])
def test_groups_equal_texts(spark, block_chars, short_key):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("name", F.lit("other"))
    got = equal_documents(docs, block_chars, F.expr(short_key) if short_key else None)
    assert sorted(map(tuple, got.collect())) == expected(TEXTS)


def test_empty_table(spark):
    assert equal_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
