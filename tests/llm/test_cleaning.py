"""Document counts against plain Python, and line rules on typical lines."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchlake.llm.cleaning import judge_documents, line_passes

PROSE = " ".join(f"Word{i} meets other{i} here." for i in range(20))
TEXTS = [(1, PROSE), (2, None), (3, ""), (4, " \n\t "), (5, "a b c a b c a b"), (6, f"{PROSE}\n{PROSE}"), (7, "x " * 60),
         (8, "Home | News | About\n" + PROSE), (9, "HELLO WORLD, BUY NOW!! " * 40 + "\n" + PROSE), (10, "é è ñ"), (10, "é è ñ")]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("kept", F.lit("other"))
    rows = judge_documents(docs).select("document.*", *[F.col(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], F.expr("clean_text")).collect()
    assert sorted((r.doc_id, *r[3:8]) for r in rows) == sorted((i, *counts(t)) for i, t in TEXTS)
    kept = {r[0] for r in judge_documents(docs.drop("kept")).where("kept").select("document.doc_id").collect()}
    assert kept == {1, 8}
    assert next(r.clean_text for r in rows if r.doc_id == 8) == PROSE


@pytest.mark.parametrize("line,passes", [
    ("This is an ordinary sentence.", True), ("", True), ("Contact", False), ("Wait!", True),
    ("Home | News | About | Contact", False), ("BUY NOW WHILE STOCKS LAST!!", False), ("All rights reserved.", False),
    ("a heading of several words", True), ("cash$$$ now### free&&&", False)])
def test_line_rules(spark, line, passes):
    assert spark.createDataFrame([(line,)], "x string").select(line_passes(F.col("x"))).first()[0] == passes
