"""Stages of the corpus pipeline keep every text once, whatever the rows look like."""

from __future__ import annotations

import pytest

import corpus_pipeline
from pitchlake.llm.pseudonyms import KEY_CONF
from pitchlake.llm.storage import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = [" ".join(f"word{i}x{j}" for j in range(80)) + "." for i in range(8)]
# Made-up rows: a repeated row, one id with two texts, copies, a null id, nulls, an empty text.
ROWS = [(i, t, "en", "web", len(t)) for i, t in [
    (1, PROSE[0]), (1, PROSE[0]), (2, PROSE[1]), (2, PROSE[2]), (3, PROSE[1]), (4, PROSE[3]), (5, PROSE[3] + " "), (6, PROSE[4]),
    (7, PROSE[4][:-1] + " end."), (None, PROSE[5]), (None, PROSE[5]), (None, PROSE[6]), (9, ""), (10, PROSE[7])]] + [(8, None, None, None, None)]


def texts(df) -> list[str]:
    return sorted((r.text or "").strip() for r in df.collect())


@pytest.fixture()
def docs(spark):
    spark.conf.set(KEY_CONF, "made-up key of the test")
    return spark.createDataFrame(ROWS, DOCS)


def test_exact_dedup_keeps_every_text_once(spark, docs):
    kept = corpus_pipeline.exact_dedup(spark, docs, "")
    assert texts(kept) == sorted({(t or "").strip() for _, t, *_ in ROWS})
    assert kept.schema == docs.schema


def test_near_dedup_loses_no_other_text(spark, docs):
    kept = texts(corpus_pipeline.near_dedup(spark, docs, ""))
    assert set(kept) == {(t or "").strip() for i, t, *_ in ROWS if i != 7}


def test_rules_and_personal_data_keep_good_rows(spark, docs):
    good = corpus_pipeline.quality_rules(spark, docs, "")
    assert texts(good) == sorted(t.strip() for _, t, *_ in ROWS if t)
    assert texts(corpus_pipeline.personal_data(spark, docs, "")) == sorted((t or "").strip() for _, t, *_ in ROWS)


def test_empty_table_passes_every_stage(spark, docs):
    rows = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        rows = stored(stage(spark, rows, ""), "stage")
    assert rows.count() == 0
