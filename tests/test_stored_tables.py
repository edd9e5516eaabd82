"""Replaced tables keep earlier readers working, and VARIANT payloads read like text ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import normalised, spark_rows
from pitchlake import jobs
from pitchlake.plans import staging
from pitchlake.sources import current_table, materialize_table, payload_scan
from season_tables import data_dir


def test_replacing_a_table_keeps_earlier_results(spark, scratch_dir):
    location = f"{scratch_dir}/table"
    first = materialize_table(spark.range(3), location)
    second = materialize_table(spark.range(5), location)
    assert (first.count(), second.count(), current_table(spark, location).count()) == (3, 5, 5)


def test_a_stopped_replacement_leaves_the_table_as_it_was(spark, scratch_dir):
    location = f"{scratch_dir}/table"
    materialize_table(spark.range(3), location)
    with pytest.raises(Exception):
        materialize_table(spark.range(5).select(F.raise_error(F.lit("stopped for the test")).alias("id")), location)
    assert current_table(spark, location).count() == 3
    with pytest.raises(FileNotFoundError):
        current_table(spark, f"{scratch_dir}/nothing")


def test_each_source_folder_has_its_own_tables(spark):
    small, odd = (jobs.fct_ml_player_features(spark, data_dir(f)) for f in ("sf0.001", "odd"))
    before = small.count()
    jobs.fct_ml_player_features(spark, data_dir("sf0.001"))
    assert small.count() == before
    assert jobs.output_root(spark, data_dir("sf0.001")) != jobs.output_root(spark, data_dir("odd"))
    assert odd.count() > 0


def test_variant_payloads_give_the_same_history(spark, scratch_dir):
    text = payload_scan(spark, f"{data_dir('odd')}/raw_element_summary.parquet")
    readable = text.where(F.try_parse_json("data").isNotNull() | F.col("data").isNull())
    readable.withColumn("data", F.parse_json("data")).write.parquet(f"{scratch_dir}/variant")
    variant = payload_scan(spark, f"{scratch_dir}/variant")
    assert variant.schema == text.schema
    expected, got = (normalised(spark_rows(staging.stg_player_history(raw))[1]) for raw in (readable, variant))
    assert got == expected
