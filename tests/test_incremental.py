"""Merging payload batches into stored history equals rebuilding it."""

from __future__ import annotations

from datetime import datetime

import pytest

from compare import normalised, spark_rows
from season_tables import data_dir
from pitchlake import jobs
from pitchlake.plans import features as _features
from pitchlake.plans import incremental
from pitchlake.sources import partitioned


def _same(a, b):
    cols = a.columns
    assert normalised(spark_rows(a)[1]) == normalised(spark_rows(b.select(*cols))[1])


@pytest.mark.parametrize("cutoff", [datetime(2024, 8, 1), datetime(2024, 11, 15, 12), datetime(2026, 1, 1)])
def test_merge_equals_full_history_for_any_cutoff(spark, scratch_dir, cutoff):
    source = data_dir("odd")
    raw = jobs.read_sources(spark, source).raw_element_summary
    merged = incremental.player_history_merge(spark, raw, cutoff, f"{scratch_dir}/history", buckets=8)
    _same(merged, jobs.stg_player_history(spark, source))


def test_re_merging_a_batch_changes_nothing(spark, scratch_dir):
    source = data_dir("sf0.01")
    raw = jobs.read_sources(spark, source).raw_element_summary
    location = f"{scratch_dir}/history"
    cutoff = datetime(2024, 12, 1)
    first = incremental.player_history_merge(spark, raw, cutoff, location, buckets=8)
    before = {tuple(r) for r in first.collect()}
    _, after = incremental.split_at(raw, cutoff)
    incremental.merge_history(spark, location, incremental.payload_candidates(after), buckets=8)
    again = partitioned.without_bucket(partitioned.read_table(spark, location)).select(*first.columns)
    assert {tuple(r) for r in again.collect()} == before
    assert again.count() == len(before)


def test_old_fetch_arriving_late_never_wins(spark, scratch_dir):
    source = data_dir("sf0.01")
    raw = jobs.read_sources(spark, source).raw_element_summary
    location = f"{scratch_dir}/history"
    # Newest rows first, then the oldest half arrives as a late batch.
    cutoff = datetime(2024, 12, 1)
    old, new = incremental.split_at(raw, cutoff)
    partitioned.write_table(partitioned.with_bucket(jobs.staging.stg_player_history(new), "player_id", 8), location, 8)
    incremental.merge_history(spark, location, incremental.payload_candidates(old), buckets=8)
    merged = partitioned.without_bucket(partitioned.read_table(spark, location))
    _same(merged, jobs.stg_player_history(spark, source))


FEATURES_WITHOUT_CLOCK = [c for c in _features.FEATURE_COLUMNS if c != "updated_at"]


@pytest.mark.parametrize("folder,cutoff", [("sf0.01", datetime(2024, 10, 1)), ("odd", datetime(2025, 2, 1))])
def test_refresh_equals_full_rebuild(spark, scratch_dir, folder, cutoff):
    from pitchlake.plans import refresh

    source = data_dir(folder)
    sources = jobs.read_sources(spark, source)
    before, after = incremental.split_at(sources.raw_element_summary, cutoff)
    warehouse = refresh.BucketedWarehouse(spark, f"{scratch_dir}/wh", buckets=8)
    refresh.build_bucketed(sources.with_payloads(before), warehouse)
    untouched_before = {tuple(r) for r in warehouse.model("fct_ml_player_features").collect()}
    got = refresh.refresh(sources, warehouse, after)
    full = jobs.fct_ml_player_features(spark, source)
    _same(got.select(*FEATURES_WITHOUT_CLOCK), full.select(*FEATURES_WITHOUT_CLOCK))
    for name in ["fct_players_gameweek", "int_player_rolling_stats", "fct_team_fixtures", "int_team_rolling_stats",
                 "stg_player_history"]:
        cols = [c for c in warehouse.model(name).columns if c != "updated_at"]
        _same(warehouse.model(name).select(*cols), jobs.models(spark, source)[name].select(*cols))
    # Rows the new payloads did not change keep their stored values, build time included.
    after_rows = {tuple(r) for r in warehouse.model("fct_ml_player_features").collect()}
    assert untouched_before & after_rows
    # Running the same batch again changes nothing but rebuild time of re-derived rows.
    again = refresh.refresh(sources, warehouse, after)
    _same(again.select(*FEATURES_WITHOUT_CLOCK), full.select(*FEATURES_WITHOUT_CLOCK))


def test_table_keeps_its_bucket_count(spark, scratch_dir):
    source = data_dir("sf0.01")
    raw = jobs.read_sources(spark, source).raw_element_summary
    location = f"{scratch_dir}/history"
    cutoff = datetime(2024, 12, 1)
    incremental.player_history_merge(spark, raw, cutoff, location, buckets=8)
    assert partitioned.bucket_count(spark, location, 5) == 8
    _, after = incremental.split_at(raw, cutoff)
    incremental.merge_history(spark, location, incremental.payload_candidates(after), buckets=5)
    stored = partitioned.read_table(spark, location)
    assert {r.bucket for r in stored.select("bucket").distinct().collect()} <= set(range(8))
    _same(partitioned.without_bucket(stored), jobs.stg_player_history(spark, source))


def test_a_stop_before_the_switch_loses_nothing(spark, scratch_dir, monkeypatch):
    source = data_dir("sf0.01")
    raw = jobs.read_sources(spark, source).raw_element_summary
    location = f"{scratch_dir}/history"
    before, after = incremental.split_at(raw, datetime(2024, 12, 1))
    incremental.merge_history(spark, location, incremental.payload_candidates(before), buckets=8)
    stored = partitioned.without_bucket(partitioned.read_table(spark, location))
    expected = normalised(spark_rows(stored)[1])
    write = partitioned.write_version

    def stops(*args):
        write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(partitioned, "write_version", stops)
    with pytest.raises(KeyboardInterrupt):
        incremental.merge_history(spark, location, incremental.payload_candidates(after))
    assert normalised(spark_rows(partitioned.without_bucket(partitioned.read_table(spark, location)))[1]) == expected
    monkeypatch.undo()
    incremental.merge_history(spark, location, incremental.payload_candidates(after))
    _same(partitioned.without_bucket(partitioned.read_table(spark, location)), jobs.stg_player_history(spark, source))


def test_buckets_without_new_rows_become_empty(spark, scratch_dir):
    rows = spark.range(20).withColumnRenamed("id", "player_id")
    location = f"{scratch_dir}/table"
    partitioned.write_table(partitioned.with_bucket(rows, "player_id", 4), location, 4)
    partitioned.replace_buckets(partitioned.with_bucket(rows.limit(0), "player_id", 4), location, 4, [1, 2])
    assert {r.bucket for r in partitioned.read_table(spark, location).collect()} == {0, 3}
