"""Streaming upserts keep the newest fetch whatever order payloads land in."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from pitchlake import jobs
from pitchlake.plans.modelset import ModelSet
from pitchlake.schemas import RAW_ELEMENT_SUMMARY
from pitchlake.sources import landing as response_files
from pitchlake.sources.appended import AppendedTable
from pitchlake.streaming import payloads
from season_tables import data_dir


def _body(points: int) -> str:
    return json.dumps({"history": [{"element": 3, "round": 1, "fixture": 11, "total_points": points,
                                    "kickoff_time": "2024-08-17T14:00:00Z", "bonus": 0}]})


def test_late_older_fetch_never_overwrites(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    # Made-up fetches: the newer one (final points) lands first, the older (provisional) later.
    newer = spark.createDataFrame([(3, datetime(2024, 8, 20), _body(9), "u", "element-summary")], RAW_ELEMENT_SUMMARY)
    older = spark.createDataFrame([(3, datetime(2024, 8, 18), _body(6), "u", "element-summary")] * 2,
                                  RAW_ELEMENT_SUMMARY)
    newer.coalesce(1).write.parquet(f"{landing}/a")
    history, checkpoint = f"{scratch_dir}/history", f"{scratch_dir}/checkpoint"
    first = payloads.payload_stream_latest(spark, f"{landing}/a", history, checkpoint).collect()
    assert [(r.player_id, r.total_points) for r in first] == [(3, 9)]
    older.coalesce(1).write.mode("append").parquet(f"{landing}/a")
    again = payloads.payload_stream_latest(spark, f"{landing}/a", history, checkpoint).collect()
    assert [(r.player_id, r.total_points, r.ingestion_at) for r in again] == [(3, 9, datetime(2024, 8, 20))]


def test_form_keeps_only_the_history_it_needs(spark, scratch_dir):
    source = jobs.read_sources(spark, data_dir("sf0.001"))
    source.raw_element_summary.repartition(3).write.parquet(f"{scratch_dir}/landing")
    folders = [f"{scratch_dir}/{name}" for name in ("landing", "history", "form", "checkpoint")]
    form = payloads.stream_player_form(spark, folders[0], source, *folders[1:], max_files_per_trigger=2)
    expected = ModelSet(source)["int_player_rolling_stats"]
    assert sorted(map(tuple, form.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    stored = spark.read.option("recursiveFileLookup", "true").parquet(folders[1])
    assert "minutes_played" in stored.columns and "expected_goals" not in stored.columns


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "id long, at long, name string")


def _table(spark, location):
    return AppendedTable(spark, location, _rows(spark).schema, ["id"], [("at", False)])


def _parts(location) -> int:
    return len(list(Path(location).glob("part-*")))


def test_appended_table_keeps_the_newest_row(spark, scratch_dir):
    location = f"{scratch_dir}/table"
    table = _table(spark, location)
    assert table.read().collect() == []
    for batch in [(1, 5, "a"), (2, 5, "b")], [(1, 3, "late"), (2, 6, "c")], [(1, 3, "late")], []:
        table.append(_rows(spark, *batch))
    expected = [(1, 5, "a"), (2, 6, "c")]
    assert sorted(map(tuple, table.read().collect())) == expected
    assert list(map(tuple, table.read(only=_rows(spark, (2, 0, ""))).collect())) == expected[1:]
    assert _parts(location) == 4
    table.compact()
    assert _parts(location) == 1 and sorted(map(tuple, table.read().collect())) == expected


def test_results_outlive_later_runs(spark, scratch_dir):
    location = f"{scratch_dir}/table"
    first = _table(spark, location)
    first.append(_rows(spark, (1, 1, "a")))
    first.append(_rows(spark, (2, 1, "b")))
    first.compact()
    before = first.read()
    second = _table(spark, location)
    second.append(_rows(spark, (1, 2, "c")))
    second.append(_rows(spark, (3, 1, "d")))
    second.compact()
    assert sorted(map(tuple, before.collect())) == [(1, 1, "a"), (2, 1, "b")]
    assert sorted(map(tuple, second.read().collect())) == [(1, 2, "c"), (2, 1, "b"), (3, 1, "d")]
    assert _parts(location) == 2


def test_a_stop_between_batch_and_commit_loses_nothing(spark, scratch_dir, monkeypatch):
    """The first run stops after it wrote its batch; the next run writes the batch again."""
    rows = spark.createDataFrame([(3, datetime(2024, 8, 20), _body(9), "u", "element-summary")], RAW_ELEMENT_SUMMARY)
    rows.coalesce(1).write.parquet(f"{scratch_dir}/landing")
    append = AppendedTable.append

    def stops(*args):
        append(*args)
        raise RuntimeError("stopped for the test")

    folders = f"{scratch_dir}/landing", f"{scratch_dir}/history", f"{scratch_dir}/checkpoint"
    monkeypatch.setattr(AppendedTable, "append", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        payloads.payload_stream_latest(spark, *folders)
    monkeypatch.undo()
    assert [(r.player_id, r.total_points) for r in payloads.payload_stream_latest(spark, *folders).collect()] == [(3, 9)]
    assert _parts(folders[1]) == 2


def test_many_small_responses_land_in_few_tasks(spark, scratch_dir):
    # Made-up responses, one file each.
    for player in range(200):
        folder = Path(scratch_dir, "responses", "element-summary", str(player))
        folder.mkdir(parents=True)
        (folder / "20240820T120000000000.json").write_text(_body(player))
    folders = f"{scratch_dir}/responses", f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    for _ in range(2):
        landed = response_files.land_payloads(spark, *folders)
        assert sorted((r.id, r.data) for r in landed.collect()) == sorted((p, _body(p)) for p in range(200))
    assert len(list(Path(folders[1]).glob("part-*"))) <= spark.sparkContext.defaultParallelism
