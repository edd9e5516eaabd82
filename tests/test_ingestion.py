"""Quarantine of unusable payloads and typed source loads."""

from __future__ import annotations

import pytest

from compare import assert_matches_reference
from season_tables import data_dir
from pitchlake import jobs
from pitchlake.plans import staging
from pitchlake.quality import quarantine
from pitchlake.schemas import RAW_ELEMENT_SUMMARY


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["payload_parse_quarantine", "typed_source_load"])
def test_matches_reference(spark, name, folder):
    source = data_dir(folder)
    assert_matches_reference(getattr(jobs, name)(spark, source), name, source)


def test_each_reason_and_clean_rows_pass_to_staging(spark):
    # Made-up bodies, one per failure reason plus two usable ones.
    good = '{"history": [{"element": 5, "round": 1, "fixture": 9, "minutes": "90", "influence": 1.5}]}'
    rows = [
        (1, None, None, "u", "e"),
        (2, None, "{not json", "u", "e"),
        (3, None, "[1, 2]", "u", "e"),
        (4, None, '{"detail": "Not found."}', "u", "e"),
        (5, None, '{"history": [{"element": 5, "minutes": "ninety"}]}', "u", "e"),
        (6, None, '{"history": [{"element": {"x": 1}}]}', "u", "e"),
        (7, None, good, "u", "e"),
        (8, None, '{"history": []}', "u", "e"),
    ]
    raw = spark.createDataFrame(rows, RAW_ELEMENT_SUMMARY)
    reasons = {r.id: r.reason for r in quarantine.classify_payloads(raw).collect()}
    assert reasons == {1: "null_data", 2: "invalid_json", 3: "invalid_json", 4: "no_history",
                       5: "bad_value", 6: "bad_value", 7: None, 8: None}
    clean, _ = quarantine.split_payloads(raw)
    history = staging.stg_player_history(clean).collect()
    assert [(h.player_id, h.minutes_played, h.influence) for h in history] == [(5, 90, 1.5)]


def test_typed_load_fails_on_missing_column_and_bad_value(spark, scratch_dir):
    from pitchlake.plans.build import typed_source_load

    # Made-up team rows: one file lacks a declared column, the other holds text where a number belongs.
    good = spark.createDataFrame([(1, "A", "AAA", 10, None, 1, 3, 1, 1, 1, 1, 1, 1, None)],
                                 "TEAM_ID bigint, name string, short_name string, points bigint, form double, "
                                 "position bigint, strength bigint, strength_attack_away bigint, "
                                 "strength_defence_away bigint, strength_attack_home bigint, "
                                 "strength_defence_home bigint, strength_overall_away bigint, "
                                 "strength_overall_home bigint, ingestion_timestamp timestamp_ntz")
    good.drop("points").write.parquet(f"{scratch_dir}/missing")
    good.withColumn("points", good["name"]).write.parquet(f"{scratch_dir}/text")
    good.withColumn("extra", good["name"]).write.parquet(f"{scratch_dir}/ok")
    with pytest.raises(ValueError):
        typed_source_load(spark, {"teams": f"{scratch_dir}/missing"}, f"{scratch_dir}/out1")
    with pytest.raises(Exception):
        typed_source_load(spark, {"teams": f"{scratch_dir}/text"}, f"{scratch_dir}/out2").collect()
    row = typed_source_load(spark, {"teams": f"{scratch_dir}/ok"}, f"{scratch_dir}/out3").collect()[0]
    assert (row.source_name, row.rows, row.columns) == ("teams", 1, 14)
    assert spark.read.parquet(f"{scratch_dir}/out3/teams").columns[0] == "team_id"


def test_landing_takes_each_file_once(spark, scratch_dir):
    import os

    from pitchlake.sources import landing

    root = f"{scratch_dir}/responses"

    def save(pid: int, stamp: str, body: str) -> None:
        os.makedirs(f"{root}/element-summary/{pid}", exist_ok=True)
        with open(f"{root}/element-summary/{pid}/{stamp}.json", "w", encoding="utf-8") as fh:
            fh.write(body)

    # Made-up response bodies.
    save(7, "20250301T101500123456", '{"history": []}')
    save(7, "20250302T101500000001", '{"history": [{"element": 7, "round": 1}]}\n')
    save(9, "20250301T090000000000", '{"detail":"Not found."}')
    table, checkpoint = f"{scratch_dir}/raw", f"{scratch_dir}/raw-checkpoint"
    first = landing.land_payloads(spark, root, table, checkpoint).collect()
    assert len(first) == 3
    assert len(landing.land_payloads(spark, root, table, checkpoint).collect()) == 3
    save(9, "20250303T000000000000", '{"history": []}')
    rows = {(r.id, str(r.ingestion_timestamp)): r for r in landing.land_payloads(spark, root, table, checkpoint).collect()}
    assert len(rows) == 4
    kept = rows[(7, "2025-03-02 10:15:00.000001")]
    assert kept.data == '{"history": [{"element": 7, "round": 1}]}\n'
    assert kept.source_url == "https://fantasy.example.test/api/element-summary/7/"
    assert kept.endpoint_name == "element-summary"
