"""Every payload that passes the quarantine can be staged."""

from __future__ import annotations

import json

import pytest

from pitchlake.plans.staging import stg_player_history
from pitchlake.quality.quarantine import split_payloads
from pitchlake.schemas import RAW_ELEMENT_SUMMARY

# Made-up bodies: each value stands under one key of an otherwise plain element.
GOOD = [("minutes", 90.0), ("minutes", "90"), ("minutes", None), ("fixture", 9007199254740993), ("total_points", "1e1"),
        ("influence", "0.35"), ("was_home", True), ("was_home", "false")]
BAD = [("minutes", 2.5), ("minutes", "many"), ("was_home", "maybe"), ("kickoff_time", "soon"), ("influence", "high")]


def body(key, value):
    return json.dumps({"history": [{"element": 3, "round": 1, "kickoff_time": "2024-08-17T14:00:00Z", key: value}]})


def raw(spark, bodies):
    return spark.createDataFrame([(i, None, b, "u", "element-summary") for i, b in enumerate(bodies)], RAW_ELEMENT_SUMMARY)


@pytest.mark.parametrize("key,value", GOOD)
def test_good_values_pass_and_are_staged(spark, key, value):
    clean, failing = split_payloads(raw(spark, [body(key, value)]))
    assert failing.count() == 0 and len(stg_player_history(clean).collect()) == 1


def test_bad_values_are_set_aside(spark):
    bodies = [body(k, v) for k, v in BAD] + ['{"history":[1]}', '{"history":[{"element":3},"x"]}']
    clean, failing = split_payloads(raw(spark, bodies))
    assert {r.reason for r in failing.collect()} == {"bad_value"} and clean.count() == 0


def test_large_ids_stay_exact(spark):
    rows = stg_player_history(raw(spark, [body("fixture", 9007199254740993)])).collect()
    assert rows[0].fixture_id == 9007199254740993
