"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from season_tables import data_dir
from pitchlake import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_rank_error(spark, folder):
    source = data_dir(folder)
    got = {r.position_id: r for r in jobs.points_percentiles_by_position(spark, source).collect()}
    ms = jobs.models(spark, source)
    played = ms["fct_players_gameweek"].where((F.col("minutes_played") > 0) & F.col("total_points").isNotNull())
    rows = played.join(ms.sources.players.select("player_id", "position_id"), "player_id").collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.position_id, []).append(r.total_points)
    assert set(got) == set(groups)
    for pos, values in groups.items():
        values.sort()
        n = len(values)
        assert got[pos].rows == n
        for q, value in ((0.5, got[pos].p50), (0.9, got[pos].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_players_within_five_percent(spark, folder):
    source = data_dir(folder)
    got = {r.fetch_date: r for r in jobs.approx_distinct_fetched_players(spark, source).collect()}
    raw = jobs.read_sources(spark, source).raw_element_summary.where(F.col("ingestion_timestamp").isNotNull())
    exact = raw.groupBy(F.to_date("ingestion_timestamp").alias("d")).agg(
        F.count_distinct("id").alias("players"), F.count(F.lit(1)).alias("payloads")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.d].payloads == r.payloads
        assert abs(got[r.d].players - r.players) <= 0.05 * r.players
