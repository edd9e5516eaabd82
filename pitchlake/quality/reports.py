"""Focused data-quality queries over the raw sources and models."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.plans.marts import POSITIONS
from pitchlake.quality.checks import (
    check_accepted_range,
    check_accepted_values,
    check_expression,
    check_not_null,
    check_relationships,
    check_unique,
    check_unique_combination,
    source_freshness,
)
from pitchlake.sources import Sources

# Raw columns declared not-null and unique, per table.
SOURCE_NOT_NULL = [
    ("fixtures", "fixture_id"), ("fixtures", "gameweek_id"), ("gameweeks", "gameweek_id"),
    ("players", "player_id"), ("players", "position_id"), ("players", "team_id"), ("teams", "team_id"),
]
SOURCE_UNIQUE = [("fixtures", "fixture_id"), ("gameweeks", "gameweek_id"), ("players", "player_id"),
                 ("teams", "team_id")]

# Freshness thresholds per source: (warn after, error after).
FRESHNESS = {
    "fixtures": (timedelta(days=1), timedelta(days=3)),
    "gameweeks": (timedelta(days=1), timedelta(days=3)),
    "players": (timedelta(days=1), timedelta(days=3)),
    "teams": (timedelta(days=1), timedelta(days=3)),
    "raw_element_summary": (timedelta(days=7), timedelta(days=14)),
}


def _status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def source_not_null_report(sources: Sources) -> DataFrame:
    """NULL counts of the declared not-null raw columns; one scan per table."""
    parts = []
    for table in dict.fromkeys(t for t, _ in SOURCE_NOT_NULL):
        cols = [c for t, c in SOURCE_NOT_NULL if t == table]
        counts = getattr(sources, table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        entries = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                            F.col(c).cast("bigint").alias("failures")) for c in cols]
        parts.append(counts.select(F.inline(F.array(*entries))))
    return _status(reduce(DataFrame.unionByName, parts))


def source_unique_report(sources: Sources) -> DataFrame:
    """Number of repeated non-NULL values of each declared raw key."""
    parts = [
        check_unique(getattr(sources, table), col).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col("failures").cast("bigint"))
        for table, col in SOURCE_UNIQUE
    ]
    return _status(reduce(DataFrame.unionByName, parts))


def team_fixture_grain_check(fixture_sides: DataFrame) -> DataFrame:
    """(team, gameweek) pairs with more than one fixture side: double gameweeks."""
    return check_unique_combination(fixture_sides, ["team_id", "gameweek_id"]).select(
        "team_id", "gameweek_id", F.col("rows").cast("bigint"))


def gameweek_flag_values(gameweeks: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Values other than true / false in the calendar and fixture flags."""
    checks = [(gameweeks, "gameweeks", c) for c in ("is_current", "finished", "is_next", "is_previous")]
    checks.append((fixtures, "fixtures", "finished"))
    parts = [check_accepted_values(df, col, [True, False]).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", F.col("rows").cast("bigint"))
        for df, table, col in checks]
    return reduce(DataFrame.unionByName, parts)


def player_reference_orphans(players: DataFrame, teams: DataFrame, positions: list[int] | None = None) -> DataFrame:
    """Players whose position or team id points to nothing; one row per failed reference."""
    known_positions = positions or [pid for pid, _ in POSITIONS]
    bad_position = players.where(F.col("position_id").isNotNull() & ~F.col("position_id").isin(known_positions)) \
        .select("player_id", F.lit("position_id").alias("column_name"), F.col("position_id").alias("value"))
    bad_team = check_relationships(players, "team_id", teams, "team_id") \
        .select("player_id", F.lit("team_id").alias("column_name"), F.col("team_id").alias("value"))
    return bad_position.unionByName(bad_team)


def fixture_team_orphans(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Fixture sides whose team id matches no team."""
    sides = fixtures.select("fixture_id", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("team_h").alias("team_id")),
        F.struct(F.lit("away").alias("side"), F.col("team_a").alias("team_id")))))
    return check_relationships(sides, "team_id", teams, "team_id").select("fixture_id", "side", "team_id")


def history_gameweek_orphans(stg_player_history: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Gameweeks found in player history but missing from the calendar, with row counts."""
    return check_relationships(stg_player_history, "gameweek_id", gameweeks, "gameweek_id") \
        .groupBy("gameweek_id").agg(F.count(F.lit(1)).alias("rows"))


def unscheduled_fixtures(stg_fixtures: DataFrame) -> DataFrame:
    """Matches without a gameweek: postponed, and not yet given a new date."""
    return check_not_null(stg_fixtures, "gameweek_id").select("fixture_id", "home_team_id", "away_team_id", "kickoff_at", "is_finished")


# Inclusive bounds checked on the rolling and feature tables.
FEATURE_RANGES = [
    ("fct_ml_player_features", "total_games_played", 0, 38),
    ("fct_ml_player_features", "team_position", 1, 20),
    ("fct_ml_player_features", "opponent_team_position", 1, 20),
    ("int_player_rolling_stats", "gameweek_id", 0, 38),
    ("int_player_rolling_stats", "total_games_played", 0, 38),
    ("int_team_rolling_stats", "gameweek_id", 1, 38),
]


def feature_range_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Out-of-range values per rule with the number of rows holding them."""
    parts = []
    for table, col, lo, hi in FEATURE_RANGES:
        parts.append(check_accepted_range(tables[table], col, lo, hi)
                     .groupBy(F.col(col).cast("bigint").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def player_cost_check(stg_players: DataFrame) -> DataFrame:
    """Players with a negative price (in units)."""
    return check_expression(stg_players, "now_cost >= 0").select("player_id", "now_cost")


def source_freshness_report(sources: Sources, as_of: datetime, fixtures_loaded_at: DataFrame | None = None) -> DataFrame:
    """Freshness of all five sources.

    Four sources carry ``ingestion_timestamp``. Fixtures have no load-time
    column, so ``fixtures_loaded_at`` may supply one (a DataFrame with a
    ``loaded_at`` column, e.g. the file modification times of its files);
    without it the fixtures' age is unknown and graded an error.
    """
    parts = []
    for name, (warn, error) in FRESHNESS.items():
        if name == "fixtures":
            df = fixtures_loaded_at if fixtures_loaded_at is not None else \
                sources.fixtures.select(F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
            parts.append(source_freshness(df, "loaded_at", warn, error, as_of, name))
        else:
            parts.append(source_freshness(getattr(sources, name), "ingestion_timestamp", warn, error, as_of, name))
    return reduce(DataFrame.unionByName, parts)


def double_gameweek_losses(history_elements: DataFrame) -> DataFrame:
    """Player gameweeks whose newest fetch holds two or more fixtures, of which
    deduplication keeps one.

    The newest fetch time per (player, gameweek) is an aggregate, so a hot
    player is reduced inside each map task. The candidates are then matched
    to it on player, gameweek and fetch time together (NULL-safe, as a NULL
    time counts as newest), which spreads a hot player's rows over many
    tasks instead of one.
    """
    cands = history_elements.select("player_id", "gameweek_id", "fixture_id", "ingestion_at", "kickoff_at",
                                    "bonus", "total_points")
    newest = cands.groupBy("player_id", "gameweek_id").agg(
        F.max(F.col("ingestion_at").isNull()).alias("_null_newest"), F.max("ingestion_at").alias("_newest"))
    newest = newest.select(
        F.col("player_id").alias("_p"), F.col("gameweek_id").alias("_g"),
        F.when(F.col("_null_newest"), F.lit(None)).otherwise(F.col("_newest")).alias("_newest"))
    on = ((F.col("player_id") == F.col("_p")) & (F.col("gameweek_id") == F.col("_g"))
          & F.col("ingestion_at").eqNullSafe(F.col("_newest")))
    winners = cands.join(newest, on, "inner").drop("_p", "_g", "_newest")
    per_fixture = winners.groupBy("player_id", "gameweek_id", "fixture_id").agg(
        F.max(F.struct("kickoff_at", "bonus", "total_points")).alias("c"))
    per_key = per_fixture.groupBy("player_id", "gameweek_id").agg(
        F.count("fixture_id").alias("fixtures"),
        F.max(F.struct(F.col("c.kickoff_at"), F.col("fixture_id"))).getField("fixture_id").alias("kept_fixture_id"),
        F.collect_list(F.struct("fixture_id", F.col("c.total_points").alias("points"))).alias("_all"),
    ).where(F.col("fixtures") >= 2)
    dropped = F.aggregate(
        F.filter("_all", lambda x: ~x["fixture_id"].eqNullSafe(F.col("kept_fixture_id"))),
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x["points"].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0)) + x["points"]))
    return per_key.select("player_id", "gameweek_id", F.col("fixtures").cast("bigint"), "kept_fixture_id",
                          dropped.alias("dropped_points"))
