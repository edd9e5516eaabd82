"""Staging models: typed, renamed views over the raw sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.functions import decode_codes, fill_defaults, json_extract_typed, scale_units
from pitchlake.operators import flatten_json_array, latest_per_key, project_rename

# Winner of several fetches of one player's match, compared in turn: newest
# fetch (a NULL time counts as newest), then later kickoff, larger fixture id
# and larger bonus, so a double gameweek keeps its later match.
HISTORY_WINNER_ORDER = [("ingestion_at", True), ("kickoff_at", False), ("fixture_id", False), ("bonus", False)]
HISTORY_KEY = ["player_id", "gameweek_id"]

# So many payloads of one player are parsed and deduplicated in one task.
PAYLOADS_TOGETHER = 1000


def stg_fixtures(fixtures: DataFrame) -> DataFrame:
    """Fixtures in home / away terms; one row per raw row."""
    return project_rename(fixtures, [
        ("fixture_id", "fixture_id"), ("gameweek_id", "gameweek_id"), ("kickoff_time", "kickoff_at"),
        ("team_h", "home_team_id"), ("team_a", "away_team_id"), ("team_h_score", "home_team_score"),
        ("team_a_score", "away_team_score"), ("finished", "is_finished"),
    ])


def stg_gameweeks(gameweeks: DataFrame) -> DataFrame:
    """The calendar with missing summary figures as 0 (average_entry_score keeps NULL)."""
    renamed = project_rename(gameweeks, [
        ("gameweek_id", "gameweek_id"), ("is_current", "is_current"), ("deadline_time", "deadline_time"),
        ("finished", "is_finished"), ("is_next", "is_next"), ("is_previous", "is_previous"),
        ("average_entry_score", "average_entry_score"), ("highest_score", "highest_score"),
        ("most_selected", "most_selected"), ("most_transferred_in", "most_transferred_in"),
        ("most_captained", "most_captained"), ("most_vice_captained", "most_vice_captained"),
        ("ingestion_timestamp", "ingestion_at"),
    ])
    zero = ["highest_score", "most_selected", "most_transferred_in", "most_captained", "most_vice_captained"]
    return fill_defaults(renamed, {c: 0 for c in zero})


def stg_players(players: DataFrame) -> DataFrame:
    """Player snapshot: price in units, unknown odds as 0, status decoded."""
    return players.select(
        "player_id", "position_id", "team_id", "first_name", "second_name", "web_name",
        scale_units("now_cost", 10).alias("now_cost"),
        F.col("minutes").alias("total_minutes"),
        "goals_scored", "goals_conceded", "assists", "clean_sheets", "bonus",
        F.coalesce(F.col("chance_of_playing_next_round"), F.lit(0).cast("bigint")).alias("next_gameweek_odds"),
        "total_points", "form", "selected_by_percent",
        decode_codes("status").alias("status"),
        F.col("gameweek_fetched").alias("current_gameweek"),
        F.col("ingestion_timestamp").alias("ingestion_at"),
    )


def stg_teams(teams: DataFrame) -> DataFrame:
    """Team snapshot with standings and strength ratings."""
    return project_rename(teams, [
        ("team_id", "team_id"), ("name", "team_name"), ("short_name", "short_name"),
        ("points", "team_points"), ("form", "team_form"), ("position", "team_position"),
        ("strength", "team_strength"), ("strength_attack_away", "strength_attack_away"),
        ("strength_defence_away", "strength_defence_away"), ("strength_attack_home", "strength_attack_home"),
        ("strength_defence_home", "strength_defence_home"), ("strength_overall_away", "strength_overall_away"),
        ("strength_overall_home", "strength_overall_home"), ("ingestion_timestamp", "ingestion_at"),
    ])


def history_elements(raw_element_summary: DataFrame, failfast: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Every history element of every payload row, typed; ``payload_id`` is the row's id.

    With ``columns``, only these are read from the elements.
    """
    flat = flatten_json_array(raw_element_summary, "data",
                              keep=[F.col("id").alias("payload_id"), F.col("ingestion_timestamp").alias("ingestion_at")],
                              failfast=failfast, columns=columns)
    return flat.select("payload_id", *json_extract_typed("element", columns), "ingestion_at")


def history_elements_all(raw_element_summary: DataFrame) -> DataFrame:
    """Flattened history without deduplication: repeats and refetches each give rows."""
    return history_elements(raw_element_summary)


def spread_payloads(raw_element_summary: DataFrame) -> DataFrame:
    """The columns that the history needs, in partitions of even size whatever files hold the payloads.

    Deduplication sorts the elements of each partition, and one row group of a
    large file can hold millions. A player's payloads stay together, so most
    refetches are dropped before the next shuffle; only those of a player with
    more than :data:`PAYLOADS_TOGETHER` are split into parts of about that size.
    """
    often = raw_element_summary.groupBy("id").count().where(F.col("count") > PAYLOADS_TOGETHER) \
        .select("id", F.ceil(F.col("count") / PAYLOADS_TOGETHER).alias("parts"))
    payloads = raw_element_summary.select("id", "ingestion_timestamp", "data").where("data is not null")
    part = F.pmod(F.xxhash64("ingestion_timestamp", "data"), F.coalesce("parts", F.lit(1))).alias("part")
    return payloads.join(F.broadcast(often), "id", "left").select(*payloads.columns, part) \
        .hint("rebalance", "id", "part").select(*payloads.columns)


def dedupe_history(candidates: DataFrame) -> DataFrame:
    """One row per (player_id, gameweek_id), chosen by :data:`HISTORY_WINNER_ORDER`."""
    return latest_per_key(candidates.select(*schemas.HISTORY_COLUMNS), HISTORY_KEY, HISTORY_WINNER_ORDER)


def stg_player_history(raw_element_summary: DataFrame) -> DataFrame:
    """Per-match player history keeping the newest fetch per player and gameweek.

    ``player_id`` is the element's own id, not the payload row's id.
    """
    return dedupe_history(history_elements(spread_payloads(raw_element_summary)))


def latest_payload_per_player(raw_element_summary: DataFrame) -> DataFrame:
    """The newest raw row per requested id (a NULL fetch time counts as newest)."""
    return latest_per_key(raw_element_summary, ["id"], [("ingestion_timestamp", True)])
