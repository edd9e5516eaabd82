"""Declared schemas of the five raw sources and of the JSON history element."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

B, D, S, TS, BOOL = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType(), T.BooleanType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FIXTURES = _struct([
    ("fixture_id", B), ("gameweek_id", B), ("kickoff_time", TS), ("team_h", B), ("team_a", B),
    ("team_h_score", B), ("team_a_score", B), ("finished", BOOL),
])

GAMEWEEKS = _struct([
    ("gameweek_id", B), ("is_current", BOOL), ("deadline_time", TS), ("finished", BOOL),
    ("is_next", BOOL), ("is_previous", BOOL), ("average_entry_score", B), ("highest_score", B),
    ("most_selected", B), ("most_transferred_in", B), ("most_captained", B),
    ("most_vice_captained", B), ("ingestion_timestamp", TS),
])

PLAYERS = _struct([
    ("player_id", B), ("position_id", B), ("team_id", B), ("first_name", S), ("second_name", S),
    ("web_name", S), ("now_cost", B), ("minutes", B), ("goals_scored", B), ("goals_conceded", B),
    ("assists", B), ("clean_sheets", B), ("bonus", B), ("chance_of_playing_next_round", B),
    ("total_points", B), ("form", D), ("selected_by_percent", D), ("status", S),
    ("gameweek_fetched", B), ("ingestion_timestamp", TS),
])

TEAMS = _struct([
    ("team_id", B), ("name", S), ("short_name", S), ("points", B), ("form", D), ("position", B),
    ("strength", B), ("strength_attack_away", B), ("strength_defence_away", B),
    ("strength_attack_home", B), ("strength_defence_home", B), ("strength_overall_away", B),
    ("strength_overall_home", B), ("ingestion_timestamp", TS),
])

RAW_ELEMENT_SUMMARY = _struct([
    ("id", B), ("ingestion_timestamp", TS), ("data", S), ("source_url", S), ("endpoint_name", S),
])

SOURCES: dict[str, T.StructType] = {
    "fixtures": FIXTURES,
    "gameweeks": GAMEWEEKS,
    "players": PLAYERS,
    "teams": TEAMS,
    "raw_element_summary": RAW_ELEMENT_SUMMARY,
}

# Keys of one element of a payload's "history" array, in output order:
# (JSON key, output column, type). "value" is a price in tenths.
HISTORY_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("element", "player_id", B),
    ("round", "gameweek_id", B),
    ("fixture", "fixture_id", B),
    ("opponent_team", "opponent_team_id", B),
    ("total_points", "total_points", B),
    ("was_home", "was_home", BOOL),
    ("kickoff_time", "kickoff_at", TS),
    ("team_h_score", "team_h_score", B),
    ("team_a_score", "team_a_score", B),
    ("minutes", "minutes_played", B),
    ("goals_scored", "goals_scored", B),
    ("assists", "assists", B),
    ("clean_sheets", "clean_sheets", B),
    ("goals_conceded", "goals_conceded", B),
    ("own_goals", "own_goals", B),
    ("penalties_saved", "penalties_saved", B),
    ("penalties_missed", "penalties_missed", B),
    ("yellow_cards", "yellow_cards", B),
    ("red_cards", "red_cards", B),
    ("saves", "saves", B),
    ("bonus", "bonus", B),
    ("bps", "bps", B),
    ("influence", "influence", D),
    ("creativity", "creativity", D),
    ("threat", "threat", D),
    ("ict_index", "ict_index", D),
    ("transfers_in", "transfers_in", B),
    ("transfers_out", "transfers_out", B),
    ("transfers_balance", "transfers_balance", B),
    ("selected", "selected", B),
    ("expected_goals", "expected_goals", D),
    ("expected_assists", "expected_assists", D),
    ("expected_goal_involvements", "expected_goal_involvements", D),
    ("expected_goals_conceded", "expected_goals_conceded", D),
    ("value", "value", D),
]

HISTORY_COLUMNS = [out for _, out, _ in HISTORY_FIELDS] + ["ingestion_at"]


def history_fields(columns: Iterable[str] | None = None) -> list[tuple[str, str, T.DataType]]:
    """The :data:`HISTORY_FIELDS` behind the output ``columns``; all of them by default."""
    wanted = HISTORY_COLUMNS if columns is None else set(columns)
    return [field for field in HISTORY_FIELDS if field[1] in wanted]


# The JSON keys read as numbers; the quarantine checks their values.
NUMERIC_HISTORY_KEYS = [key for key, _, dtype in HISTORY_FIELDS if dtype in (B, D)]
