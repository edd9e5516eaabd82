"""The declared data tests of the sources and models, as data.

Kinds: ``not_null``, ``unique``, ``unique_combination``, ``accepted_values``,
``relationships`` (to ``parent``'s ``field``), ``accepted_range`` (inclusive
``lo``..``hi``) and ``expression`` (a predicate that must hold).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pitchlake.plans.marts import PLAYER_GAMEWEEK_COLUMNS

STG_GAMEWEEKS = [
    "gameweek_id", "is_current", "deadline_time", "is_finished", "is_next", "is_previous", "average_entry_score",
    "highest_score", "most_selected", "most_transferred_in", "most_captained", "most_vice_captained", "ingestion_at",
]
STG_PLAYERS = [
    "player_id", "position_id", "team_id", "first_name", "second_name", "web_name", "now_cost", "total_minutes",
    "goals_scored", "goals_conceded", "assists", "clean_sheets", "bonus", "next_gameweek_odds", "total_points",
    "form", "selected_by_percent", "status", "current_gameweek", "ingestion_at",
]
STG_TEAMS = [
    "team_id", "team_name", "short_name", "team_points", "team_form", "team_position", "team_strength",
    "strength_attack_away", "strength_defence_away", "strength_attack_home", "strength_defence_home",
    "strength_overall_away", "strength_overall_home", "ingestion_at",
]
STG_PLAYER_HISTORY = [
    "player_id", "gameweek_id", "fixture_id", "opponent_team_id", "total_points", "was_home", "kickoff_at",
    "team_h_score", "team_a_score", "minutes_played", "goals_scored", "assists", "clean_sheets", "goals_conceded",
    "own_goals", "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "saves", "bonus", "bps",
    "influence", "creativity", "threat", "ict_index", "transfers_in", "transfers_out", "transfers_balance",
    "selected", "expected_goals", "expected_assists", "expected_goal_involvements", "expected_goals_conceded",
    "value", "ingestion_at",
]
DIM_PLAYERS = ["player_id", "position_id", "team_id", "first_name", "second_name", "web_name", "current_value"]
BOOLEAN = [True, False]


@dataclass(frozen=True)
class Rule:
    table: str
    kind: str
    columns: tuple[str, ...]
    args: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def column_label(self) -> str:
        return ",".join(self.columns) if self.columns else self.args.get("predicate", "")


def _all_but(columns: list[str], *excluded: str) -> list[str]:
    return [c for c in columns if c not in excluded]


def _table(table: str, not_null: list[str], unique: list[str] = (), combos: list[tuple[str, ...]] = (),
           booleans: list[str] = (), relationships: list[tuple[str, str, str]] = (),
           ranges: list[tuple[str, int, int]] = (), expressions: list[str] = ()) -> list[Rule]:
    rules = [Rule(table, "not_null", (c,)) for c in not_null]
    rules += [Rule(table, "unique", (c,)) for c in unique]
    rules += [Rule(table, "unique_combination", tuple(c)) for c in combos]
    rules += [Rule(table, "accepted_values", (c,), {"values": BOOLEAN}) for c in booleans]
    rules += [Rule(table, "relationships", (c,), {"parent": p, "field": f}) for c, p, f in relationships]
    rules += [Rule(table, "accepted_range", (c,), {"lo": lo, "hi": hi}) for c, lo, hi in ranges]
    rules += [Rule(table, "expression", (), {"predicate": e}) for e in expressions]
    return rules


SOURCE_RULES: list[Rule] = (
    _table("fixtures", ["fixture_id", "gameweek_id"], ["fixture_id"])
    + _table("gameweeks", ["gameweek_id"], ["gameweek_id"])
    + _table("players", ["player_id", "position_id", "team_id"], ["player_id"])
    + _table("teams", ["team_id"], ["team_id"])
)

MODEL_RULES: list[Rule] = (
    _table("stg_fixtures", ["fixture_id", "gameweek_id", "kickoff_at", "home_team_id", "away_team_id"],
           ["fixture_id"])
    + _table("stg_gameweeks", _all_but(STG_GAMEWEEKS, "ingestion_at"), ["gameweek_id"],
             booleans=["is_current", "is_finished", "is_next", "is_previous"])
    + _table("stg_players", _all_but(STG_PLAYERS, "current_gameweek", "ingestion_at"), ["player_id"],
             relationships=[("team_id", "stg_teams", "team_id")], expressions=["now_cost >= 0"])
    + _table("stg_teams", _all_but(STG_TEAMS, "team_form"), ["team_id"])
    + _table("stg_player_history",
             _all_but(STG_PLAYER_HISTORY, "team_h_score", "team_a_score", "value", "ingestion_at"),
             combos=[("player_id", "gameweek_id")],
             relationships=[("gameweek_id", "stg_gameweeks", "gameweek_id")])
    + _table("dim_positions", ["position_id", "position_name"], ["position_id"])
    + _table("dim_teams", _all_but(STG_TEAMS, "team_form", "ingestion_at"), ["team_id"])
    + _table("dim_players", DIM_PLAYERS, ["player_id"],
             relationships=[("position_id", "dim_positions", "position_id"), ("team_id", "dim_teams", "team_id")],
             expressions=["current_value >= 0"])
    + _table("dim_fixtures", ["fixture_id", "gameweek_id", "home_team_id", "away_team_id"], ["fixture_id"],
             booleans=["is_finished"],
             relationships=[("home_team_id", "dim_teams", "team_id"), ("away_team_id", "dim_teams", "team_id")])
    + _table("fct_players_gameweek", _all_but(PLAYER_GAMEWEEK_COLUMNS, "updated_at"), ["player_gameweek_key"],
             combos=[("player_id", "gameweek_id")],
             relationships=[("team_id", "dim_teams", "team_id"), ("opponent_team_id", "dim_teams", "team_id")])
    + _table("fct_team_fixtures",
             ["team_fixture_key", "team_id", "gameweek_id", "fixture_id", "opponent_team_id", "was_home",
              "is_finished", "team_position"],
             ["team_fixture_key"], combos=[("team_id", "gameweek_id")], booleans=["was_home", "is_finished"],
             relationships=[("team_id", "dim_teams", "team_id"), ("opponent_team_id", "dim_teams", "team_id"),
                            ("fixture_id", "dim_fixtures", "fixture_id")])
    + _table("int_player_rolling_stats",
             ["player_gameweek_key", "player_id", "gameweek_id", "total_points", "total_games_played"],
             ["player_gameweek_key"], combos=[("player_id", "gameweek_id")],
             relationships=[("player_id", "dim_players", "player_id"), ("gameweek_id", "stg_gameweeks", "gameweek_id")],
             ranges=[("gameweek_id", 0, 38), ("total_games_played", 0, 38)])
    + _table("int_team_rolling_stats", ["team_gameweek_key", "team_id", "gameweek_id"], ["team_gameweek_key"],
             combos=[("team_id", "gameweek_id")],
             relationships=[("team_id", "dim_teams", "team_id"), ("gameweek_id", "stg_gameweeks", "gameweek_id")],
             ranges=[("gameweek_id", 1, 38)])
    + _table("fct_ml_player_features",
             _all_but(PLAYER_GAMEWEEK_COLUMNS, "updated_at", "yellow_cards", "red_cards")
             + ["team_position", "opponent_team_position"],
             ["player_gameweek_key"], combos=[("player_id", "gameweek_id")],
             relationships=[("opponent_team_id", "dim_teams", "team_id")],
             ranges=[("total_games_played", 0, 38), ("team_position", 1, 20), ("opponent_team_position", 1, 20)])
)

ALL_RULES: list[Rule] = SOURCE_RULES + MODEL_RULES
