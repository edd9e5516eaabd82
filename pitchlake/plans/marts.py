"""Dimensions and facts of the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions import audit_timestamp, pick_by_flag, surrogate_key
from pitchlake.operators import (
    group_sum,
    join_inner_composite,
    join_inner_lookup,
    join_left_composite,
    join_left_lookup,
    join_role_lookup,
    mirror_sides,
)
from pitchlake.sources import inline_table

# Playing positions by id.
POSITIONS = [(1, "Goalkeeper"), (2, "Defender"), (3, "Midfielder"), (4, "Forward")]

TEAM_ATTRIBUTES = [
    "team_points", "team_form", "team_position", "team_strength", "strength_attack_away",
    "strength_defence_away", "strength_attack_home", "strength_defence_home",
    "strength_overall_away", "strength_overall_home",
]

TEAM_TOTAL_MEASURES = [
    "goals_scored", "goals_conceded", "assists", "clean_sheets", "own_goals", "penalties_saved",
    "penalties_missed", "yellow_cards", "red_cards", "expected_goals", "expected_assists",
    "expected_goal_involvements", "expected_goals_conceded",
]

PLAYER_GAMEWEEK_COLUMNS = [
    "player_gameweek_key", "web_name", "player_id", "gameweek_id", "fixture_id", "team_id",
    "opponent_team_id", "total_points", "was_home", "minutes_played", "goals_scored", "expected_goals",
    "expected_goal_involvements", "assists", "expected_assists", "clean_sheets", "goals_conceded",
    "expected_goals_conceded", "yellow_cards", "red_cards", "saves", "bonus", "influence", "creativity",
    "threat", "ict_index", "value", "opponent_defence_strength", "team_attack_strength", "updated_at",
]

TEAM_FIXTURE_COLUMNS = [
    "team_fixture_key", "team_id", "gameweek_id", "fixture_id", "opponent_team_id", "was_home",
    "team_score", "opponent_score", "is_finished", "assists", "clean_sheets", "own_goals",
    "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "expected_goals",
    "expected_assists", "expected_goal_involvements", "expected_goals_conceded", *TEAM_ATTRIBUTES,
]


def dim_positions(spark: SparkSession) -> DataFrame:
    """The four playing positions."""
    return inline_table(spark, POSITIONS, "position_id bigint, position_name string")


def dim_teams(stg_teams: DataFrame) -> DataFrame:
    """Team dimension: the staging columns without the load time."""
    return stg_teams.drop("ingestion_at")


def dim_players(stg_players: DataFrame) -> DataFrame:
    """Player dimension: ids, names, current team and price in units."""
    return stg_players.select("player_id", "position_id", "team_id", "first_name", "second_name",
                              "web_name", F.col("now_cost").alias("current_value"))


def dim_fixtures(stg_fixtures: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Fixtures with home and away team names; never drops or repeats a fixture."""
    named = join_role_lookup(stg_fixtures, dim_teams, "team_id", {
        "home_team_id": {"team_name": "home_team_name"},
        "away_team_id": {"team_name": "away_team_name"},
    })
    return named.select("fixture_id", "gameweek_id", "kickoff_at", "home_team_name", "home_team_id",
                        "away_team_name", "away_team_id", "home_team_score", "away_team_score", "is_finished")


def with_difficulty(matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Add the opponent's defence and the own team's attack, each as it is at the match's ground.

    Takes team_id, opponent_team_id and was_home. Either strength is NULL for an unknown team.
    """
    strengths = join_role_lookup(matches, dim_teams, "team_id", {
        "opponent_team_id": {"strength_defence_away": "_opp_def_away", "strength_defence_home": "_opp_def_home"},
        "team_id": {"strength_attack_home": "_own_att_home", "strength_attack_away": "_own_att_away"},
    })
    return strengths.withColumns({
        "opponent_defence_strength": pick_by_flag("was_home", "_opp_def_away", "_opp_def_home"),
        "team_attack_strength": pick_by_flag("was_home", "_own_att_home", "_own_att_away"),
    }).drop("_opp_def_away", "_opp_def_home", "_own_att_home", "_own_att_away")


def fct_players_gameweek(stg_player_history: DataFrame, dim_players: DataFrame, dim_teams: DataFrame,
                         as_of: datetime | None = None) -> DataFrame:
    """Player performance per gameweek with the current team and fixture difficulty.

    At home a player faces the opponent's away defence and uses the own
    team's home attack; otherwise the reverse. ``team_id`` is the player's
    current team, not the one played for.
    """
    perf = join_inner_lookup(stg_player_history, dim_players, "player_id", ["web_name", "team_id"])
    keyed = with_difficulty(perf, dim_teams).withColumn("player_gameweek_key", surrogate_key("player_id", "gameweek_id"))
    return audit_timestamp(keyed, as_of).select(*PLAYER_GAMEWEEK_COLUMNS)


def fixture_sides(stg_fixtures: DataFrame) -> DataFrame:
    """Each fixture from both teams' side: exactly two rows per fixture."""
    sides = mirror_sides(
        stg_fixtures, ["fixture_id", "gameweek_id", "is_finished"],
        home={"team_id": "home_team_id", "opponent_team_id": "away_team_id",
              "team_score": "home_team_score", "opponent_score": "away_team_score"},
        away={"team_id": "away_team_id", "opponent_team_id": "home_team_id",
              "team_score": "away_team_score", "opponent_score": "home_team_score"},
    )
    return sides.select("fixture_id", "gameweek_id", "team_id", "opponent_team_id", "was_home",
                        "team_score", "opponent_score", "is_finished")


def team_fixture_totals(stg_player_history: DataFrame, stg_fixtures: DataFrame) -> DataFrame:
    """Player match statistics summed per team and fixture.

    History is matched to fixtures on fixture and gameweek, and credited to
    the side the player was on in that match (``was_home``), whatever team
    the player belongs to now.
    """
    fx = stg_fixtures.select("fixture_id", "gameweek_id", "home_team_id", "away_team_id")
    credited = join_inner_composite(stg_player_history, fx, ["fixture_id", "gameweek_id"]).withColumn(
        "team_id", pick_by_flag("was_home", "home_team_id", "away_team_id"))
    return group_sum(credited, ["team_id", "gameweek_id", "fixture_id"], TEAM_TOTAL_MEASURES)


def fct_team_fixtures(fixture_sides: DataFrame, team_fixture_totals: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Both sides of every fixture with summed player statistics and team attributes.

    The key is (team_id, gameweek_id), so it repeats for a team playing twice
    in one gameweek.
    """
    totals = team_fixture_totals.drop("goals_scored", "goals_conceded")
    joined = join_left_composite(fixture_sides, totals, ["team_id", "gameweek_id", "fixture_id"])
    joined = join_left_lookup(joined, dim_teams, "team_id", TEAM_ATTRIBUTES)
    return joined.withColumn("team_fixture_key", surrogate_key("team_id", "gameweek_id")).select(*TEAM_FIXTURE_COLUMNS)
