"""A hand-checked micro-season: two teams, three players, eight gameweeks.

Gameweeks 1-7 are finished and 8 is not. Fixture 100 + g has team 1 at home in
odd gameweeks and team 2 at home in even ones. The expected rolling values
were worked out by hand from the definitions (earlier rows only).
All rows are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from pitchlake import schemas
from pitchlake.plans.modelset import ModelSet
from pitchlake.sources import Sources

TEAM_GOALS = {1: [2, 1, 0, 3, 0, 1, 2, None], 2: [0, 1, 1, 0, 0, 2, 1, None]}
PLAYERS = {
    # player: (team, gameweeks, points, minutes, xG, xGC, clean sheets)
    10: (1, [1, 2, 3, 4, 5, 6, 7, 8], [6, 2, 0, 10, 4, 1, 8, 0], [90, 90, 0, 90, 90, 45, 90, 0],
         [.5, .2, 0, .9, .1, .3, .7, 0], [.4, 1, 0, .2, .6, 1.5, .8, 0], [1, 0, 0, 1, 1, 0, 0, 0]),
    11: (1, [1, 2, 5], [3, 1, 5], [90, 90, 90], [.1, .1, .2], [.4, 1, .6], [1, 0, 1]),
    20: (2, [1, 2], [1, 7], [90, 90], [.3, .6], [1.2, .9], [0, 0]),
}
START = datetime(2024, 8, 16, 12)


def home_team(g: int) -> int:
    return 1 if g % 2 else 2


def _element(player: int, team: int, g: int, points: int, minutes: int, xg: float, xgc: float, cs: int) -> dict:
    home = home_team(g) == team
    return {
        "element": player, "round": g, "fixture": 100 + g, "opponent_team": 3 - team, "total_points": points,
        "was_home": home, "kickoff_time": (START + timedelta(days=7 * (g - 1))).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "team_h_score": TEAM_GOALS[home_team(g)][g - 1], "team_a_score": TEAM_GOALS[3 - home_team(g)][g - 1],
        "minutes": minutes, "goals_scored": 0, "assists": 0, "clean_sheets": cs, "goals_conceded": 0,
        "bonus": 0, "expected_goals": f"{xg:.2f}", "expected_goals_conceded": f"{xgc:.2f}", "value": 55,
    }


def season(spark, extra_payloads: list[tuple] = ()) -> Sources:
    teams = [(t, f"Team {t}", f"T{t}", 50, None, pos, 3, att_a, def_a, att_h, def_h, 1000, 1000, START)
             for t, pos, att_h, att_a, def_h, def_a in [(1, 1, 1100, 1110, 1120, 1130), (2, 5, 1200, 1210, 1220, 1230)]]
    gameweeks = [(g, g == 8, START + timedelta(days=7 * (g - 1)), g <= 7, False, g == 7, 50, 90, 10, 10, 10, 10, START)
                 for g in range(1, 9)]
    fixtures = []
    for g in range(1, 9):
        h = home_team(g)
        fixtures.append((100 + g, g, START + timedelta(days=7 * (g - 1)), h, 3 - h,
                         TEAM_GOALS[h][g - 1], TEAM_GOALS[3 - h][g - 1], g <= 7))
    players = [(p, 3, team, "First", f"P{p}", f"P{p}", 55, 0, 0, 0, 0, 0, 0, None, 0, 0.0, 1.0, "a", 8, START)
               for p, (team, *_) in PLAYERS.items()]
    payloads = []
    for p, (team, gws, pts, mins, xg, xgc, cs) in PLAYERS.items():
        history = [_element(p, team, g, *vals) for g, *vals in zip(gws, pts, mins, xg, xgc, cs)]
        payloads.append((p, START + timedelta(days=60), json.dumps({"history": history}), "u", "element-summary"))
    payloads += list(extra_payloads)
    return Sources(
        fixtures=spark.createDataFrame(fixtures, schemas.FIXTURES),
        gameweeks=spark.createDataFrame(gameweeks, schemas.GAMEWEEKS),
        players=spark.createDataFrame(players, schemas.PLAYERS),
        teams=spark.createDataFrame(teams, schemas.TEAMS),
        raw_element_summary=spark.createDataFrame(payloads, schemas.RAW_ELEMENT_SUMMARY),
    )


def _r3(v):
    return None if v is None else round(v, 3)


def test_row_counts(spark):
    ms = ModelSet(season(spark))
    counts = {name: ms[name].count() for name in ["stg_player_history", "fct_players_gameweek", "fct_team_fixtures",
                                                  "int_player_rolling_stats", "int_team_rolling_stats",
                                                  "fct_ml_player_features"]}
    assert counts == {"stg_player_history": 13, "fct_players_gameweek": 13, "fct_team_fixtures": 16,
                      "int_player_rolling_stats": 12, "int_team_rolling_stats": 14, "fct_ml_player_features": 13}


def test_player_form(spark):
    rows = {(r.player_id, r.gameweek_id): r for r in ModelSet(season(spark))["int_player_rolling_stats"].collect()}
    p10 = [rows[(10, g)] for g in range(1, 8)]
    assert [_r3(r.three_week_players_roll_avg_points) for r in p10] == [None, 6, 4, 2.667, 4, 4.667, 5]
    assert [_r3(r.five_week_players_roll_avg_points) for r in p10] == [None, 6, 4, 2.667, 4.5, 4.4, 3.4]
    assert [r.total_games_played for r in p10] == [0, 1, 2, 2, 3, 4, 5]
    assert [_r3(rows[(11, g)].three_week_players_roll_avg_points) for g in (1, 2, 5)] == [None, 3, 2]
    assert [rows[(11, g)].total_games_played for g in (1, 2, 5)] == [0, 1, 2]
    assert (10, 8) not in rows


def test_team_form(spark):
    rows = {(r.team_id, r.gameweek_id): r for r in ModelSet(season(spark))["int_team_rolling_stats"].collect()}
    cols = ["three_week_team_roll_avg_goals_scored", "three_week_team_roll_avg_expected_goals",
            "three_week_team_roll_avg_opponent_score", "three_week_team_roll_avg_expected_goals_conceded",
            "three_week_team_roll_avg_clean_sheets", "three_week_team_roll_avg_wins"]
    expected = {
        (1, 2): [2.0, 0.6, 0.0, 0.8, 1.0, 1.0], (1, 3): [1.5, 0.45, 0.5, 1.4, 0.5, 0.5],
        (1, 4): [1.0, 0.3, 0.667, 0.933, 0.333, 0.333], (1, 5): [1.333, 0.4, 0.667, 0.733, 0.333, 0.333],
        (1, 6): [1.0, 0.4, 0.333, 0.467, 0.667, 0.333], (1, 7): [1.333, 0.5, 0.667, 0.967, 0.667, 0.333],
        (2, 2): [0.0, 0.3, 2.0, 1.2, 0.0, 0.0], (2, 3): [0.5, 0.45, 1.5, 1.05, 0.0, 0.0],
        (2, 4): [0.667, 0.45, 1.0, 1.05, 0.0, 0.333], (2, 5): [0.667, 0.6, 1.333, 0.9, 0.0, 0.333],
        (2, 6): [0.333, None, 1.0, None, 0.0, 0.333], (2, 7): [0.667, None, 1.333, None, 0.0, 0.333],
    }
    for key, values in expected.items():
        want = [None if v is None else pytest.approx(v, abs=1e-9) for v in values]
        assert want == [rows[key][c] for c in cols], key
    assert all(rows[(t, 1)][c] is None for t in (1, 2) for c in cols)


def test_feature_spot_checks(spark):
    rows = {(r.player_id, r.gameweek_id): r for r in ModelSet(season(spark))["fct_ml_player_features"].collect()}
    r = rows[(10, 4)]
    assert r.player_gameweek_key == "c2d2bc9253a4f95a06464c302c552fe8"
    assert (r.opponent_defence_strength, r.team_attack_strength) == (1220, 1110)
    assert (r.team_roll_avg_xg, r.opponent_roll_avg_goals_conceded, r.opponent_roll_avg_xg) == (0.3, 1.0, 1.05)
    assert r.team_position_difference == -4
    late = rows[(10, 8)]
    rolling = ["three_week_players_roll_avg_points", "five_week_players_roll_avg_points", "total_games_played",
               "team_roll_avg_goals_scored", "team_roll_avg_xg", "team_roll_avg_clean_sheets",
               "team_roll_avg_wins_pct", "opponent_roll_avg_goals_conceded", "opponent_roll_avg_xg"]
    assert all(late[c] is None for c in rolling)


def test_later_fetch_replaces_earlier_values(spark):
    corrected = [_element(10, 1, 1, 9, 90, .5, .4, 1)]
    extra = [(10, START + timedelta(days=61), json.dumps({"history": corrected}), "u", "element-summary"),
             (10, START + timedelta(days=61), json.dumps({"history": corrected}), "u", "element-summary")]
    ms = ModelSet(season(spark, extra))
    assert ms["stg_player_history"].count() == 13
    rows = {(r.player_id, r.gameweek_id): r for r in ms["int_player_rolling_stats"].collect()}
    assert rows[(10, 2)].three_week_players_roll_avg_points == 9


def test_bodies_without_history_add_nothing(spark):
    extra = [(10, START, json.dumps({"history": []}), "u", "e"), (10, START, '{"detail": "Not found."}', "u", "e"),
             (10, START, None, "u", "e")]
    assert ModelSet(season(spark, extra))["stg_player_history"].count() == 13


def test_quoted_and_bare_numbers_agree(spark):
    body = '{"history": [{"element": 30, "round": 1, "fixture": 101, "expected_goals": "0.45"},' \
           ' {"element": 31, "round": 1, "fixture": 101, "expected_goals": 0.45}]}'
    ms = ModelSet(season(spark, [(30, START, body, "u", "e")]))
    got = {r.player_id: r.expected_goals for r in ms["stg_player_history"].where("player_id >= 30").collect()}
    assert got == {30: 0.45, 31: 0.45}


def test_non_numeric_value_fails_the_job(spark):
    body = '{"history": [{"element": 30, "round": 1, "minutes": "x"}]}'
    ms = ModelSet(season(spark, [(30, START, body, "u", "e")]))
    with pytest.raises(Exception):
        ms["stg_player_history"].collect()


def test_double_gameweek_keeps_later_match_and_multiplies_features(spark):
    # An extra finished match between the teams, later in gameweek 7, in player 10's payload.
    base = season(spark)
    extra_fixture = spark.createDataFrame(
        [(200, 7, START + timedelta(days=43), 2, 1, 1, 1, True)], schemas.FIXTURES)
    element = _element(10, 1, 7, 3, 90, .2, .3, 0)
    element.update({"fixture": 200, "was_home": False,
                    "kickoff_time": (START + timedelta(days=43)).strftime("%Y-%m-%dT%H:%M:%SZ")})
    first = PLAYERS[10]
    history = [_element(10, 1, g, *v) for g, *v in zip(first[1], *first[2:])] + [element]
    raw = base.raw_element_summary.where("id <> 10").unionByName(spark.createDataFrame(
        [(10, START + timedelta(days=60), json.dumps({"history": history}), "u", "element-summary")],
        schemas.RAW_ELEMENT_SUMMARY))
    ms = ModelSet(Sources(base.fixtures.unionByName(extra_fixture), base.gameweeks, base.players, base.teams, raw))
    kept = ms["stg_player_history"].where("player_id = 10 AND gameweek_id = 7").collect()
    assert [r.fixture_id for r in kept] == [200]
    assert ms["fct_team_fixtures"].count() == 18
    assert ms["fct_ml_player_features"].where("player_id = 10 AND gameweek_id = 7").count() == 4
