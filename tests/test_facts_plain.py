"""Facts over whole tables equal the same facts worked out row by row in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from pitchlake import jobs
from pitchlake.plans import marts
from season_tables import data_dir

FOLDERS = ["sf0.001", "odd"]


def _key(*parts) -> str:
    return hashlib.md5("-".join("_dbt_utils_surrogate_key_null_" if p is None else str(p) for p in parts).encode()).hexdigest()


def _plain_totals(history, fixtures) -> dict:
    """Sums per side of a match; only matches played in their planned gameweek count."""
    sides = {(f.fixture_id, f.gameweek_id): (f.team_a, f.team_h) for f in fixtures}
    rows = defaultdict(list)
    for h in history:
        if (h.fixture_id, h.gameweek_id) in sides:
            rows[sides[h.fixture_id, h.gameweek_id][h.was_home is True], h.gameweek_id, h.fixture_id].append(h)

    def total(group, measure):
        known = [h[measure] for h in group if h[measure] is not None]
        return pytest.approx(sum(known), abs=1e-6) if known else None

    return {key: [total(group, m) for m in marts.TEAM_TOTAL_MEASURES] for key, group in rows.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_team_totals_and_facts(spark, folder):
    source = data_dir(folder)
    ms = jobs.models(spark, source, share_history=True)
    expected = _plain_totals(ms["stg_player_history"].collect(), ms.sources.fixtures.collect())
    totals = {(r.team_id, r.gameweek_id, r.fixture_id): [r[m] for m in marts.TEAM_TOTAL_MEASURES]
              for r in jobs.team_fixture_totals(spark, source).collect()}
    assert len(expected) == len(totals) and all(expected[k] == v for k, v in totals.items())

    teams = {t.team_id: t for t in ms.sources.teams.collect()}
    facts = jobs.fct_team_fixtures(spark, source).collect()
    assert len(facts) == 2 * ms.sources.fixtures.count()
    for r in facts:
        sums = totals.get((r.team_id, r.gameweek_id, r.fixture_id), [None] * len(marts.TEAM_TOTAL_MEASURES))
        assert (r.team_fixture_key, r.assists, r.expected_goals_conceded) == (_key(r.team_id, r.gameweek_id), sums[2], sums[-1] and pytest.approx(sums[-1]))
        team = teams.get(r.team_id)
        assert (r.team_position, r.strength_attack_home) == ((team.position, team.strength_attack_home) if team else (None, None))


@pytest.mark.parametrize("folder", FOLDERS)
def test_player_facts(spark, folder):
    source = data_dir(folder)
    ms = jobs.models(spark, source)
    players = {p.player_id: p for p in ms.sources.players.collect()}
    teams = {t.team_id: t for t in ms.sources.teams.collect()}
    history = {(h.player_id, h.gameweek_id): h for h in ms["stg_player_history"].collect() if h.player_id in players}
    facts = jobs.fct_players_gameweek(spark, source).collect()
    assert len(facts) == len(history)
    for r in facts:
        h, own = history[r.player_id, r.gameweek_id], players[r.player_id].team_id
        here, there = ("home", "away") if h.was_home else ("away", "home")
        assert r.player_gameweek_key == _key(r.player_id, r.gameweek_id)
        assert (r.web_name, r.team_id) == (players[r.player_id].web_name, own)
        assert r.opponent_defence_strength == (teams[h.opponent_team_id][f"strength_defence_{there}"] if h.opponent_team_id in teams else None)
        assert r.team_attack_strength == (teams[own][f"strength_attack_{here}"] if own in teams else None)
        shared = [c for c in marts.PLAYER_GAMEWEEK_COLUMNS if c in h.__fields__]
        assert [r[c] for c in shared] == [h[c] for c in shared]
