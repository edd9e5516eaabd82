"""All models of one build, wired by their lineage.

A :class:`ModelSet` hands out lazy DataFrames by model name; nothing runs
until an action. A full build replaces a model with the table it wrote
(:meth:`ModelSet.replace`) so later models read the stored result instead of
recomputing it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.scalar import datetime_now_utc
from pitchlake.operators import join_inner_lookup
from pitchlake.plans import features, marts, rolling, staging
from pitchlake.session import work_root
from pitchlake.sources import Sources

# Models in dependency order; each only reads models listed before it.
STAGING_MODELS = ["stg_fixtures", "stg_gameweeks", "stg_players", "stg_teams", "stg_player_history"]
MART_MODELS = [
    "dim_positions", "dim_teams", "dim_players", "dim_fixtures", "fct_players_gameweek",
    "fct_team_fixtures", "int_player_rolling_stats", "int_team_rolling_stats", "fct_ml_player_features",
]
MODEL_ORDER = STAGING_MODELS + MART_MODELS


class ModelSet:
    """Lazy models over one set of sources and one build time.

    With ``share_history`` the deduplicated player history is checkpointed
    to the shared checkpoint folder the first time a model needs it. Use it
    when one query reads the history from several branches (the feature
    table reads it four times): the JSON is then parsed once, and the
    checkpoint also cuts the lineage, so a lost executor does not force a
    re-parse of the raw payloads.
    """

    def __init__(self, sources: Sources, as_of: datetime | None = None, share_history: bool = False):
        self.sources = sources
        self.as_of = as_of or datetime_now_utc()
        self.share_history = share_history
        self._built: dict[str, DataFrame] = {}
        self._stored: set[str] = set()
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "stg_fixtures": lambda: staging.stg_fixtures(sources.fixtures),
            "stg_gameweeks": lambda: staging.stg_gameweeks(sources.gameweeks),
            "stg_players": lambda: staging.stg_players(sources.players),
            "stg_teams": lambda: staging.stg_teams(sources.teams),
            "stg_player_history": self._history,
            "dim_positions": lambda: marts.dim_positions(SparkSession.active()),
            "dim_teams": lambda: marts.dim_teams(self["stg_teams"]),
            "dim_players": lambda: marts.dim_players(self["stg_players"]),
            "dim_fixtures": lambda: marts.dim_fixtures(self["stg_fixtures"], self["dim_teams"]),
            "fct_players_gameweek": lambda: marts.fct_players_gameweek(
                self["stg_player_history"], self["dim_players"], self["dim_teams"], self.as_of),
            "fixture_sides": lambda: marts.fixture_sides(self["stg_fixtures"]),
            "team_fixture_totals": lambda: marts.team_fixture_totals(self["stg_player_history"], self["stg_fixtures"]),
            "fct_team_fixtures": lambda: marts.fct_team_fixtures(
                self["fixture_sides"], self["team_fixture_totals"], self["dim_teams"]),
            "int_player_rolling_stats": lambda: rolling.int_player_rolling_stats(self._played(), self["stg_gameweeks"]),
            "int_team_rolling_stats": lambda: rolling.int_team_rolling_stats(self["fct_team_fixtures"]),
            "fct_ml_player_features": lambda: features.fct_ml_player_features(
                self["fct_players_gameweek"], self["int_player_rolling_stats"],
                self["int_team_rolling_stats"], self["dim_teams"]),
        }

    def _history(self) -> DataFrame:
        history = staging.stg_player_history(self.sources.raw_element_summary)
        if self.share_history:
            work_root(history.sparkSession)
            history = history.checkpoint(eager=True)
        return history

    def _played(self) -> DataFrame:
        """Gameweeks of known players: the stored player facts, or the history without the facts' team attributes."""
        if "fct_players_gameweek" in self._stored:
            return self["fct_players_gameweek"]
        return join_inner_lookup(self["stg_player_history"], self["dim_players"], "player_id", [])

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (e.g. a stored table) as model ``name`` from now on."""
        self._built[name] = df
        self._stored.add(name)

    def names(self) -> list[str]:
        return list(self._builders)
