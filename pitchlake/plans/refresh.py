"""Incremental refresh: apply newly landed payloads to stored models.

Models that depend on payloads are stored bucketed: player models by a hash
of ``player_id``, team models by a hash of ``team_id``. A refresh

1. merges the new history candidates into the touched player buckets (in
   memory, checkpointed) and diffs them against the stored history to find
   the changed (player, gameweek) keys and the teams those rows are credited
   to, before and after;
2. rewrites, bucket by bucket, the player facts and form of the touched
   players, the team totals, facts and form of the affected teams, and the
   feature rows of every player who is touched or meets an affected team;
3. writes the merged history last.

Every step reads stored tables plus the in-memory merge, so a run that
stops part-way is simply run again with the same batch: it recomputes the
same content. Feature rows outside the rewritten buckets keep their files;
rows inside them that did not change keep their values, build time included.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.functions import datetime_now_utc, pick_by_flag
from pitchlake.plans import features, marts, rolling, staging
from pitchlake.plans.incremental import payload_candidates
from pitchlake.plans.modelset import ModelSet
from pitchlake.session import work_root
from pitchlake.sources import Sources, current_table, materialize_table, partitioned
from pitchlake.sources.partitioned import BUCKET, bucket_count

PLAYER_TABLES = ["stg_player_history", "fct_players_gameweek", "int_player_rolling_stats", "fct_ml_player_features"]
TEAM_TABLES = ["team_fixture_totals", "fct_team_fixtures", "int_team_rolling_stats"]
STATIC_TABLES = ["dim_positions", "dim_teams", "dim_players", "dim_fixtures"]
PLAYER_KEY = ["player_id", "gameweek_id"]


class BucketedWarehouse:
    """Locations of the stored models under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = bucket_count(spark, self.path("stg_player_history"), buckets)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        if name in STATIC_TABLES:
            return current_table(self.spark, self.path(name))
        return partitioned.read_table(self.spark, self.path(name))

    def read_buckets(self, name: str, buckets: list[int]) -> DataFrame:
        return self.read(name).where(F.col(BUCKET).isin(buckets))

    def model(self, name: str) -> DataFrame:
        """A stored model without its bucket column."""
        return partitioned.without_bucket(self.read(name))


def _key_of(name: str) -> str:
    return "team_id" if name in TEAM_TABLES else "player_id"


def build_bucketed(sources: Sources, warehouse: BucketedWarehouse, as_of: datetime | None = None) -> None:
    """Full build of every model into ``warehouse``, payload-dependent ones bucketed."""
    models = ModelSet(sources, as_of=as_of, share_history=True)
    for name in STATIC_TABLES:
        models.replace(name, materialize_table(models[name], warehouse.path(name)))
    for name in ["stg_player_history", "team_fixture_totals", "fct_players_gameweek", "fct_team_fixtures",
                 "int_player_rolling_stats", "int_team_rolling_stats", "fct_ml_player_features"]:
        stored = partitioned.with_bucket(models[name], _key_of(name), warehouse.buckets)
        partitioned.write_table(stored, warehouse.path(name), warehouse.buckets)
        models.replace(name, warehouse.model(name))


def _with_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on :data:`PLAYER_KEY` in which NULL equals NULL."""
    named = keys.select(*[F.col(c).alias(f"key_{c}") for c in PLAYER_KEY])
    return df.join(named, [F.col(c).eqNullSafe(F.col(f"key_{c}")) for c in PLAYER_KEY], how)


def _credited_teams(rows: DataFrame, stg_fixtures: DataFrame) -> DataFrame:
    fx = stg_fixtures.select("fixture_id", "gameweek_id", "home_team_id", "away_team_id")
    return rows.join(fx, ["fixture_id", "gameweek_id"]).select(
        pick_by_flag("was_home", "home_team_id", "away_team_id").alias("team_id")).distinct()


def _buckets(df: DataFrame, key: str, buckets: int) -> list[int]:
    """Distinct buckets of ``key`` in ``df`` (at most the bucket count)."""
    return sorted(r[0] for r in df.select(partitioned.bucket_of(key, buckets).alias("b")).distinct().collect())


def refresh(sources: Sources, warehouse: BucketedWarehouse, new_payloads: DataFrame,
            as_of: datetime | None = None) -> DataFrame:
    """Apply ``new_payloads`` to the stored models; returns the feature table.

    ``sources`` supplies the static tables (fixtures, gameweeks, players,
    teams); its payload table is not read.
    """
    spark, n = warehouse.spark, warehouse.buckets
    work_root(spark)
    as_of = as_of or datetime_now_utc()
    stg_fixtures = staging.stg_fixtures(sources.fixtures)
    stg_gameweeks = staging.stg_gameweeks(sources.gameweeks)
    dim_teams = warehouse.read("dim_teams")
    dim_players = warehouse.read("dim_players")

    # 1. Merge the candidates into the touched player buckets and diff with the stored history.
    cands = payload_candidates(new_payloads).checkpoint(eager=True)
    touched = _buckets(cands, "player_id", n)
    if not touched:
        return warehouse.model("fct_ml_player_features")
    old_hist = partitioned.without_bucket(warehouse.read_buckets("stg_player_history", touched)) \
        .select(*schemas.HISTORY_COLUMNS)
    new_hist = staging.dedupe_history(old_hist.unionByName(cands.select(*schemas.HISTORY_COLUMNS))) \
        .checkpoint(eager=True)
    added = new_hist.exceptAll(old_hist)
    removed = old_hist.exceptAll(new_hist)
    changed_keys = added.select(*PLAYER_KEY).distinct().checkpoint(eager=True)
    teams_hit = _credited_teams(added.unionByName(removed), stg_fixtures).checkpoint(eager=True)
    history_now = partitioned.without_bucket(
        warehouse.read("stg_player_history").where(~F.col(BUCKET).isin(touched))).unionByName(new_hist)

    # 2a. Player facts and form of the touched buckets; unchanged fact rows keep their build time.
    recomputed = marts.fct_players_gameweek(new_hist, dim_players, dim_teams, as_of)
    kept = partitioned.without_bucket(warehouse.read_buckets("fct_players_gameweek", touched)) \
        .transform(_with_keys, changed_keys, "left_anti")
    fct_players = _with_keys(recomputed, changed_keys, "left_semi").unionByName(kept)
    partitioned.replace_buckets(partitioned.with_bucket(fct_players, "player_id", n),
                                warehouse.path("fct_players_gameweek"), n, touched)
    fct_players_touched = partitioned.without_bucket(warehouse.read_buckets("fct_players_gameweek", touched))
    form = rolling.int_player_rolling_stats(fct_players_touched, stg_gameweeks)
    partitioned.replace_buckets(partitioned.with_bucket(form, "player_id", n),
                                warehouse.path("int_player_rolling_stats"), n, touched)

    # 2b. Team totals, facts and form of the affected teams.
    team_buckets = _buckets(teams_hit, "team_id", n)
    if team_buckets:
        in_teams = partitioned.bucket_of("team_id", n).isin(team_buckets)
        # Only matches with a changed row are summed again, from all their rows: unlike adding differences to
        # stored sums, this gives the same result when a stopped run is repeated.
        match = ["fixture_id", "gameweek_id"]
        changed_matches = added.unionByName(removed).select(*match).distinct().checkpoint(eager=True)
        kept_totals = partitioned.without_bucket(warehouse.read_buckets("team_fixture_totals", team_buckets)) \
            .join(changed_matches, match, "left_anti")
        totals = marts.team_fixture_totals(history_now.join(changed_matches, match, "left_semi"), stg_fixtures).where(in_teams)
        totals = totals.unionByName(kept_totals)
        partitioned.replace_buckets(partitioned.with_bucket(totals, "team_id", n),
                                    warehouse.path("team_fixture_totals"), n, team_buckets)
        sides = marts.fixture_sides(stg_fixtures).where(in_teams)
        totals_now = partitioned.without_bucket(warehouse.read_buckets("team_fixture_totals", team_buckets))
        team_facts = marts.fct_team_fixtures(sides, totals_now, dim_teams)
        partitioned.replace_buckets(partitioned.with_bucket(team_facts, "team_id", n),
                                    warehouse.path("fct_team_fixtures"), n, team_buckets)
        team_form = rolling.int_team_rolling_stats(
            partitioned.without_bucket(warehouse.read_buckets("fct_team_fixtures", team_buckets)))
        partitioned.replace_buckets(partitioned.with_bucket(team_form, "team_id", n),
                                    warehouse.path("int_team_rolling_stats"), n, team_buckets)

    # 2c. Feature rows of touched players and of players meeting an affected team.
    fct_all = warehouse.model("fct_players_gameweek")
    meets = fct_all.join(teams_hit, "team_id", "left_semi").select("player_id").unionByName(
        fct_all.join(teams_hit.select(F.col("team_id").alias("opponent_team_id")), "opponent_team_id",
                     "left_semi").select("player_id"))
    feature_buckets = sorted(set(touched) | set(_buckets(meets, "player_id", n)))
    feats = features.fct_ml_player_features(
        partitioned.without_bucket(warehouse.read_buckets("fct_players_gameweek", feature_buckets)),
        partitioned.without_bucket(warehouse.read_buckets("int_player_rolling_stats", feature_buckets)),
        warehouse.model("int_team_rolling_stats"), dim_teams)
    partitioned.replace_buckets(partitioned.with_bucket(feats, "player_id", n),
                                warehouse.path("fct_ml_player_features"), n, feature_buckets)

    # 3. The merged history, last.
    partitioned.replace_buckets(partitioned.with_bucket(new_hist, "player_id", n),
                                warehouse.path("stg_player_history"), n, touched)
    return warehouse.model("fct_ml_player_features")
