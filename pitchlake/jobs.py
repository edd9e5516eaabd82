"""Runnable jobs: each takes a session and the folder holding the five raw
tables (``<folder>/<name>.parquet``) and returns its result DataFrame.

These are the entry points a scheduler or notebook calls; the work itself
lives in :mod:`pitchlake.plans` and friends.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.scalar import datetime_now_utc
from pitchlake import schemas
from pitchlake.ml import backtest, points
from pitchlake.plans import analytics, build, incremental, refresh, staging, versions
from pitchlake.plans.modelset import MODEL_ORDER, ModelSet
from pitchlake.quality import quarantine, report, reports
from pitchlake.session import fresh_location, work_root
from pitchlake.sources import materialize_table, materialize_view, payload_scan as scan_payloads, read_sources
from pitchlake.sources.tables import source_location


def models(spark: SparkSession, source_dir: str, share_history: bool = False) -> ModelSet:
    """Lazy models over the raw tables in ``source_dir``."""
    return ModelSet(read_sources(spark, source_dir), share_history=share_history)


def output_root(spark: SparkSession, source_dir: str) -> str:
    """The folder for tables built from ``source_dir``; every source folder has one of its own."""
    return f"{work_root(spark)}/tables-{hashlib.md5(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def stg_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixtures in home / away terms."""
    return models(spark, source_dir)["stg_fixtures"]


def stg_gameweeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gameweek calendar with missing summary figures as 0."""
    return models(spark, source_dir)["stg_gameweeks"]


def stg_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player snapshot with price in units and decoded status."""
    return models(spark, source_dir)["stg_players"]


def stg_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team snapshot with standings and strengths."""
    return models(spark, source_dir)["stg_teams"]


def stg_player_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-match player history, newest fetch per player and gameweek."""
    return models(spark, source_dir)["stg_player_history"]


def payload_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw payload table with its declared types (a VARIANT body is read back as JSON text)."""
    return scan_payloads(spark, source_location(source_dir, "raw_element_summary"))


def player_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player with the name of their position from the literal position lookup."""
    ms = models(spark, source_dir)
    positions = F.broadcast(ms["dim_positions"])
    return ms.sources.players.select("player_id", "position_id").join(positions, "position_id", "left") \
        .select("player_id", "position_id", "position_name")


def staging_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the player history as the session view ``stg_player_history`` and read the view."""
    return materialize_view(models(spark, source_dir)["stg_player_history"], "stg_player_history")


def history_elements_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every history element of every fetch, typed, without deduplication."""
    return staging.history_elements_all(read_sources(spark, source_dir).raw_element_summary)


def player_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each player's gameweek record, with the period in which it was current."""
    return versions.player_history_versions(read_sources(spark, source_dir).raw_element_summary)


def latest_payload_per_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest raw payload per requested player id."""
    return staging.latest_payload_per_player(read_sources(spark, source_dir).raw_element_summary)


def dim_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team dimension."""
    return models(spark, source_dir)["dim_teams"]


def dim_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player dimension."""
    return models(spark, source_dir)["dim_players"]


def dim_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixture dimension with team names."""
    return models(spark, source_dir)["dim_fixtures"]


def fct_players_gameweek(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player performance per gameweek with fixture difficulty."""
    return models(spark, source_dir)["fct_players_gameweek"]


def fixture_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sides of every fixture."""
    return models(spark, source_dir)["fixture_sides"]


def team_fixture_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player statistics summed per team and fixture."""
    return models(spark, source_dir)["team_fixture_totals"]


def fct_team_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team-fixture fact."""
    return models(spark, source_dir)["fct_team_fixtures"]


def int_player_rolling_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player form going into each finished gameweek."""
    return models(spark, source_dir)["int_player_rolling_stats"]


def int_team_rolling_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team three-match form before each finished fixture."""
    return models(spark, source_dir)["int_team_rolling_stats"]


def fct_ml_player_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table, written by full replacement and read back."""
    features = models(spark, source_dir, share_history=True)["fct_ml_player_features"]
    return materialize_table(features, f"{output_root(spark, source_dir)}/features")


# Data quality


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All declared tests over sources and models: one row per test with failures and status.

    The models are built and stored first, as a test run follows a build,
    so every test reads a stored table instead of recomputing its model.
    """
    sources = read_sources(spark, source_dir)
    built = build.full_rebuild(sources, fresh_location(spark, "warehouse"))
    tables = {name: df for name, df in sources.items()}
    tables.update({name: built[name] for name in MODEL_ORDER})
    return report.quality_report(tables)


def source_freshness(spark: SparkSession, source_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Age of the newest load of each source graded pass / warn / error (default: now)."""
    sources = read_sources(spark, source_dir)
    files = spark.read.parquet(source_location(source_dir, "fixtures")).select(
        F.col("_metadata.file_modification_time").alias("modified"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    loaded = files.select(F.timestamp_add("MICROSECOND", F.unix_micros("modified"), epoch).alias("loaded_at"))
    return reports.source_freshness_report(sources, as_of or datetime_now_utc(), loaded)


def source_not_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of declared not-null raw columns."""
    return reports.source_not_null_report(read_sources(spark, source_dir))


def source_unique_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of declared raw keys."""
    return reports.source_unique_report(read_sources(spark, source_dir))


def team_fixture_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team and gameweek pairs that repeat in the team-fixture fact."""
    return reports.team_fixture_grain_check(models(spark, source_dir)["fixture_sides"])


def double_gameweek_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player gameweeks where deduplication drops a second fixture."""
    raw = read_sources(spark, source_dir).raw_element_summary
    return reports.double_gameweek_losses(staging.history_elements(raw))


def gameweek_flag_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar and fixture flags holding values other than true or false."""
    sources = read_sources(spark, source_dir)
    return reports.gameweek_flag_values(sources.gameweeks, sources.fixtures)


def player_reference_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players with an unknown position or team."""
    sources = read_sources(spark, source_dir)
    return reports.player_reference_orphans(sources.players, sources.teams)


def fixture_team_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixture sides naming an unknown team."""
    sources = read_sources(spark, source_dir)
    return reports.fixture_team_orphans(sources.fixtures, sources.teams)


def history_gameweek_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """History gameweeks missing from the calendar."""
    ms = models(spark, source_dir)
    return reports.history_gameweek_orphans(ms["stg_player_history"], ms.sources.gameweeks)


def feature_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-range values in the rolling and feature tables."""
    ms = models(spark, source_dir, share_history=True)
    names = ["fct_ml_player_features", "int_player_rolling_stats", "int_team_rolling_stats"]
    return reports.feature_range_check({n: ms[n] for n in names})


def unscheduled_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches without a gameweek."""
    return reports.unscheduled_fixtures(models(spark, source_dir)["stg_fixtures"])


def player_cost_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players with a negative price."""
    return reports.player_cost_check(models(spark, source_dir)["stg_players"])


# Season analytics


def gameweek_top_scorers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k highest-scoring players of every gameweek."""
    return analytics.gameweek_top_scorers(models(spark, source_dir)["fct_players_gameweek"], k)


def position_form_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form per gameweek, position and price band."""
    ms = models(spark, source_dir, share_history=True)
    return analytics.position_form_report(ms["int_player_rolling_stats"], ms["stg_player_history"], ms.sources.players)


def transfer_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfer volume per gameweek and the most transferred-in player."""
    return analytics.transfer_trends(models(spark, source_dir)["stg_player_history"])


def player_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season totals and scoring rate per player."""
    return analytics.player_season_summary(models(spark, source_dir)["stg_player_history"])


def expected_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals and assists against expected values per player."""
    return analytics.expected_vs_actual(models(spark, source_dir)["stg_player_history"])


def home_away_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring and conceding per team at home and away."""
    return analytics.home_away_split(read_sources(spark, source_dir).fixtures)


def points_percentiles_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of match points per position."""
    ms = models(spark, source_dir)
    return analytics.points_percentiles_by_position(ms["fct_players_gameweek"], ms.sources.players)


def approx_distinct_fetched_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct players fetched per day beside the exact payload count."""
    return analytics.approx_distinct_fetched_players(read_sources(spark, source_dir).raw_element_summary)


def player_points_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported season totals against sums over per-match history."""
    ms = models(spark, source_dir)
    return analytics.player_points_reconciliation(ms.sources.players, ms["stg_player_history"])


def fixture_score_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished fixture scores against the scores in player history."""
    ms = models(spark, source_dir)
    return analytics.fixture_score_reconciliation(ms.sources.fixtures, ms["stg_player_history"])


def results_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """League table from finished fixtures beside the published points."""
    sources = read_sources(spark, source_dir)
    return analytics.results_table(sources.fixtures, sources.teams)


def schedule_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blank and double gameweeks per team, and fixtures without a gameweek."""
    sources = read_sources(spark, source_dir)
    return analytics.schedule_anomalies(sources.fixtures, sources.teams, sources.gameweeks)


def upcoming_fixture_difficulty(spark: SparkSession, source_dir: str, as_of: datetime | None = None,
                                n: int = 5) -> DataFrame:
    """Opponent strength over each team's next n fixtures (default as of the league snapshot's load time)."""
    sources = read_sources(spark, source_dir)
    cutoff = as_of if as_of is not None else analytics.snapshot_time(sources.teams)
    return analytics.upcoming_fixture_difficulty(sources.fixtures, sources.teams, cutoff, n)


def player_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price moves between consecutive gameweeks of each player."""
    return analytics.player_price_changes(models(spark, source_dir)["stg_player_history"])


def payload_duplicates_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated raw payload rows and their counts."""
    return analytics.payload_duplicates_report(read_sources(spark, source_dir).raw_element_summary)


def payload_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player matches whose points changed between fetches."""
    raw = read_sources(spark, source_dir).raw_element_summary
    return analytics.payload_corrections(staging.history_elements(raw))


def player_gameweek_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished gameweeks missing inside each player's history span."""
    ms = models(spark, source_dir)
    return analytics.player_gameweek_gaps(ms["stg_player_history"], ms.sources.gameweeks)


def transferred_player_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows played for a team other than the player's current one."""
    ms = models(spark, source_dir)
    return analytics.transferred_player_rows(ms["stg_player_history"], ms.sources.fixtures, ms.sources.players)


# Builds and loads


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every model from the raw tables and replace all stored outputs; returns the feature table."""
    sources = read_sources(spark, source_dir)
    return build.full_rebuild(sources, f"{output_root(spark, source_dir)}/warehouse")["fct_ml_player_features"]


def typed_source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the five raw sources by name with declared schemas and write typed tables."""
    locations = {name: source_location(source_dir, name) for name in schemas.SOURCES}
    return build.typed_source_load(spark, locations, fresh_location(spark, "typed"))


# Points prediction


def _training(spark: SparkSession, source_dir: str, cutoff: int = 24) -> tuple[ModelSet, DataFrame]:
    ms = models(spark, source_dir, share_history=True)
    training = points.training_set(ms["fct_ml_player_features"], ms["fct_players_gameweek"], ms["stg_gameweeks"],
                                   cutoff)
    work_root(spark)
    return ms, training.checkpoint(eager=True)


def training_set(spark: SparkSession, source_dir: str, cutoff: int = 24) -> DataFrame:
    """Feature rows labelled with next-gameweek points, split train / test at ``cutoff``."""
    ms = models(spark, source_dir, share_history=True)
    return points.training_set(ms["fct_ml_player_features"], ms["fct_players_gameweek"], ms["stg_gameweeks"],
                               cutoff)


def predict_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on the train split, store the model, predict the test split."""
    _, training = _training(spark, source_dir)
    return points.predict_points(training, fresh_location(spark, "points-model"))


def predict_next_gameweek(spark: SparkSession, source_dir: str, model_location: str | None = None) -> DataFrame:
    """Predicted points of every player in the coming gameweek.

    Uses the model kept at ``model_location``; without one, a model is fitted and kept first.
    """
    ms, training = _training(spark, source_dir)
    rows = points.next_gameweek_rows(ms["fct_ml_player_features"], ms.sources.players, ms["stg_fixtures"], ms["stg_gameweeks"]) \
        .checkpoint(eager=True)
    if rows.isEmpty():
        return rows.select("player_id", "gameweek_id", "features_gameweek_id", F.lit(None).cast("double").alias("predicted_points"))
    if model_location is None:
        model_location = fresh_location(spark, "points-model")
        points.fit_points_model(training).write().save(model_location)
    return points.predict_next_gameweek(rows, model_location)


def prediction_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions of every finished gameweek from what was known at its deadline, beside the points scored."""
    return backtest.prediction_backtest(read_sources(spark, source_dir))


def prediction_error_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test-split RMSE and MAE beside the mean-label baseline."""
    _, training = _training(spark, source_dir)
    return points.prediction_error_report(points.predict_points(training), training)


def squad_candidates(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top predicted players per gameweek and position."""
    ms, training = _training(spark, source_dir)
    return points.squad_candidates(points.predict_points(training), training, ms.sources.players, k)


# Ingestion


def payload_parse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw rows staging cannot use, with a reason, to a quarantine table and count them."""
    raw = read_sources(spark, source_dir).raw_element_summary
    _, failing = quarantine.split_payloads(raw)
    location = fresh_location(spark, "payload-quarantine")
    failing.write.mode("overwrite").parquet(location)
    return quarantine.payload_parse_quarantine(spark.read.parquet(location))


def _midpoint_cutoff(raw: DataFrame) -> datetime:
    """A default cutoff halfway between the first and last fetch (one small aggregate)."""
    first, last = raw.agg(F.min("ingestion_timestamp"), F.max("ingestion_timestamp")).first()
    return first + (last - first) / 2


def player_history_merge(spark: SparkSession, source_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """History built from rows up to ``cutoff`` with the later rows merged in as one batch."""
    raw = read_sources(spark, source_dir).raw_element_summary
    cut = cutoff or _midpoint_cutoff(raw)
    return incremental.player_history_merge(spark, raw, cut, fresh_location(spark, "history-merge"))


def incremental_feature_refresh(spark: SparkSession, source_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Build every model from payloads up to ``cutoff``, then apply the later payloads in place."""
    sources = read_sources(spark, source_dir)
    raw = sources.raw_element_summary
    before, after = incremental.split_at(raw, cutoff or _midpoint_cutoff(raw))
    warehouse = refresh.BucketedWarehouse(spark, fresh_location(spark, "refresh-warehouse"))
    refresh.build_bucketed(sources.with_payloads(before), warehouse)
    return refresh.refresh(sources, warehouse, after)
