"""Testing the points model on past gameweeks, each seen from its own deadline.

Every finished gameweek is predicted from the payloads fetched up to its deadline,
with a model fitted to what was labelled by then. All gameweeks are worked out
together: history versions say which values each deadline saw, and the models come
from sums over the training rows, one small linear system per gameweek.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions import rank_difference
from pitchlake.ml.points import FEATURES, REG_PARAM
from pitchlake.operators import join_inner_lookup, join_role_lookup, latest_per_key
from pitchlake.plans import marts, staging
from pitchlake.plans.staging import HISTORY_KEY
from pitchlake.plans.versions import player_history_versions
from pitchlake.session import work_root
from pitchlake.sources import Sources

# What the features and labels are made of.
_SEEN = ["opponent_team_id", "was_home", "value", "total_points", "minutes_played"]


def points_by_now(versions: DataFrame, sources: Sources) -> DataFrame:
    """Each player's points per gameweek over all payloads, as ``actual_points``.

    They are those of the current versions, which spares parsing every payload
    again. Only payloads without a fetch time are not in the versions; they count
    as newest.
    """
    undated = staging.stg_player_history(sources.raw_element_summary.where("ingestion_timestamp is null"))
    shown = versions.where("valid_to is null").select(*HISTORY_KEY, "total_points", F.col("valid_from").alias("ingestion_at")) \
        .unionByName(undated.select(*HISTORY_KEY, "total_points", "ingestion_at"))
    return latest_per_key(shown, HISTORY_KEY, [("ingestion_at", True)]).select(*HISTORY_KEY, F.col("total_points").alias("actual_points"))


def features_at_deadlines(versions: DataFrame, sources: Sources) -> DataFrame:
    """The feature rows that each finished gameweek's deadline saw, with their label where it was known.

    ``versions`` are those of the player history. ``target`` is the gameweek whose
    deadline it is; exactly the gameweeks before it count as finished. ``label``
    is the points of the player's next gameweek.
    """
    calendar = sources.gameweeks.select("gameweek_id")
    deadlines = sources.gameweeks.where("finished").agg(
        F.collect_list(F.struct(F.col("gameweek_id").alias("target"), "deadline_time"))).scalar()
    seen = versions.withColumn("at", F.explode(deadlines)).where("valid_from <= at.deadline_time") \
        .where("valid_to is null or valid_to > at.deadline_time").select("at.target", "player_id", "gameweek_id", *_SEEN)
    dim_teams = marts.dim_teams(staging.stg_teams(sources.teams))
    facts = marts.with_difficulty(join_inner_lookup(seen, sources.players, "player_id", ["team_id"]), dim_teams)
    facts = join_role_lookup(facts, dim_teams, "team_id", {
        "team_id": {"team_position": "own_position"}, "opponent_team_id": {"team_position": "opponent_position"}})
    dated = facts.join(calendar.withColumn("known", F.lit(True)), "gameweek_id", "left") \
        .withColumn("done", F.coalesce(F.col("known") & (F.col("gameweek_id") < F.col("target")), F.lit(False)))

    season = Window.partitionBy("target", "player_id")
    form = Window.partitionBy("target", "player_id", "done").orderBy("gameweek_id")
    points = F.coalesce("total_points", F.lit(0))
    following = season.orderBy("gameweek_id")

    def when_done(value):
        return F.when(F.col("done"), value)

    played = F.count(F.when(F.col("minutes_played") > 0, 1)).over(form.rowsBetween(Window.unboundedPreceding, -1))
    labelled = (F.lead("gameweek_id").over(following) == F.col("gameweek_id") + 1) & F.lead("done").over(following)
    return dated.withColumns({
        "three_week_players_roll_avg_points": when_done(F.avg(points).over(form.rowsBetween(-3, -1))),
        "five_week_players_roll_avg_points": when_done(F.avg(points).over(form.rowsBetween(-5, -1))),
        "total_games_played": when_done(played),
        "team_position_difference": rank_difference("own_position", "opponent_position"),
        "label": F.when(labelled, F.lead("total_points").over(following)),
    }).select("target", "player_id", "team_id", "gameweek_id", "label", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def _models(rows: DataFrame) -> DataFrame:
    """One ridge regression per target over its labelled rows: target, training_rows, baseline_points, means and weights.

    NULL features are filled with their mean. The result has one row per gameweek
    of the calendar, so the driver solves its systems.
    """
    labelled = rows.where("label is not null")
    means = labelled.groupBy("target").agg(F.count("*").alias("n"), F.avg("label").alias("mean_label"),
                                           *[F.avg(c).alias(f"mean_{c}") for c in FEATURES])
    off = [F.coalesce(F.col(c) - F.col(f"mean_{c}"), F.lit(0.0)) for c in FEATURES] + [F.col("label") - F.col("mean_label")]
    products = [F.avg(a * b).alias(f"p{i}_{j}") for i, a in enumerate(off) for j, b in enumerate(off) if j <= i]
    fitted = []
    for r in labelled.join(F.broadcast(means), "target").groupBy("target", *means.columns[1:]).agg(*products).collect():
        size = len(off)
        cov = np.array([[r[f"p{max(i, j)}_{min(i, j)}"] for j in range(size)] for i in range(size)])
        spread = np.sqrt(np.diag(cov))
        used = np.flatnonzero(spread[:-1] > 0) if spread[-1] > 0 else np.zeros(0, int)
        scaled = cov[np.ix_(used, used)] / np.outer(spread[used], spread[used]) + REG_PARAM / max(spread[-1], 1e-300) * np.eye(len(used))
        weights = np.zeros(size - 1)
        weights[used] = np.linalg.solve(scaled, cov[used, -1] / spread[used]) / spread[used]
        fitted.append((r.target, r.n, float(r.mean_label), [r[f"mean_{c}"] or 0.0 for c in FEATURES], weights.tolist()))
    return rows.sparkSession.createDataFrame(
        fitted, "target long, training_rows long, baseline_points double, means array<double>, weights array<double>")


def prediction_backtest(sources: Sources) -> DataFrame:
    """Predicted and real points of every finished gameweek and player: one row for each whose team had a fixture in it.

    A player without an earlier row known at the deadline is left out, and so is
    a gameweek before which nothing was labelled. ``baseline_points`` is the mean
    label of the ``training_rows``.
    """
    work_root(sources.gameweeks.sparkSession)
    versions = player_history_versions(sources.raw_element_summary, _SEEN).where("gameweek_id is not null").checkpoint(eager=True)
    rows = features_at_deadlines(versions, sources).checkpoint(eager=True)
    newest = latest_per_key(rows.where(F.col("gameweek_id") < F.col("target")).drop("label"), ["target", "player_id"], [("gameweek_id", False)])
    playing = sources.fixtures.select(F.col("gameweek_id").alias("target"), F.explode(F.array("team_h", "team_a")).alias("team_id")).distinct()
    filled = [F.coalesce(F.col(c) - F.get("means", F.lit(i)), F.lit(0.0)) * F.get("weights", F.lit(i)) for i, c in enumerate(FEATURES)]
    return newest.drop("gameweek_id").join(playing, ["target", "team_id"], "left_semi").join(F.broadcast(_models(rows)), "target").select(
        F.col("target").alias("gameweek_id"), "player_id", sum(filled, F.col("baseline_points")).alias("predicted_points"),
        "baseline_points", "training_rows").join(points_by_now(versions, sources), HISTORY_KEY, "left") \
        .select("gameweek_id", "player_id", "predicted_points", "actual_points", "baseline_points", "training_rows")
