"""Season analytics over the staging models and star schema.

Every query is a grouping, window or join over whole tables. Windows are
partitioned by player or team (bounded by the season's 38 gameweeks) or
carry a top-k limit that Spark applies inside each map task before the
shuffle; groupings aggregate partially before shuffling.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions import pick_by_flag
from pitchlake.operators import previous_value


def _ts(value: datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def gameweek_top_scorers(fct_players_gameweek: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring players of every gameweek (points desc, NULL last, then player id)."""
    w = Window.partitionBy("gameweek_id").orderBy(F.col("total_points").desc_nulls_last(),
                                                  F.col("player_id").asc_nulls_last())
    ranked = fct_players_gameweek.select("gameweek_id", "player_id", "web_name", "team_id", "total_points",
                                         F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "gameweek_id", F.col("rank").cast("bigint"), "player_id", "web_name", "team_id", "total_points")


def transfer_trends(stg_player_history: DataFrame) -> DataFrame:
    """Transfer volume per gameweek and its most transferred-in player (ties to the lower id)."""
    best = F.max(F.when(F.col("transfers_in").isNotNull(),
                        F.struct(F.col("transfers_in").alias("t"), (-F.col("player_id")).alias("neg_id"))))
    agg = stg_player_history.groupBy("gameweek_id").agg(
        F.count(F.lit(1)).alias("players"), F.sum("transfers_in").alias("transfers_in"),
        F.sum("transfers_out").alias("transfers_out"), best.alias("_best"))
    return agg.select("gameweek_id", "players", "transfers_in", "transfers_out",
                      (-F.col("_best.neg_id")).alias("top_player_id"), F.col("_best.t").alias("top_transfers_in"))


def player_season_summary(stg_player_history: DataFrame) -> DataFrame:
    """Season totals and points per 90 minutes per player."""
    agg = stg_player_history.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("gameweeks"),
        F.count_if(F.col("minutes_played") > 0).alias("appearances"),
        F.sum("minutes_played").alias("minutes"), F.sum("total_points").alias("points"),
        F.sum("goals_scored").alias("goals"), F.sum("assists").alias("assists"),
        F.sum("expected_goals").alias("expected_goals"))
    per_90 = F.when(F.col("minutes") > 0, F.col("points") * F.lit(90.0) / F.col("minutes"))
    return agg.withColumn("points_per_90", per_90)


def expected_vs_actual(stg_player_history: DataFrame) -> DataFrame:
    """Goals and assists against their expected values, over matches actually played."""
    agg = stg_player_history.where(F.col("minutes_played") > 0).groupBy("player_id").agg(
        F.sum("goals_scored").alias("goals"), F.sum("expected_goals").alias("xg"),
        F.sum("assists").alias("assists"), F.sum("expected_assists").alias("xa"))
    return agg.select("player_id", "goals", "xg", (F.col("goals") - F.col("xg")).alias("goal_delta"),
                      "assists", "xa", (F.col("assists") - F.col("xa")).alias("assist_delta"))


def _played_sides(fixtures: DataFrame) -> DataFrame:
    """Finished fixtures with both scores, one row per side with goals for and against."""
    done = fixtures.where(F.col("finished") & F.col("team_h_score").isNotNull() & F.col("team_a_score").isNotNull())
    return done.select(F.inline(F.array(
        F.struct(F.col("team_h").alias("team_id"), F.lit("home").alias("venue"),
                 F.col("team_h_score").alias("goals_for"), F.col("team_a_score").alias("goals_against")),
        F.struct(F.col("team_a").alias("team_id"), F.lit("away").alias("venue"),
                 F.col("team_a_score").alias("goals_for"), F.col("team_h_score").alias("goals_against")))))


def home_away_split(fixtures: DataFrame) -> DataFrame:
    """Scoring and conceding per team at home and away."""
    agg = _played_sides(fixtures).groupBy("team_id", "venue").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"))
    return agg.withColumns({"avg_goals_for": F.col("goals_for") / F.col("matches"),
                            "avg_goals_against": F.col("goals_against") / F.col("matches")})


def points_percentiles_by_position(fct_players_gameweek: DataFrame, players: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of match points per position.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches after the shuffle, so a position with billions of rows costs
    the same memory as a small one; its rank error is at most rows/accuracy.
    """
    played = fct_players_gameweek.where((F.col("minutes_played") > 0) & F.col("total_points").isNotNull()) \
        .select("player_id", "total_points")
    with_pos = played.join(players.select("player_id", "position_id"), "player_id", "inner")
    return with_pos.groupBy("position_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("total_points", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("total_points", 0.9, accuracy).cast("bigint").alias("p90"))


def approx_distinct_fetched_players(raw_element_summary: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Payloads per fetch date, with an approximate (HyperLogLog++) count of distinct players."""
    fetched = raw_element_summary.where(F.col("ingestion_timestamp").isNotNull())
    return fetched.groupBy(F.to_date("ingestion_timestamp").alias("fetch_date")).agg(
        F.approx_count_distinct("id", rsd).alias("players"), F.count(F.lit(1)).alias("payloads"))


def player_points_reconciliation(players: DataFrame, stg_player_history: DataFrame) -> DataFrame:
    """Reported season totals beside sums over the per-match history."""
    sums = stg_player_history.groupBy("player_id").agg(
        F.sum("total_points").alias("history_points"), F.sum("minutes_played").alias("history_minutes"),
        F.sum("goals_scored").alias("history_goals"))
    joined = players.select("player_id", "total_points", "minutes", "goals_scored").join(sums, "player_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "player_id",
        F.col("total_points").alias("reported_points"),
        F.coalesce("history_points", zero).alias("history_points"),
        (F.col("total_points") - F.coalesce("history_points", zero)).alias("points_gap"),
        F.col("minutes").alias("reported_minutes"),
        F.coalesce("history_minutes", zero).alias("history_minutes"),
        F.col("goals_scored").alias("reported_goals"),
        F.coalesce("history_goals", zero).alias("history_goals"),
    )


def fixture_score_reconciliation(fixtures: DataFrame, stg_player_history: DataFrame) -> DataFrame:
    """Finished fixtures' scores against the scores carried by player history rows."""
    done = fixtures.where(F.col("finished")).select("fixture_id", "team_h_score", "team_a_score")
    scores = done.select("fixture_id", F.col("team_h_score").alias("_fh"), F.col("team_a_score").alias("_fa"))
    hist = stg_player_history.select("fixture_id", "team_h_score", "team_a_score").join(scores, "fixture_id")
    differs = ~(F.coalesce(F.col("team_h_score") == F.col("_fh"), F.lit(False))
                & F.coalesce(F.col("team_a_score") == F.col("_fa"), F.lit(False)))
    counts = hist.groupBy("fixture_id").agg(F.count(F.lit(1)).alias("elements"),
                                            F.count_if(differs).alias("mismatched"))
    zero = F.lit(0).cast("bigint")
    return done.join(counts, "fixture_id", "left").select(
        "fixture_id", "team_h_score", "team_a_score", F.coalesce("elements", zero).alias("elements"),
        F.coalesce("mismatched", zero).alias("mismatched"))


def results_table(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """League table from finished fixtures, beside the published points."""
    sides = _played_sides(fixtures)
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    agg = sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(won).alias("won"), F.count_if(drawn).alias("drawn"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("lost"),
        F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"))
    known = (teams.select("team_id")
             .unionByName(fixtures.select(F.col("team_h").alias("team_id")))
             .unionByName(fixtures.select(F.col("team_a").alias("team_id"))).distinct())
    zero = F.lit(0).cast("bigint")
    out = known.join(agg, "team_id", "left").join(teams.select("team_id", F.col("points").alias("published_points")),
                                                  "team_id", "left")
    cols = {c: F.coalesce(c, zero) for c in ["played", "won", "drawn", "lost", "goals_for", "goals_against"]}
    out = out.withColumns(cols)
    return out.select("team_id", "played", "won", "drawn", "lost", "goals_for", "goals_against",
                      (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
                      (F.col("won") * 3 + F.col("drawn")).alias("points"), "published_points")


def _team_sides(fixtures: DataFrame) -> DataFrame:
    return fixtures.select("fixture_id", "gameweek_id", "kickoff_time", "finished", F.inline(F.array(
        F.struct(F.col("team_h").alias("team_id"), F.col("team_a").alias("opponent_id"), F.lit(True).alias("at_home")),
        F.struct(F.col("team_a").alias("team_id"), F.col("team_h").alias("opponent_id"), F.lit(False).alias("at_home")))))


def schedule_anomalies(fixtures: DataFrame, teams: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Blank (0) and double (2+) gameweeks per team, plus fixtures still without a gameweek.

    Each team is paired with the season calendar, a fixed-size dimension
    (one row per gameweek), passed to every row as one array by a scalar
    subquery rather than by joining the tables.
    """
    calendar = gameweeks.agg(F.collect_set("gameweek_id").alias("ids")).scalar()
    slots = teams.select("team_id", F.explode(calendar).alias("gameweek_id"))
    sides = _team_sides(fixtures)
    counts = sides.where(F.col("gameweek_id").isNotNull()).groupBy("team_id", "gameweek_id") \
        .agg(F.count(F.lit(1)).alias("fixtures"))
    per_slot = slots.join(counts, ["team_id", "gameweek_id"], "left") \
        .select("team_id", "gameweek_id", F.coalesce("fixtures", F.lit(0).cast("bigint")).alias("fixtures")) \
        .where(F.col("fixtures") != 1)
    team_keys = teams.select("team_id").distinct()
    unscheduled = sides.where(F.col("gameweek_id").isNull()).join(team_keys, "team_id", "left_semi") \
        .groupBy("team_id").agg(F.count(F.lit(1)).alias("fixtures")) \
        .select("team_id", F.lit(None).cast("bigint").alias("gameweek_id"), "fixtures")
    return per_slot.unionByName(unscheduled)


def upcoming_fixture_difficulty(fixtures: DataFrame, teams: DataFrame, as_of: datetime | Column,
                                n: int = 5) -> DataFrame:
    """Mean opponent defence and attack over each team's next ``n`` unfinished fixtures.

    At home a team meets the opponent's away ratings, away its home ratings.
    The window per team holds at most one season of fixtures.
    """
    cutoff = as_of if isinstance(as_of, Column) else _ts(as_of)
    ahead = _team_sides(fixtures).where(~F.coalesce(F.col("finished"), F.lit(False))
                                        & (F.col("kickoff_time") > cutoff))
    w = Window.partitionBy("team_id").orderBy(F.col("kickoff_time").asc(), F.col("fixture_id").asc())
    nxt = ahead.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n)
    opp = teams.select(F.col("team_id").alias("opponent_id"), "strength_defence_away", "strength_defence_home",
                       "strength_attack_away", "strength_attack_home")
    rated = nxt.join(opp, "opponent_id", "left").select(
        "team_id",
        pick_by_flag("at_home", "strength_defence_away", "strength_defence_home").alias("defence"),
        pick_by_flag("at_home", "strength_attack_away", "strength_attack_home").alias("attack"))
    agg = rated.groupBy("team_id").agg(F.count(F.lit(1)).alias("fixtures"),
                                       F.avg("defence").alias("avg_opponent_defence"),
                                       F.avg("attack").alias("avg_opponent_attack"))
    return teams.select("team_id").join(agg, "team_id", "left").select(
        "team_id", F.coalesce("fixtures", F.lit(0).cast("bigint")).alias("fixtures"),
        "avg_opponent_defence", "avg_opponent_attack")


def snapshot_time(teams: DataFrame) -> Column:
    """The load time of the league snapshot, as a scalar subquery."""
    return teams.agg(F.max("ingestion_timestamp")).scalar()


def player_price_changes(stg_player_history: DataFrame) -> DataFrame:
    """Price moves between a player's consecutive history rows."""
    order = [F.col("gameweek_id").asc_nulls_last(), F.col("fixture_id").asc_nulls_last()]
    prev = stg_player_history.select("player_id", "gameweek_id", "value",
                                     previous_value("value", "player_id", order).alias("previous_value"))
    moved = prev.where(F.col("value").isNotNull() & F.col("previous_value").isNotNull()
                       & (F.col("value") != F.col("previous_value")))
    return moved.select("player_id", "gameweek_id", "previous_value", "value",
                        (F.col("value") - F.col("previous_value")).alias("change"))


def payload_duplicates_report(raw_element_summary: DataFrame) -> DataFrame:
    """Raw rows repeated exactly, with how often each occurs.

    Rows are grouped on their small columns plus two digests of the body
    (MD5 and SHA-256), so the shuffle carries fixed-size keys instead of
    whole JSON bodies.
    """
    keyed = raw_element_summary.select(
        "id", "ingestion_timestamp", "source_url", "endpoint_name",
        F.md5("data").alias("data_md5"), F.sha2("data", 256).alias("_data_sha256"))
    counts = keyed.groupBy("id", "ingestion_timestamp", "data_md5", "_data_sha256", "source_url",
                           "endpoint_name").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1).select("id", "ingestion_timestamp", "data_md5", "source_url",
                                                    "endpoint_name", "copies")


def payload_corrections(history_elements: DataFrame) -> DataFrame:
    """Player matches whose points differ between fetches (e.g. bonus added later)."""
    keyed = history_elements.where(F.col("player_id").isNotNull() & F.col("fixture_id").isNotNull())
    agg = keyed.groupBy("player_id", "fixture_id").agg(
        F.count_distinct("total_points").alias("versions"), F.min("total_points").alias("min_points"),
        F.max("total_points").alias("max_points"), F.count(F.lit(1)).alias("fetches"))
    return agg.where(F.col("versions") >= 2)


def player_gameweek_gaps(stg_player_history: DataFrame, gameweeks: DataFrame) -> DataFrame:
    """Finished gameweeks missing strictly inside each player's first-to-last span.

    The finished gameweeks of the calendar (at most one season) reach every
    player as one array through a scalar subquery.
    """
    finished = gameweeks.where(F.col("finished")).agg(F.collect_set("gameweek_id").alias("ids")).scalar()
    spans = stg_player_history.groupBy("player_id").agg(F.min("gameweek_id").alias("first"),
                                                        F.max("gameweek_id").alias("last"))
    inside = spans.select("player_id", "first", "last", F.explode(finished).alias("gameweek_id")) \
        .where((F.col("gameweek_id") > F.col("first")) & (F.col("gameweek_id") < F.col("last")))
    have = stg_player_history.select("player_id", "gameweek_id")
    return inside.select("player_id", "gameweek_id").join(have, ["player_id", "gameweek_id"], "left_anti")


def transferred_player_rows(stg_player_history: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """History rows played for a team other than the player's current team."""
    fx = fixtures.select("fixture_id", "gameweek_id", "team_h", "team_a")
    joined = stg_player_history.select("player_id", "gameweek_id", "fixture_id", "was_home") \
        .join(fx, ["fixture_id", "gameweek_id"]) \
        .join(players.select("player_id", F.col("team_id").alias("current_team_id")), "player_id")
    out = joined.withColumn("played_for_team_id", pick_by_flag("was_home", "team_h", "team_a"))
    return out.where(F.col("played_for_team_id") != F.col("current_team_id")).select(
        "player_id", "gameweek_id", "fixture_id", "played_for_team_id", "current_team_id")


def position_form_report(int_player_rolling_stats: DataFrame, stg_player_history: DataFrame, players: DataFrame) -> DataFrame:
    """Form going into every finished gameweek by position and price band, to compare value picks.

    A band is a whole unit of price (5.0 to 5.9 is 5); players without a price form
    the NULL band. Means skip NULLs and are not rounded.
    """
    prices = stg_player_history.select("player_id", "gameweek_id", "value")
    rows = int_player_rolling_stats.join(prices, ["player_id", "gameweek_id"]).join(players.select("player_id", "position_id"), "player_id")
    three = F.col("three_week_players_roll_avg_points")
    return rows.groupBy("gameweek_id", "position_id", F.floor("value").alias("price_band")).agg(
        F.count(F.lit(1)).alias("players"), F.avg(three).alias("avg_three_week_points"),
        F.avg("five_week_players_roll_avg_points").alias("avg_five_week_points"),
        F.avg(F.when(F.col("value") > 0, three / F.col("value"))).alias("three_week_points_per_unit"))
