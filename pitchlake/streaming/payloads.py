"""Structured Streaming over landed raw payloads.

Raw payload files stream in from a landing folder. Each micro-batch is added to
tables that keep the newest row of each key when read
(:mod:`pitchlake.sources.appended`), so re-applying a batch is harmless; together
with the stream checkpoint this gives exactly-once results after a stop and
restart (the checkpoint records which files each batch took, and a batch that
was applied but not yet committed is applied again without effect).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from pitchlake import schemas
from pitchlake.plans import incremental, marts, rolling, staging
from pitchlake.sources import Sources
from pitchlake.sources.appended import AppendedTable

HISTORY_SCHEMA = StructType([*[StructField(name, dtype) for _, name, dtype in schemas.HISTORY_FIELDS],
                             StructField("ingestion_at", TimestampNTZType())])

# The history columns that form is made of: its values, what decides the newest fetch, and what
# breaks further ties before these values do, so that the same row wins as in the whole history.
FORM_HISTORY_SCHEMA = StructType([*HISTORY_SCHEMA.fields[:HISTORY_SCHEMA.names.index("minutes_played") + 1],
                                  HISTORY_SCHEMA["bonus"], HISTORY_SCHEMA["ingestion_at"]])


def payload_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw payload rows as a stream of files appended to ``landing_dir``."""
    reader = spark.readStream.schema(schemas.RAW_ELEMENT_SUMMARY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def history_table(spark: SparkSession, location: str, schema: StructType = HISTORY_SCHEMA) -> AppendedTable:
    """The appended player history at ``location``; the newest fetch of a player and gameweek wins."""
    return AppendedTable(spark, location, schema, staging.HISTORY_KEY, staging.HISTORY_WINNER_ORDER)


def payload_stream_latest(spark: SparkSession, landing_dir: str, history_location: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the newest per-match history of every landed payload; returns the history table."""
    history = history_table(spark, history_location)
    _run(payload_stream(spark, landing_dir, max_files_per_trigger),
         lambda batch, _: history.append(incremental.payload_candidates(batch)), checkpoint_dir)
    history.compact()
    return history.read()


def player_form_for(history: DataFrame, sources: Sources) -> DataFrame:
    """Rolling player form from (part of) the history; every row of a player must be present.

    Columns that form does not use may be missing.
    """
    history = history.select(*[F.col(f.name) if f.name in history.columns else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in HISTORY_SCHEMA])
    stg_players = staging.stg_players(sources.players)
    dim_teams = marts.dim_teams(staging.stg_teams(sources.teams))
    fct = marts.fct_players_gameweek(history, marts.dim_players(stg_players), dim_teams)
    return rolling.int_player_rolling_stats(fct, staging.stg_gameweeks(sources.gameweeks))


def stream_player_form(spark: SparkSession, landing_dir: str, static: Sources, history_location: str,
                       form_location: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the rolling form table current as payloads land.

    Players, teams and gameweeks are static inputs. A batch adds the form of
    every player in it, from the player's whole history, so a late payload for an
    early gameweek reaches every later row of the player. The form of a later
    batch replaces that of an earlier one. The history at ``history_location`` is
    kept for this alone and has only the columns that form needs
    (:data:`FORM_HISTORY_SCHEMA`), as every batch reads it again.
    """
    history = history_table(spark, history_location, FORM_HISTORY_SCHEMA)
    empty = player_form_for(spark.createDataFrame([], FORM_HISTORY_SCHEMA), static)
    form = AppendedTable(spark, form_location, StructType([*empty.schema, StructField("batch", LongType())]),
                         ["player_id", "gameweek_id"], [("batch", False)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = history.append(incremental.payload_candidates(batch, FORM_HISTORY_SCHEMA.names))
        form.append(player_form_for(history.read(only=touched), static).withColumn("batch", F.lit(batch_id).cast("long")))

    _run(payload_stream(spark, landing_dir, max_files_per_trigger), handle, checkpoint_dir)
    history.compact()
    form.compact()
    return form.read().drop("batch")


def payload_arrivals_hourly(spark: SparkSession, landing_dir: str, counts_location: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Payloads and distinct players per endpoint and whole hour of fetch time.

    Each batch writes its counts per (endpoint, hour, id) to a folder of its own,
    which a replay of the batch replaces; the hourly figures are the sums over
    all batches. Late rows count in their own hour, and no state is kept.
    """
    # Chosen before the batches are handed out: a batch reads every column of its stream, and the bodies are most of the data.
    rows = payload_stream(spark, landing_dir, max_files_per_trigger).select("endpoint_name", "ingestion_timestamp", "id") \
        .where(F.col("ingestion_timestamp").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("endpoint_name", F.window("ingestion_timestamp", "1 hour").alias("w"), "id") \
            .agg(F.count(F.lit(1)).alias("payloads")) \
            .select("endpoint_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "id", "payloads") \
            .write.mode("overwrite").parquet(f"{counts_location}/batch={batch_id}")

    _run(rows, handle, checkpoint_dir)
    players = spark.read.parquet(counts_location).groupBy("endpoint_name", "window_start", "window_end", "id") \
        .agg(F.sum("payloads").alias("payloads"))
    return players.groupBy("endpoint_name", "window_start", "window_end").agg(
        F.sum("payloads").alias("payloads"), F.count(F.lit(1)).alias("players"))
