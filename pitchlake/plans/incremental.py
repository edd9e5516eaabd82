"""Merging new payloads into stored models instead of rebuilding them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.plans import staging
from pitchlake.sources import partitioned
from pitchlake.sources.partitioned import BUCKET, bucket_count


def merge_history(spark: SparkSession, location: str, candidates: DataFrame,
                  buckets: int | None = None) -> list[int]:
    """Merge history candidates into the player history table at ``location``.

    Only the player buckets the candidates touch are rewritten. Within them
    the newest fetch still wins (the same rule as a full build), so merging
    equals rebuilding from all rows, a late older fetch never replaces a
    newer one, and merging the same batch twice changes nothing.
    """
    n = bucket_count(spark, location, buckets)
    updates = partitioned.with_bucket(staging.dedupe_history(candidates), "player_id", n)

    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        union = old.drop(BUCKET).unionByName(new.drop(BUCKET))
        return partitioned.with_bucket(staging.dedupe_history(union), "player_id", n)

    return partitioned.merge_into(spark, location, updates, combine, n)


def payload_candidates(raw_element_summary: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """History candidates of a batch of raw payload rows; with ``columns``, only these are read."""
    return staging.history_elements(staging.spread_payloads(raw_element_summary), columns=columns).drop("payload_id")


def split_at(raw_element_summary: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """(rows fetched at or before ``cutoff``, the rest: later or without a fetch time)."""
    ts = F.col("ingestion_timestamp")
    cut = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    before = raw_element_summary.where(ts <= cut)
    after = raw_element_summary.where(ts.isNull() | (ts > cut))
    return before, after


def player_history_merge(spark: SparkSession, raw_element_summary: DataFrame, cutoff, location: str,
                         buckets: int | None = None) -> DataFrame:
    """Build the history table from rows up to ``cutoff``, then merge the remaining rows as one batch."""
    before, after = split_at(raw_element_summary, cutoff)
    n = bucket_count(spark, location, buckets)
    initial = partitioned.with_bucket(staging.stg_player_history(before), "player_id", n)
    partitioned.write_table(initial, location, n)
    merge_history(spark, location, payload_candidates(after), n)
    return partitioned.without_bucket(partitioned.read_table(spark, location)).select(*schemas.HISTORY_COLUMNS)
