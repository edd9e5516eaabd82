"""Player history with every value it ever showed, and when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.operators import latest_per_key, value_periods
from pitchlake.plans.staging import HISTORY_KEY, HISTORY_WINNER_ORDER, history_elements, spread_payloads

HISTORY_VALUES = [c for c in schemas.HISTORY_COLUMNS if c not in (*HISTORY_KEY, "ingestion_at")]


def player_history_versions(raw_element_summary: DataFrame, values: Sequence[str] = tuple(HISTORY_VALUES)) -> DataFrame:
    """Every version of each player's gameweek record with its validity period.

    The versions current at a time t (``valid_from`` <= t and ``valid_to`` later or
    NULL) are the history that a build from the payloads fetched up to t gives.
    Within one fetch time the winner among several records is that of the history
    itself, so a double gameweek's second match follows the first as a new
    version. Payloads without a fetch time are left out. With fewer ``values``,
    only their changes start versions, and no other values are read.
    """
    needed = {*HISTORY_KEY, *values, *(name for name, _ in HISTORY_WINNER_ORDER)}
    columns = [c for c in schemas.HISTORY_COLUMNS if c in needed]
    fetched = history_elements(spread_payloads(raw_element_summary.where(F.col("ingestion_timestamp").isNotNull())), columns=columns)
    shown = latest_per_key(fetched.select(*columns), [*HISTORY_KEY, "ingestion_at"], HISTORY_WINNER_ORDER[1:])
    return value_periods(shown, HISTORY_KEY, "ingestion_at", values)


def history_at(versions: DataFrame, moment) -> DataFrame:
    """The history as it was known at ``moment``, a time or a column."""
    t = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))) \
        .drop("valid_from", "valid_to")
