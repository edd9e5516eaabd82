"""Validating raw payload bodies before staging.

Each raw row gets the first failing reason, or none:

- ``null_data``: the body is NULL;
- ``invalid_json``: the body is not a JSON object;
- ``no_history``: the object has no ``history`` array;
- ``bad_value``: a history element is not an object, or holds a value that
  staging cannot read as its column's type.

Validation is row-local (no shuffle); the rows that pass go on to staging
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.functions.scalar import parse_history, read_text

REASON_ORDER = ["null_data", "invalid_json", "no_history", "bad_value"]


def _bad_element(history: Column) -> Column:
    def element_bad(e: Column) -> Column:
        flags = [e.isNull()] + [e.getField(k).isNotNull() & read_text(e.getField(k), dtype).isNull()
                                for k, _, dtype in schemas.HISTORY_FIELDS]
        out = flags[0]
        for flag in flags[1:]:
            out = out | flag
        return F.coalesce(out, F.lit(False))

    return F.coalesce(F.exists(history, element_bad), F.lit(False))


def payload_reason(data: str = "data") -> Column:
    """The first failing reason of a body, NULL when staging can use it."""
    body = F.col(data)
    is_object = F.json_object_keys(body).isNotNull()
    has_history = F.json_array_length(F.get_json_object(body, "$.history")).isNotNull()
    history = parse_history(body, failfast=False)
    # Most bodies are usable, so they are parsed first and the other tests see what is left.
    return (F.when(history.isNotNull() & ~_bad_element(history), F.lit(None).cast("string"))
            .when(body.isNull(), F.lit("null_data"))
            .when(~is_object, F.lit("invalid_json"))
            .when(~has_history, F.lit("no_history"))
            .when(history.isNull() | _bad_element(history), F.lit("bad_value")))


def classify_payloads(raw_element_summary: DataFrame) -> DataFrame:
    """The raw rows with a ``reason`` column (NULL for usable rows)."""
    return raw_element_summary.withColumn("reason", payload_reason())


def split_payloads(raw_element_summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable raw rows, unchanged; failing rows with their reason)."""
    classified = classify_payloads(raw_element_summary)
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    return clean, classified.where(F.col("reason").isNotNull())


def payload_parse_quarantine(quarantined: DataFrame) -> DataFrame:
    """Failing rows counted per (id, fetch time, reason); NULL times group together."""
    return quarantined.groupBy("id", "ingestion_timestamp", "reason").agg(F.count(F.lit(1)).alias("rows"))
