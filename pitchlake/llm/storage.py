"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.session import fresh_location


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor costs a reread of files, never a
    recomputation, and later steps see one fixed result.
    """
    spark = df.sparkSession
    location = fresh_location(spark, label)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def text_volume(docs: DataFrame) -> int:
    """Total bytes of text, from which group counts are sized."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
