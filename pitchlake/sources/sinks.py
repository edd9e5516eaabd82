"""Publishing model results as views or replaced tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view; it is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``location`` with ``df`` and read it back.

    The new content is written as a version beside the old one. It becomes the
    current one for :func:`current_table` once Spark marks it complete, so a run
    that stops leaves the table as it was, and results that read an earlier
    version stay readable. Earlier versions are left to the storage's own
    housekeeping. Reading back cuts the lineage: later models scan the written
    files instead of recomputing their inputs.
    """
    version = f"{location.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(version)
    return df.sparkSession.read.parquet(version)


def current_table(spark: SparkSession, location: str) -> DataFrame:
    """The newest complete version of the table at ``location``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/version-*/_SUCCESS")
    complete = [str(f.getPath().getParent()) for f in marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []]
    if not complete:
        raise FileNotFoundError(f"no complete table at {location}")
    return spark.read.parquet(max(complete))
