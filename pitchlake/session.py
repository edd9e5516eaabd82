"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts make bad values fail loudly, UTC
# keeps timestamp arithmetic independent of the machine, AQE re-plans joins
# and coalesces shuffle partitions from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "pitchlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset the
    SQL warehouse folder is used, and it is registered as the checkpoint
    folder so that ``DataFrame.checkpoint`` writes to the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pitchlake"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
