"""Full builds: every model from the raw tables, stored by full replacement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.plans.modelset import MART_MODELS, STAGING_MODELS, ModelSet
from pitchlake.sources import Sources, materialize_table, materialize_view, source_scan
from pitchlake import schemas


def full_rebuild(sources: Sources, warehouse_dir: str, as_of: datetime | None = None) -> dict[str, DataFrame]:
    """Build all models in dependency order and replace their stored outputs.

    Staging models are published as session views; the nine marts
    replace the tables ``<warehouse_dir>/<model>`` (read them with
    :func:`pitchlake.sources.current_table`), and every later model reads the
    stored table back, so each model is computed once. The player
    history view sits on a checkpoint, so the JSON is parsed once per build.
    One build time is stamped on every row.
    """
    models = ModelSet(sources, as_of=as_of, share_history=True)
    out: dict[str, DataFrame] = {}
    for name in STAGING_MODELS:
        out[name] = materialize_view(models[name], name)
        models.replace(name, out[name])
    for name in MART_MODELS:
        stored = materialize_table(models[name], f"{warehouse_dir.rstrip('/')}/{name}")
        models.replace(name, stored)
        out[name] = stored
    return out


def typed_source_load(spark: SparkSession, source_locations: dict[str, str], target_dir: str) -> DataFrame:
    """Read each raw source by name with its declared schema and write it as a typed table.

    A missing declared column fails at once; a value that cannot be cast
    fails the write (ANSI casts). Returns one row per source with the input
    row count and the declared column count, counted from the written files.
    """
    rows = []
    for name, location in source_locations.items():
        typed = source_scan(spark, name, location, validate=True)
        target = f"{target_dir.rstrip('/')}/{name}"
        typed.write.mode("overwrite").parquet(target)
        rows.append(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source_name"), "rows",
            F.lit(len(schemas.SOURCES[name].fields)).cast("bigint").alias("columns")))
    result = rows[0]
    for part in rows[1:]:
        result = result.unionByName(part)
    return result
