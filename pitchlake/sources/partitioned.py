"""Tables updated in place, one hash bucket at a time.

Plain Parquet has no row-level MERGE. These tables are partitioned by a hash
bucket of their entity key (player or team). An update writes the new content of
the buckets it touches beside the old files, as a new version, and then one
small manifest that says which version of each bucket is current. Readers follow
the newest manifest, so a run that stops at any point leaves the table as it was
before, and running it again gives the same result as if it had never stopped.
Files of earlier versions stay until the storage's own housekeeping removes them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pitchlake.session import work_root

BUCKET = "bucket"
BUCKETS_CONF = "spark.pitchlake.tableBuckets"
DEFAULT_BUCKETS = 16
_MANIFEST = "bucket int, version string, columns string"


def _manifest(spark: SparkSession, location: str) -> tuple[int, dict[int, str], str] | None:
    """(number, current version of each bucket, schema) of the newest manifest."""
    try:
        entries = spark.read.schema(f"{_MANIFEST}, number long").json(f"{location.rstrip('/')}/manifests")
    except AnalysisException:
        return None
    newest = entries.agg(F.max("number")).first()[0]
    if newest is None:
        return None
    rows = entries.where(F.col("number") == newest).collect()
    return newest, {r.bucket: r.version for r in rows}, rows[0]["columns"]


def bucket_count(spark: SparkSession, location: str, requested: int | None = None) -> int:
    """The bucket count to use for the table at ``location``.

    An existing table keeps the count it was written with. A new one takes
    ``requested``, else the session setting ``spark.pitchlake.tableBuckets``,
    else 16. Choose it so that a bucket holds a few hundred MB at the size the
    table will grow to; a larger bucket is written by several tasks.
    """
    found = _manifest(spark, location)
    return len(found[1]) if found else requested or int(spark.conf.get(BUCKETS_CONF, None) or DEFAULT_BUCKETS)


def bucket_of(key: Column | str, buckets: int) -> Column:
    """The hash bucket (0 .. buckets-1) of an entity key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(key, buckets))


def read_table(spark: SparkSession, location: str) -> DataFrame | None:
    """The current rows of the table at ``location`` (with its bucket column), or None when it does not exist yet."""
    found = _manifest(spark, location)
    if found is None:
        return None
    by_version = defaultdict(list)
    for bucket, version in found[1].items():
        by_version[version].append(bucket)
    schema = T.StructType.fromDDL(found[2])
    files = spark.read.schema(schema.add("version", "string")).parquet(f"{location.rstrip('/')}/data")
    current = F.lit(False)
    for version, buckets in by_version.items():
        current = current | ((F.col("version") == version) & F.col(BUCKET).isin(buckets))
    return files.where(current).drop("version")


def write_table(df: DataFrame, location: str, buckets: int) -> None:
    """Replace the whole table; ``df`` carries the bucket column computed with ``buckets``."""
    _switch(df, location, buckets, range(buckets))


def replace_buckets(df: DataFrame, location: str, buckets: int, touched: Iterable[int]) -> None:
    """Replace the ``touched`` buckets by the rows of ``df``; those without rows become empty, others stay."""
    _switch(df, location, buckets, touched)


def _switch(df: DataFrame, location: str, buckets: int, touched: Iterable[int]) -> None:
    spark, root, version = df.sparkSession, location.rstrip("/"), uuid.uuid4().hex
    write_version(df, root, version)
    found = _manifest(spark, root) or (0, dict.fromkeys(range(buckets), ""), "")
    entries = found[1] | dict.fromkeys(touched, version)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.createDataFrame([(b, v, columns) for b, v in entries.items()], _MANIFEST).coalesce(1) \
        .write.mode("append").json(f"{root}/manifests/number={found[0] + 1}")


def write_version(df: DataFrame, root: str, version: str) -> None:
    """Write bucketed rows beside the current ones; nothing reads them before a manifest names them."""
    df.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{root}/data/version={version}")


def merge_into(spark: SparkSession, location: str, updates: DataFrame,
               combine: Callable[[DataFrame, DataFrame], DataFrame], buckets: int) -> list[int]:
    """Merge ``updates`` (bucket column computed with ``buckets``) into the table, bucket by bucket.

    ``combine(old rows, updates)`` gives the new content of the touched
    buckets; both inputs and the result carry the bucket column. Returns the
    touched bucket numbers (at most the bucket count, so a small list).
    """
    work_root(spark)
    updates = updates.checkpoint(eager=True)
    touched = sorted(r[0] for r in updates.select(BUCKET).distinct().collect())
    existing = read_table(spark, location)
    if existing is None:
        write_table(combine(updates.limit(0), updates), location, buckets)
    elif touched:
        old = existing.where(F.col(BUCKET).isin(touched))
        replace_buckets(combine(old.select(*updates.columns), updates), location, buckets, touched)
    return touched


def without_bucket(df: DataFrame) -> DataFrame:
    return df.drop(BUCKET)
