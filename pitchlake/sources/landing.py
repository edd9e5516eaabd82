"""Landing downloaded API responses into the raw payload table.

The loader saves one response per file as
``<root>/<endpoint>/<player id>/<yyyyMMddTHHmmssSSSSSS>.json`` (the fetch
time, UTC). Landing is a Structured Streaming file source with an
available-now trigger writing to a Parquet file sink: the source's
checkpoint records which files were taken and the sink's log records which
output files were committed, so a rerun over the same folder adds nothing and
a restart after a stop lands every file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import schemas

# Address of the player-summary endpoint the files were downloaded from.
SOURCE_URL_TEMPLATE = "https://fantasy.example.test/api/{endpoint}/{id}/"
FETCH_TIME_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"

# Responses are many small files. By default Spark lists up to 10,000 of them with one
# task each and reads 32 to a task, so starting tasks would take most of the time.
SMALL_FILE_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64", "spark.sql.files.openCostInBytes": "65536"}
FILES_PER_BATCH = 200_000


def _parsed(files: DataFrame, endpoint: str) -> DataFrame:
    path = F.col("_metadata.file_path")
    pid = F.regexp_extract(path, r"/([^/]+)/[^/]+\.json$", 1).cast("bigint")
    stamp = F.regexp_extract(path, r"/([^/]+)\.json$", 1)
    prefix, suffix = SOURCE_URL_TEMPLATE.split("{id}")
    url = F.concat(F.lit(prefix.format(endpoint=endpoint)), pid.cast("string"), F.lit(suffix))
    return files.select(
        pid.alias("id"),
        F.to_timestamp_ntz(stamp, F.lit(FETCH_TIME_FORMAT)).alias("ingestion_timestamp"),
        F.col("value").alias("data"),
        url.alias("source_url"),
        F.lit(endpoint).alias("endpoint_name"),
    )


def land_payloads(spark: SparkSession, root: str, table_dir: str, checkpoint_dir: str,
                  endpoint: str = "element-summary") -> DataFrame:
    """Append every not-yet-landed response file under ``root`` to the table at ``table_dir``.

    Returns the whole raw payload table after the run. Each file becomes one
    row: id from the folder name, fetch time from the file name and the body
    as read (whole file, one value).
    """
    session = spark.newSession()
    for key, value in SMALL_FILE_CONF.items():
        session.conf.set(key, value)
    # Recursive listing with a name filter: expanding a "*/*.json" glob lists
    # every player folder separately and is several times slower.
    files = (session.readStream.format("text").option("wholetext", "true").option("maxFilesPerTrigger", str(FILES_PER_BATCH))
             .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
             .load(f"{root.rstrip('/')}/{endpoint}")
             .select("value", "_metadata"))
    query = (_parsed(files, endpoint).writeStream.format("parquet")
             .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    landed = spark.read.schema(schemas.RAW_ELEMENT_SUMMARY).parquet(table_dir)
    return landed.select(*[F.col(f.name) for f in schemas.RAW_ELEMENT_SUMMARY.fields])
