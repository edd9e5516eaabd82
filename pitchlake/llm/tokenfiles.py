"""Token ids in Parquet files that can be read selectively.

Documents are written in ascending order of doc_id, one row each, with their
ids as a list column. Ids are dictionary-encoded (every id fits a dictionary
page), other integers delta-encoded. Row groups are kept small and pages are
indexed by doc_id, so a reader that wants some documents, or only their lengths,
touches only those pages and columns.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from pitchlake.llm.encoder import description, encoder
from pitchlake.llm.storage import text_volume
from pitchlake.session import fresh_location

END_ID = 0
FILE_BYTES = 32 << 20
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
# Documents whose ids are held in memory at once while they are encoded.
_TOGETHER = 500


def write_tokens(docs: DataFrame, location: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Tokenise documents and write doc_id, n_tokens, ids and their other columns to a new folder ``location``.

    The text itself is not written, nor are columns named n_tokens, ids or file.
    Every document ends with ``end_id``; a null or empty text is that id alone.
    Each file holds a range of doc_id, and file names follow their order. An
    empty table gives files without rows.
    """
    text, end = description(tokenizer_file), np.array([end_id], "<u4").tobytes()
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_tokens", "ids", "file")]

    def encoded(batches):
        encode = encoder(text).encode
        for batch in (b.slice(i, _TOGETHER) for b in batches for i in range(0, len(b), _TOGETHER)):
            ids = [encode(t.as_py()) + end for t in batch["text"]]
            length = np.array([len(x) // 4 for x in ids], np.int32)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(length), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                 *[batch[c] for c in others]], ["doc_id", "n_tokens", "ids", *others])

    schema = StructType([docs.schema["doc_id"], StructField("n_tokens", IntegerType()), StructField("ids", ArrayType(IntegerType())),
                         *[docs.schema[c] for c in others]])
    files = 1 + text_volume(docs) // FILE_BYTES
    docs.select("doc_id", "text", *[f"`{c}`" for c in others]).repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(encoded, schema).write \
        .option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0") \
        .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#ids.list.element", "true") \
        .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES).parquet(location)


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Written documents with ``file``, the number of the file each is in; filters on doc_id reach the page index."""
    return spark.read.parquet(location).withColumn(
        "file", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long"))


def token_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from what :func:`read_tokens` gives."""
    def digest(batches):
        for batch in batches:
            ids = batch["ids"]
            values, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["file"], pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"])

    doc_id = tokens.schema["doc_id"].dataType.simpleString()
    read = tokens.select("doc_id", "file", "ids").mapInArrow(digest, f"doc_id {doc_id}, file long, n_tokens long, ids_crc32 long")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = tokens.groupBy("file").agg(F.sum("n_tokens").alias("total")) \
        .select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return read.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(files, "file") \
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def corpus_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every row of ``documents`` and describe what the files hold."""
    location = fresh_location(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), location)
    return token_digests(read_tokens(spark, location))
