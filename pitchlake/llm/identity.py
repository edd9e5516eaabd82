"""Exact deduplication by naming blocks of text with integers.

The text without white space is cut into blocks of fixed size. All distinct
blocks are sorted and numbered, then adjacent pairs of numbers are numbered in
the same way until one number per document is left. Two documents get the same
number exactly when their texts are equal: numbers stand for sorted distinct
contents, so no hash collision can merge different texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_CHARS = 4096
_ROW = ["doc_id", "version"]


def equal_documents(docs: DataFrame, block_chars: int = BLOCK_CHARS, short_key: Column | None = None) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space). The document with the most characters in its original
    text stays, the smallest doc_id among ties. A null text counts as empty, and
    all empty texts are equal. Every row counts and is returned, also those that
    repeat a doc_id; an empty table gives no rows.

    ``short_key`` is a hash of the column ``block`` under which blocks travel to
    their numbers (64 bits by default); blocks that share one are told apart by
    their content.
    """
    text = F.coalesce("text", F.lit(""))
    plain = docs.select("doc_id", F.length(text).alias("chars"), reduce(
        lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, text).alias("plain")) \
        .withColumn("version", F.xxhash64("plain"))
    facts = stored(plain.select(*_ROW, "chars", F.sha2("plain", 256).alias("text_sha256")), "texts")
    starts = F.sequence(F.lit(0), F.ceil(F.length("plain") / block_chars).cast("int") - 1)
    blocks = plain.where("plain != ''").select(*_ROW, "plain", F.posexplode(starts).alias("place", "at")).select(
        *_ROW, "place", F.substring("plain", F.col("at") * block_chars + 1, F.lit(block_chars)).alias("block")) \
        .withColumn("key", F.xxhash64("block") if short_key is None else short_key)

    names = stored(_gathered(_numbered_blocks(blocks)), "names")
    level, finished = 1, []
    while True:
        finished.append(names.where(F.size("names") == 1).select(*_ROW, F.lit(level).alias("level"), F.col("names")[0].alias("name")))
        longer = names.where(F.size("names") > 1)
        if longer.isEmpty():
            break
        names = stored(_gathered(_numbered_pairs(longer)), "names")
        level += 1
    named = reduce(DataFrame.unionByName, finished)
    whole = stored(facts.join(named, _ROW, "left").select(
        "doc_id", "chars", "text_sha256", F.coalesce("level", F.lit(0)).alias("level"),
        F.coalesce("name", F.lit(0)).alias("name")), "named")
    groups = stored(whole.groupBy("level", "name").agg(
        F.max(F.struct("chars", (-F.col("doc_id")).alias("minus_id"))).alias("best"), F.count("*").alias("group_size")), "groups") \
        .select("level", "name", (-F.col("best.minus_id")).alias("keep_id"), "group_size")
    return whole.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def _numbered_blocks(blocks: DataFrame) -> DataFrame:
    """Each block's row and place with the number of its content."""
    numbers = stored(blocks.select("key", "block").distinct().sortWithinPartitions("key", "block")
                     .select("key", F.monotonically_increasing_id().alias("name")), "numbers")
    clashes = stored(numbers.groupBy("key").count().where("count > 1").select("key"), "clashes")
    short = blocks.select(*_ROW, "place", "key")
    if clashes.isEmpty():
        return short.join(numbers, "key")
    content = blocks.join(clashes, "key").select(*_ROW, "place", "block")
    by_content = content.select("block").distinct().sortWithinPartitions("block") \
        .select("block", (-1 - F.monotonically_increasing_id()).alias("name"))
    columns = [*_ROW, "place", "name"]
    return short.join(clashes, "key", "left_anti").join(numbers, "key").select(*columns) \
        .unionByName(content.join(by_content, "block").select(*columns))


def _numbered_pairs(names: DataFrame) -> DataFrame:
    """Each adjacent pair of numbers with a number of its own; an odd last one is paired with null."""
    firsts = F.sequence(F.lit(0), F.size("names") - 1, F.lit(2))
    pairs = names.select(*_ROW, "names", F.posexplode(firsts).alias("place", "at")).select(
        *_ROW, "place", F.get("names", "at").alias("one"), F.get("names", F.col("at") + 1).alias("two"))
    numbers = pairs.select("one", "two").distinct().sortWithinPartitions("one", "two") \
        .select(F.col("one").alias("a"), F.col("two").alias("b"), F.monotonically_increasing_id().alias("name"))
    return pairs.join(numbers, (F.col("one") == F.col("a")) & F.col("two").eqNullSafe(F.col("b")))


def _gathered(numbered: DataFrame) -> DataFrame:
    """The numbers of each row in order of place."""
    placed = F.sort_array(F.collect_set(F.struct("place", "name")))
    return numbered.groupBy(*_ROW).agg(placed.alias("placed")).select(*_ROW, F.col("placed.name").alias("names"))


def corpus_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts over every row of ``documents``."""
    return equal_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
