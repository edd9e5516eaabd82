"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept. Stages other than
the last return the columns of ``documents``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.cleaning import judge_documents
from pitchlake.llm.identity import WHITE_SPACE, equal_documents
from pitchlake.llm.overlap import linked_documents
from pitchlake.llm.packing import packed_files
from pitchlake.llm.pseudonyms import KEY_CONF, pseudonymised
from pitchlake.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and the failing lines of the others."""
    cleaned = judge_documents(docs).where("kept").select("document.*", F.col("clean_text").alias("__clean"))
    return _with_text(docs, cleaned, "__clean")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts.

    Rows that share a doc_id, or have none, are decided by their text: each text stays once.
    """
    named = docs.where("doc_id IS NOT NULL")
    decided = stored(equal_documents(named), "equal-texts")
    dropped, shared = decided.where("NOT kept"), _shared_ids(decided)
    alone = named.join(dropped.select("doc_id").unionByName(shared), "doc_id", "left_anti")

    def with_digest(rows: DataFrame) -> DataFrame:
        return rows.withColumn("__sha", F.sha2(F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, ""), 256))

    rest = with_digest(named.join(shared, "doc_id", "left_semi")).join(
        dropped.select("doc_id", F.col("text_sha256").alias("__sha")), ["doc_id", "__sha"], "left_anti").dropDuplicates(["doc_id", "__sha"])
    nameless = with_digest(docs.where("doc_id IS NULL")).join(
        decided.select(F.col("text_sha256").alias("__sha")), "__sha", "left_anti").dropDuplicates(["__sha"])
    return reduce(DataFrame.unionByName, [rows.select(*docs.columns) for rows in (alone, rest, nameless)])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group whose shingles overlap.

    Rows that share a doc_id, or have none, all stay: links are known by doc_id, and no text may be lost.
    """
    linked = stored(linked_documents(docs.where("doc_id IS NOT NULL")), "linked-texts")
    others = linked.where("doc_id != component_id").select("doc_id").join(_shared_ids(linked), "doc_id", "left_anti")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def _shared_ids(rows: DataFrame) -> DataFrame:
    """The doc_ids that several rows have."""
    return rows.groupBy("doc_id").count().where("count > 1").select("doc_id")


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    hidden = pseudonymised(docs, spark.conf.get(KEY_CONF, "pitchlake")).withColumnRenamed("text", "__text")
    return _with_text(docs, hidden, "__text")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenised documents into training sequences."""
    return packed_files(docs)


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` with the text in column ``text`` and its length in n_chars, where there is one."""
    new = {"text": F.col(text), "n_chars": F.length(text)}
    return changed.select(*[new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col(f"`{f.name}`")
                            for f in docs.schema])


STAGES = [("quality rules", quality_rules), ("exact dedup", exact_dedup), ("near duplicates", near_dedup),
          ("personal data", personal_data), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
