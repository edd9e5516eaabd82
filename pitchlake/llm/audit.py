"""What each filter of a chain removes, for every order in which the filters can run.

A document is described by the set of filters that it fails, a mask with one bit
per filter. All orders are known beforehand, so only the masks are counted over
the corpus: every mask is folded across the array of orders with SQL functions,
and the weighted steps of all masks are added up position by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.llm.lets import let

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "[#$%&*|]"
# Few words, repetitive, shouted, full of symbols, and a copy of an earlier document.
FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _mask(failures: Sequence[Column]) -> Column:
    """An integer with bit i set where failure i holds."""
    return reduce(lambda a, b: a + b, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures)])


def text_failures(text: Column) -> Column:
    """The mask of the filters that judge a text on its own (all but the last of :data:`FILTERS`)."""
    def judged(words: Column) -> Column:
        few = F.size(words) < MIN_WORDS
        repetitive = 100 * F.size(F.array_distinct(words)).cast("long") < MIN_DISTINCT_PERCENT * F.size(words).cast("long")
        capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
        return _mask([few, repetitive, 100 * capitals > MAX_CAPITALS_PERCENT * F.length(text).cast("long"), text.rlike(SYMBOLS)])

    return let(F.array_remove(F.split(text, SPACE), ""), judged)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail each set of filters: part, mask, n, good, toxic.

    The part is the language (null: the empty string). A document is a copy when
    any smaller doc_id has the same text; a null doc_id counts as the largest. A
    null text is empty. ``good`` and ``toxic`` count the documents with a label
    row that says so. Rows that repeat a doc_id each count. An empty table gives
    no rows.
    """
    text, last = F.coalesce("text", F.lit("")), 1 << (len(FILTERS) - 1)
    facts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                        text_failures(text).alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    # Copies are counted per document first, then per text, so that no text gathers its documents in one task.
    ids = facts.join(marks, "doc_id", "left").groupBy("digest", "doc_id", *kind).agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "n")
    texts = ids.groupBy("digest", *kind).agg(F.sum("n").alias("n"), F.min(order).alias("first"))
    earliest = F.min(F.struct("first.late", "first.doc_id")).over(Window.partitionBy("digest"))
    first = F.when(F.struct("first.late", "first.doc_id") == earliest, F.col("first.n")).otherwise(0)
    return texts.select(*kind, "n", first.alias("firsts")).select(*kind, F.inline(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("firsts").alias("rows")),
        F.struct(F.lit(last).alias("copy"), (F.col("n") - F.col("firsts")).alias("rows"))))).where("rows > 0") \
        .groupBy("part", (F.col("mask") + F.col("copy")).alias("mask")).agg(
            F.sum("rows").alias("n"), F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic"))


def _steps(orders: Column) -> Column:
    """One weighted struct per order and step, in that order, for a row of :func:`failure_counts`."""
    mask = F.col("mask")

    def step(done: Column, bit: Column) -> Column:
        fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(done["seen"]) != 0
        removed = fails & ~gone

        def weighted(holds: Column, weight: str) -> Column:
            return F.when(holds, F.col(weight)).otherwise(F.lit(0).cast("long"))

        row = F.struct(weighted(~fails & ~gone, "n").alias("kept"), weighted(removed, "n").alias("removed"),
                       weighted(fails & gone, "n").alias("redundant"), weighted(mask == bit, "n").alias("unique_fails"),
                       weighted(removed, "good").alias("good_lost"), weighted(removed, "toxic").alias("toxic_lost"))
        return F.struct((done["seen"] + bit).alias("seen"), F.concat(done["steps"], F.array(row)).alias("steps"))

    none = F.struct(F.lit(0).alias("seen"), F.array().cast(
        f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, none, step, lambda done: done["steps"])))


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of every filter at every step of every order, one letter of ``filters`` per bit of the mask.

    Takes part, mask, n, good and toxic; returns part, filter_order, step, the
    document counts of :data:`COUNTS` and shapley, what the step's filter removes
    summed over all orders. The number of steps grows with the factorial of the
    number of filters, not with the corpus.
    """
    orders = list(permutations(range(len(filters))))
    bits = F.array(*[F.array(*[F.lit(1 << i) for i in order]) for order in orders])
    names = F.array(*[F.lit("".join(filters[i] for i in order)) for order in orders])
    added = counts.select("part", F.posexplode(_steps(bits)).alias("at", "x")) \
        .groupBy("part", "at").agg(*[F.sum(f"x.{c}").alias(c) for c in COUNTS])
    placed = added.withColumn("step", F.col("at") % len(filters) + 1) \
        .withColumn("filter_order", F.get(names, F.floor(F.col("at") / len(filters)).cast("int")))
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return placed.select("part", "filter_order", "step", *COUNTS, F.sum("removed").over(same_filter).alias("shapley"))


def corpus_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the filters over every row of ``documents``, with the quality and toxicity of ``labels``."""
    return audit_orders(failure_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                       spark.read.parquet(f"{sf_dir}/labels.parquet")))
