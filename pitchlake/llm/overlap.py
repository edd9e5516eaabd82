"""Documents whose sets of word shingles overlap: the n-gram Jaccard join.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. The join is exact and runs in three steps:

1. Corpus counts of a hash-ordered share of each document's shingles rule out
   documents that have too few shingles in common with anyone.
2. The remaining sets, copies reduced to one, meet in groups of sets that have
   one of their rarest shingles in common. Any two sets that link are in some
   group together, while a passage in many documents brings none together.
3. Each group multiplies its sparse document-by-shingle matrix with its
   transpose, block by block, and keeps the pairs that reach the threshold.
   Only links that join new documents to a component are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.components import component_labels
from pitchlake.llm.counts import with_counts
from pitchlake.llm.storage import stored
from pitchlake.llm.words import mix, shingles, split_words

SHINGLE_WORDS = 5
PERCENT = 80
GROUP_SETS = 1000
_CELLS = 4_000_000
_SET = np.uint64(5)


def linked_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT,
                     group_sets: int = GROUP_SETS) -> DataFrame:
    """Component of every document in the graph of overlapping shingle sets.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links. A document with fewer than ``words`` words has its whole word
    sequence as one shingle; one with null, empty or blank text has none and
    links with nothing. ``percent`` is the least similarity in percent. Groups
    of more than ``group_sets`` sets are split into blocks that are compared
    pair by pair. Rows that repeat a doc_id each give a row with one component.
    An empty table gives no rows.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def lowest(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        row, item = shingles(split_words(part["text"]), words)
        size = np.bincount(row, minlength=len(part))
        place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
        return row, item, size, place < _share(size, percent, size // 10)[row]

    def items(part: pa.Table) -> np.ndarray:
        _, item, _, low = lowest(part)
        return item[low]

    def answer(part: pa.Table, hashes: np.ndarray, totals: np.ndarray) -> pa.Table:
        row, item, size, low = lowest(part)
        common = np.bincount(row[low], weights=totals > 1, minlength=len(part))
        # The partner's own share holds at least percent / 100 of this one's margin.
        needed = np.maximum(1, (size // 10) * percent // 100 - 1)
        candidate = common >= needed
        ends = np.cumsum(size)
        data = item.astype("<u8").tobytes()
        sets = [data[8 * (e - n):8 * e] if c else None for e, n, c in zip(ends, size, candidate, strict=True)]
        name = size.astype(np.uint64)
        filled = np.flatnonzero(size)
        if len(filled):
            name[filled] = mix(name[filled], np.add.reduceat(mix(item, _SET), ends[filled] - size[filled]))
        return pa.table({"doc_id": part["doc_id"], "n_shingles": pa.array(size, pa.int64()),
                         "set_name": pa.array(name.view(np.int64)), "shingles": pa.array(sets, pa.binary())})

    seen = stored(with_counts(docs, items, answer,
                              f"doc_id {doc_id}, n_shingles long, set_name long, shingles binary"), "shingles")
    held = seen.where("shingles is not null")
    firsts = held.groupBy("set_name", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = held.select("doc_id", "set_name", "n_shingles").join(firsts, ["set_name", "n_shingles"]) \
        .groupBy("doc_id").agg(F.min("first").alias("first"))
    sets = stored(held.join(firsts.select(F.col("first").alias("doc_id"), "set_name"), ["doc_id", "set_name"])
                  .groupBy("doc_id").agg(F.first("shingles").alias("shingles")), "sets")
    labels = component_labels(_links(sets, percent, group_sets))
    found = copies.join(labels, F.col("first") == F.col("node"), "left") \
        .select(F.col("doc_id").alias("member"), F.coalesce("component", "first").alias("found"))
    return seen.join(found, F.col("doc_id") == F.col("member"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))


def _share(size: np.ndarray, percent: int, margin: np.ndarray | int) -> np.ndarray:
    """How many lowest-hash shingles of a set must meet those of any partner, ``margin`` + 1 of them at least."""
    return size - -(-percent * size // 100) + 1 + margin


def _links(sets: DataFrame, percent: int, group_sets: int) -> DataFrame:
    """Links (a, b) that connect all sets whose similarity reaches ``percent``."""
    keys = stored(_rare_items(sets, percent), "items")
    # Sets that share an item meet under the smallest-hashed set that has it.
    rank = F.struct(F.xxhash64("doc_id").alias("h"), F.col("doc_id").alias("hub"))
    hubs = keys.groupBy("item").agg(F.min(rank).alias("least"), F.count("*").alias("n")).where("n > 1") \
        .select("item", F.col("least.hub").alias("hub"))
    members = stored(keys.join(hubs, "item").select("hub", "doc_id").distinct(), "groups")
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / group_sets).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.col("blocks")).cast("int")
    dealt = members.join(sizes, "hub").select("hub", "doc_id", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .select("doc_id", "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return dealt.join(sets, "doc_id").groupBy("hub", "low", "high") \
        .applyInArrow(lambda group: _group_links(group, percent), "a long, b long")


def _rare_items(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles (doc_id, item) in which sets that link must meet: the rarest ones of each set."""

    def items(part: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(part["text"].to_pylist()), "<u8")

    def answer(part: pa.Table, hashes: np.ndarray, totals: np.ndarray) -> pa.Table:
        size = pc.binary_length(part["text"]).to_numpy().astype(np.int64) // 8
        row = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((hashes, totals, row))
        place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
        met = order[(place < _share(size, percent, 0)[row]) & (totals[order] > 1)]
        return pa.table({"doc_id": part["doc_id"].take(pa.array(row[met])), "item": pa.array(hashes[met].view(np.int64))})

    return with_counts(sets.withColumnRenamed("shingles", "text"), items, answer, "doc_id long, item long")


def _group_links(group: pa.Table, percent: int) -> pa.Table:
    """Search each component from a first set outwards, multiplying blocks of found sets with those not yet found."""
    ids = group["doc_id"].to_numpy()
    items = [np.frombuffer(x, "<u8") for x in group["shingles"].to_pylist()]
    size = np.array([len(x) for x in items], np.int64)
    _, inverse, column = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), size)
    shared = column[inverse] > 1
    row, col = row[shared], inverse[shared]
    first = np.searchsorted(row, np.arange(len(ids) + 1))
    by_col = np.argsort(col, kind="stable")
    holders = row[by_col]
    begins = np.searchsorted(col[by_col], np.arange(len(column) + 1))
    left = np.ones(len(ids), bool)
    a, b = [], []
    for seed in range(len(ids)):
        if not left[seed]:
            continue
        left[seed] = False
        todo = [seed]
        while todo and left.any():
            weight, block = 0, []
            while todo and (not block or weight < _CELLS):
                block.append(todo.pop())
                mine = col[first[block[-1]]:first[block[-1] + 1]]
                weight += int((begins[mine + 1] - begins[mine]).sum()) + len(ids)
            found = _reached(np.array(block), size, percent, col, first, begins, holders, left)
            left[found] = False
            a += [ids[seed]] * len(found)
            b += ids[found].tolist()
            todo += found.tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _reached(block, size, percent, col, first, begins, holders, left) -> np.ndarray:
    """Sets still ``left`` whose overlap with one in ``block`` reaches the threshold."""
    width = first[block + 1] - first[block]
    cols = col[_spans(first[block], width)]
    owner = np.repeat(np.arange(len(block)), width)
    runs = begins[cols + 1] - begins[cols]
    other = holders[_spans(begins[cols], runs)]
    owner = np.repeat(owner, runs)
    keep = left[other]
    overlap = np.bincount(owner[keep] * len(size) + other[keep], minlength=len(block) * len(size)) \
        .reshape(len(block), len(size))
    union = size[block][:, None] + size[None, :] - overlap
    return np.flatnonzero(((100 * overlap >= percent * union) & (overlap > 0)).any(axis=0))


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indexes of all spans, one span after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def corpus_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle-overlap component of every row of ``documents``."""
    return linked_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
