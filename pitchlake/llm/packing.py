"""Packing tokenised documents into sequences of a fixed window.

Documents are cut at multiples of the window, so only their last pieces are
shorter. How many pieces there are of each length is all that a packing plan
needs: combinations of two and three lengths that fill a window exactly are
enumerated, non-negative least squares finds how often to repeat each one to
match the histogram, the counts are rounded down, and what is left is packed
greedily, largest first. The plan depends on the window, not on the number of
documents; pieces find their place in it from their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.llm.encoder import description, encoder
from pitchlake.llm.storage import stored

WINDOW = 2048
END_ID = 1
RANK_ROWS = 100_000
# Without ids to hold, a worker has room to remember rarer words too.
REMEMBERED_WORDS = 400_000
# Combinations of three lengths are formed among this many most frequent lengths.
_FREQUENT = 96
_SWEEPS = 40


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW, end_id: int = END_ID,
                 with_ids: bool = True, remembered: int | None = None) -> DataFrame:
    """Tokenise documents, add ``end_id`` to each and cut them at multiples of ``window``.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit
    integers), doc_tokens and, if wanted, ids. A null or empty text is its end
    id alone. Repeated rows are tokenised each. A worker keeps the ids of
    ``remembered`` words (see :class:`pitchlake.llm.encoder.Encoder`).
    """
    text, end = description(tokenizer_file), np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = encoder(text, remembered).encode
        for batch in batches:
            row, start, ids, total = [], [], [], []
            for i, t in enumerate(batch["text"]):
                data = encode(t.as_py()) + end
                for at in range(0, len(data), 4 * window):
                    row.append(i)
                    start.append(at // 4)
                    ids.append(data[at:at + 4 * window])
                    total.append(len(data) // 4)
            length = np.array([len(x) // 4 for x in ids], np.int64)
            columns = {"doc_id": batch["doc_id"].take(pa.array(row, pa.int64())), "start": pa.array(start, pa.int64()),
                       "length": pa.array(length), "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                       "doc_tokens": pa.array(total, pa.int64())}
            if with_ids:
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_pydict(columns)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {doc_id}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids)


def fill_plan(histogram: dict[int, int], window: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, at most ``window`` together, with repeat counts that use up ``histogram``."""
    left = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [({window: 1}, int(left[window]))] if left[window] else []
    left[window] = 0
    patterns = _full_patterns(left, window)
    for pattern, times in sorted(zip(patterns, _repeats(patterns, left), strict=True), key=lambda x: -x[1]):
        need = {length: pattern.count(length) for length in pattern}
        times = min(int(times), *(int(left[k]) // m for k, m in need.items()))
        if times:
            plan.append((need, times))
            for length, m in need.items():
                left[length] -= m * times
    lengths = [int(x) for x in np.flatnonzero(left)]
    while lengths:
        need, room = {}, window
        while room and (at := bisect_right(lengths, room)):
            length = lengths[at - 1]
            while at and need.get(length, 0) == left[length]:
                at -= 1
                length = lengths[at - 1]
            if not at:
                break
            take = min(room // length, int(left[length]) - need.get(length, 0))
            need[length] = need.get(length, 0) + take
            room -= take * length
        times = min(int(left[k]) // m for k, m in need.items())
        plan.append((need, times))
        for length, m in need.items():
            left[length] -= m * times
        lengths = [x for x in lengths if left[x]]
    return plan


def _full_patterns(left: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Two or three lengths in stock that fill the window exactly."""
    stock = [int(x) for x in np.flatnonzero(left)]
    found = [(a, window - a) for a in stock if 2 * a <= window and left[window - a]]
    frequent = sorted(stock, key=lambda x: -left[x])[:_FREQUENT]
    found += {tuple(sorted((a, b, window - a - b))) for i, a in enumerate(frequent) for b in frequent[i:]
              if a + b < window and left[window - a - b]}
    return found


def _repeats(patterns: list[tuple[int, ...]], left: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose combined lengths come closest to the histogram (coordinate descent)."""
    times, rest = np.zeros(len(patterns)), left.astype(float)
    for _ in range(_SWEEPS):
        for i, pattern in enumerate(patterns):
            norm = sum(pattern.count(k) for k in pattern)
            step = max(-times[i], sum(rest[k] for k in pattern) / norm)
            if step:
                times[i] += step
                for k in pattern:
                    rest[k] -= step
    return times


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Place pieces of 1 to ``window`` tokens into sequences.

    ``pieces`` has doc_id, start, length and ids_crc32, and must give the same
    rows when read twice. Adds sequence_id and offset; the pieces of a sequence
    follow each other without gaps from 0. An empty table gives no rows.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, sequence, used = [], 0, dict.fromkeys(histogram, 0)
    for need, times in fill_plan(histogram, window):
        offset = 0
        for length, m in need.items():
            slots.append((length, used[length], sequence, m, offset))
            used[length] += m * times
            offset += m * length
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)

    salts = 1 + sum(histogram.values()) // RANK_ROWS
    salted = pieces.withColumn("__salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = salted.groupBy("length", "__salt").agg(F.count("*").alias("n")) \
        .select("length", "__salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__salt").orderBy("doc_id", "start", "ids_crc32")
    ranked = salted.withColumn("__rank", F.row_number().over(within) - 1).join(counts, ["length", "__salt"]) \
        .select(*pieces.columns, (F.col("__before") + F.col("__rank")).alias("__rank"))

    def place(batches):
        keys = (slots[:, 0] << 40) + slots[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "__rank"))
            at = slots[np.searchsorted(keys, (length << 40) + rank, side="right") - 1]
            turn = rank - at[:, 1]
            kept = batch.drop_columns(["__rank"])
            yield kept.append_column("sequence_id", pa.array(at[:, 2] + turn // at[:, 3])) \
                .append_column("offset", pa.array(at[:, 4] + turn % at[:, 3] * length))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """Training sequences: sequence_id, ids, and the documents in them with their offsets.

    Repeated rows and rows without doc_id are packed each.
    """
    return packed_files(stored(docs.select("doc_id", "text"), "texts"), tokenizer_file, window)


def packed_files(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """:func:`packed_sequences` of a table just as it is read from Parquet files, without storing it again."""
    # A row is known by its place in the files: doc_id may repeat or be null.
    place = [F.xxhash64("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]
    rows = docs.select(F.struct("doc_id", *place).alias("doc_id"), "text")
    pieces = stored(token_pieces(rows, tokenizer_file, window, with_ids=False), "pieces") \
        .select("doc_id.*", "start", "length", "ids_crc32")
    # Tokenising again for the ids takes less than keeping them on disk until the plan is known.
    ids = token_pieces(rows, tokenizer_file, window).select("doc_id.__file", "doc_id.__row", "start", "ids")
    placed = pack(pieces, window).join(ids, ["__file", "__row", "start"])
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    return placed.groupBy("sequence_id").agg(ordered.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"),
        F.transform("parts", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["start"].alias("start"),
                                                p["offset"].alias("offset"), p["length"].alias("length"))).alias("documents"))


def corpus_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every row of ``documents`` goes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(stored(token_pieces(docs, with_ids=False, remembered=REMEMBERED_WORDS), "pieces"))
