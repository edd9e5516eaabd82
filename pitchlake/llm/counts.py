"""Corpus-wide counts of hashed items, answered to the documents that asked.

Documents are dealt into parts of bounded text size. Every part asks for the
counts of its distinct items; requests meet in blocks of the hash range, where
they are added up, and the totals go back to the part in the order asked. An
item that occurs in most documents therefore costs each block one entry per
part, never one per document.

Items are told apart by the upper 48 bits of their hash, so in a corpus of
10^10 distinct items about one in 30,000 shares its count with another.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.storage import text_volume

PART_BYTES = 8 << 20
BLOCK_BYTES = 24 << 20
_KEY_BITS = 48


def asked_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 48-bit keys of item hashes in ascending order, their counts, and each item's place among them."""
    keys, place, count = np.unique(hashes >> np.uint64(64 - _KEY_BITS), return_inverse=True, return_counts=True)
    return keys, count, place


def _packed(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    six = np.frombuffer(data, np.uint8).reshape(-1, 6)
    eight = np.zeros((len(six), 8), np.uint8)
    eight[:, :6] = six
    return eight.view("<u8").ravel()


def added_up(asked: pa.Table) -> pa.Table:
    """Answer the requests of one block: the corpus total of every key asked for, in 64 bits where 32 are too few."""
    keys = [_unpacked(x) for x in asked["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, "<u4") for x in asked["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, weights=counts)[place]
    totals = np.split(sums, np.cumsum([len(k) for k in keys])[:-1])
    wide = [bool(x.max(initial=0) >= 2**32) for x in totals]
    return pa.table({"part": asked["part"], "block": asked["block"], "wide": pa.array(wide, pa.bool_()),
                     "totals": pa.array([x.astype("<u8" if w else "<u4").tobytes() for x, w in zip(totals, wide, strict=True)],
                                        pa.binary())})


def with_counts(docs: DataFrame, items: Callable[[pa.Table], np.ndarray],
                answer: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str,
                part_bytes: int = PART_BYTES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``answer`` to every part of ``docs`` with the corpus counts of its items.

    ``items(part)`` gives the item hashes of a part, repeats included.
    ``answer(part, hashes, totals)`` gets those hashes again, with the corpus
    total of each one, and returns rows of ``schema``.
    """
    volume = text_volume(docs)
    parts, blocks = 1 + volume // part_bytes, 1 + volume // block_bytes
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "doc_id", "text")

    def ask(part: pa.Table) -> pa.Table:
        keys, count, _ = asked_keys(items(part))
        edges = np.searchsorted(keys, _edges(blocks))
        full = [b for b in range(blocks) if edges[b + 1] > edges[b]]
        return pa.table({
            "block": pa.array(full, pa.int64()),
            "part": pa.array([part["part"][0].as_py()] * len(full), pa.int64()),
            "keys": pa.array([_packed(keys[edges[b]:edges[b + 1]]) for b in full], pa.binary()),
            "counts": pa.array([count[edges[b]:edges[b + 1]].astype("<u4").tobytes() for b in full], pa.binary())})

    def reply(part: pa.Table, answers: pa.Table) -> pa.Table:
        hashes = items(part)
        order = np.argsort(answers["block"].to_numpy())
        packed = answers["totals"].to_pylist()
        wide = answers["wide"].to_pylist()
        totals = np.concatenate([np.frombuffer(packed[i], "<u8" if wide[i] else "<u4") for i in order] or [np.zeros(0, "<u4")])
        _, _, place = asked_keys(hashes)
        return answer(part, hashes, totals[place])

    asked = dealt.groupBy("part").applyInArrow(ask, "block long, part long, keys binary, counts binary")
    answers = asked.groupBy("block").applyInArrow(added_up, "part long, block long, wide boolean, totals binary")
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(reply, schema)


def _edges(blocks: int) -> np.ndarray:
    return np.array([(b << _KEY_BITS) // blocks for b in range(blocks + 1)], np.uint64)
