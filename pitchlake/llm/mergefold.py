"""Byte-level BPE encoding and decoding with SQL functions.

Documents stay in their partitions. Neighbouring ones are taken together as a
block of bounded text size: the block's texts are split into pieces, and each
distinct piece that is no token as it stands is encoded once, by folding over the
array of its bytes. Every step of the fold finds the neighbours of lowest rank in
a literal map and merges them wherever they occur in the piece. The ids of the
block's documents are then put together from those of their pieces.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.encoder import WIDE_SPACE
from pitchlake.llm.lets import let
from pitchlake.llm.words import text_bytes

# How the vocabulary's texts are split before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 8 << 20
_SLOTS = 131_071


def read_ranks(path: str | None = None) -> list[str]:
    """Byte sequences by rank, from a file of base64 tokens and ranks (by default in the folder TOKENIZER_DIR names).

    Bytes are held as characters of the same number (ISO-8859-1).
    """
    lines = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_text().split("\n")
    ranked = {int(rank): base64.b64decode(token).decode("latin-1") for token, rank in (x.split() for x in lines if x)}
    return [ranked[i] for i in range(len(ranked))]


def pair_map(tokens: list[str]) -> str:
    """JSON of a map from pairs of neighbouring tokens to the token that they merge into, followed by the pair.

    Each token is one character. The map is cut into small ones by a checksum of the pair, so that a lookup reads one of them.
    """
    rank = {token: i for i, token in enumerate(tokens)}
    slots: list[dict[str, str]] = [{} for _ in range(_SLOTS)]
    for i, token in enumerate(tokens):
        for cut in range(1, len(token)):
            left, right = rank.get(token[:cut]), rank.get(token[cut:])
            if left is not None and right is not None:
                pair = chr(left + 1) + chr(right + 1)
                slots[zlib.crc32(pair.encode()) % _SLOTS][pair] = chr(i + 1) + pair
    return json.dumps(slots, ensure_ascii=False, separators=(",", ":"))


def all_encoded(pieces: Column, tokens: list[str]) -> Column:
    """Many pieces of text as strings of tokens, given as strings of the tokens of their bytes (character i + 1 is token i)."""
    # Read once per row: a constant of the plan this large would be compared by every rule of the optimizer.
    literal = F.when(pieces.isNotNull(), F.lit(pair_map(tokens)))
    merges = F.from_json(literal, "array<map<string,string>>", {"maxStringLen": str(2**31 - 1)})
    return let(merges, lambda m: F.transform(pieces, lambda piece: _encoded(piece, m)))


def _encoded(piece: Column, merges: Column) -> Column:
    def merge(left: Column, right: Column) -> Column:
        pair = F.concat(left, right)
        return F.try_element_at(F.get(merges, (F.crc32(pair.cast("binary")) % _SLOTS).cast("int")), pair)

    def merged(state: Column, _: Column) -> Column:
        def lowest(parts: Column) -> Column:
            return F.array_min(F.transform(F.slice(parts, 2, F.size(parts)), lambda right, i: merge(F.get(parts, i), right)))

        def applied(best: Column) -> Column:
            text = F.when(best.isNull(), state["text"]).otherwise(F.replace(state["text"], F.substring(best, 2, 2), F.substring(best, 1, 1)))
            return F.struct(text.alias("text"), best.isNull().alias("done"))

        return F.when(state["done"], state).otherwise(let(let(F.split(state["text"], ""), lowest), applied))

    return F.aggregate(F.split(piece, ""), F.struct(piece.alias("text"), F.lit(False).alias("done")), merged, lambda state: state["text"])


def encode_documents(docs: DataFrame, ranks_file: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id and token ids of every document; null and empty texts have none, repeated rows are encoded each."""
    tokens = read_ranks(ranks_file)
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, known = regex.compile(PIECES).findall, _known_pieces(tokens)
        byte_names = [chr(tokens.index(chr(b)) + 1) for b in range(256)]
        for batch in batches:
            for block in _blocks(batch, block_bytes):
                word_number = defaultdict(count().__next__)
                piece_number = defaultdict(count(len(tokens)).__next__, known)
                words = [np.fromiter(map(word_number.__getitem__, _spaced_words(t.as_py())), np.int32) for t in block["text"]]
                pieces = [[piece_number[p] for p in find(word)] for word in word_number]
                letters, ends = text_bytes(pa.array(islice(piece_number, len(known), None), pa.string()))
                spelled = "".join(map(byte_names.__getitem__, letters.tobytes()))
                row = {"doc_id": block["doc_id"], "words": _lists(words), "pieces": _lists(pieces),
                       "letters": pa.array([spelled[a:b] for a, b in pairwise(ends.tolist())], pa.string())}
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in row.values()], list(row))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, words, pieces, merged = (batch[c][i].values for c in ("doc_id", "words", "pieces", "merged"))
                merged = _lists([np.frombuffer(text.encode("utf-32-le"), "<i4") - 1 for text in merged.to_pylist()])
                whole = pa.ListArray.from_arrays(pa.array(np.arange(len(tokens) + 1, dtype=np.int32)), pa.array(np.arange(len(tokens), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([ids, _put_together(words, _put_together(pieces, pa.concat_arrays([whole, merged])))],
                                                 ["doc_id", "ids"])

    lists = "array<array<int>>"
    return docs.select("doc_id", "text") \
        .mapInArrow(split, f"doc_id array<{doc_id}>, words {lists}, pieces {lists}, letters array<string>") \
        .select("doc_id", "words", "pieces", all_encoded(F.col("letters"), tokens).alias("merged")) \
        .mapInArrow(join, f"doc_id {doc_id}, ids array<int>")


def _blocks(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with texts of about ``limit`` bytes together; a longer text is a block of its own rows."""
    ends = text_bytes(batch["text"])[1]
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + limit, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def _lists(rows: list) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *rows]) if not rows or isinstance(rows[0], np.ndarray)
                                                             else np.fromiter((x for row in rows for x in row), np.int32, ends[-1])))


def _put_together(numbers: pa.ListArray, parts: pa.ListArray) -> pa.ListArray:
    """Each list of numbers replaced by the parts of these numbers, end to end."""
    length, first = parts.value_lengths().to_numpy(), parts.offsets.to_numpy()
    chosen = numbers.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(length[chosen])]).astype(np.int32)
    at = np.arange(ends[-1], dtype=np.int32) + np.repeat(first[chosen] - ends[:-1], length[chosen])
    offsets = numbers.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]]), pa.array(parts.values.to_numpy()[at]))


def _spaced_words(text: str | None) -> list[str]:
    """A text cut before its spaces, where a piece always starts; texts with wider white space stay whole."""
    if not text or WIDE_SPACE.search(text):
        return [text or ""]
    first, *later = text.split(" ")
    return [first, *[" " + word for word in later]]


def _known_pieces(tokens: list[str]) -> dict[str, int]:
    """Pieces that are tokens as they stand, with their ids."""
    texts = ((rank, t.encode("latin-1").decode(errors="ignore")) for rank, t in enumerate(tokens))
    # A token that ends within a character is no text of its own.
    return {text: rank for rank, text in texts if text.encode().decode("latin-1") == tokens[rank]}


def decoded(ids: Column, tokens: list[str]) -> Column:
    """The bytes that token ids stand for."""
    table = F.from_json(F.lit(json.dumps(tokens)), "array<string>", {"maxStringLen": str(2**31 - 1)})
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")


def corpus_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every row of ``documents``, decode it again and give digests of both."""
    ids = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(decoded(F.col("ids"), read_ranks()), 256).alias("decoded_sha256"))
