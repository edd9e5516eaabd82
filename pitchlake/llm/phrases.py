"""Phrases whose words occur together more often than their own counts suggest.

A phrase of two to five words scores low where one of its cuts into two parts has
frequent parts, so no phrase can score higher than its first or last word alone
allows. The search grows phrases from the rarest words first, one word at a time,
counting only extensions of phrases that are frequent themselves. It ends for a
language once no word left out could still reach the score of the last phrase
asked for, ties included.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.llm.storage import stored
from pitchlake.llm.words import mix, span_hashes, text_bytes

MAX_WORDS = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"
# Texts are cut into pieces at these characters, and pieces into words at spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
# The first search tries the rarest words, up to this share of all word occurrences.
FIRST_SHARE = 0.5
# Bits in the filter of phrases that may be grown. A fuller filter only lets more infrequent phrases be counted.
FILTER_BITS = 1 << 25
_SLICE_BYTES = 8 << 20

_KIND = bytes(1 if c in SPACES else 2 if c in PIECE_ENDS else 0 for c in range(256))
_LOWER = bytes(range(256)).lower()


class KeySet:
    """A set of 64-bit keys in a fixed number of bits; it may hold keys that were never added, always the same ones."""

    def __init__(self, keys: DataFrame, bits: int = FILTER_BITS):
        slot = F.pmod("key", F.lit(bits))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
        words = keys.select(F.floor(slot / 64).cast("int").alias("at"), bit.alias("bit")) \
            .groupBy("at").agg(F.bit_or("bit").alias("word")).toArrow()
        self.bits, self.words = bits, np.zeros(bits // 64, np.int64)
        self.words[words["at"].to_numpy()] = words["word"].to_numpy()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.view(np.int64) % self.bits
        return (self.words[slot >> 6] >> (slot & 63)) & 1 == 1


class _Text:
    """The words of a text column, lower-cased, with a hash of each and the piece of text that it lies in."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, at = text_bytes(texts)
        kind = np.frombuffer(data.tobytes().translate(_KIND), np.uint8)
        solid = kind == 0
        begins, ends = np.empty(len(data), bool), np.empty(len(data), bool)
        begins[:1], ends[-1:] = solid[:1], solid[-1:]
        np.greater(solid[1:], solid[:-1], out=begins[1:])
        np.greater(solid[:-1], solid[1:], out=ends[:-1])
        edge = np.unique(at)
        edge = edge[(edge > 0) & (edge < len(data))]
        begins[edge], ends[edge - 1] = solid[edge], solid[edge - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, at)))
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), start) + row
        self.language = languages.dictionary_encode()
        seeds = np.array([int.from_bytes((x.as_py() + "\0" * 8).encode()[:8], "little") + len(x.as_py()) for x in self.language.dictionary], np.uint64)
        letters = np.frombuffer(data[solid].tobytes().translate(_LOWER), np.uint8)
        stop = np.cumsum(end - start)
        self.row, self.hash = row, span_hashes(letters, stop - (end - start), stop)
        self.seed = seeds[self.language.indices.to_numpy()][row] if len(row) else self.hash
        self.letters, self.stop = letters, stop

    def keys(self, words: int) -> np.ndarray:
        """A key of every phrase of so many words, by place of its first word; phrases across pieces have one too."""
        n = max(len(self.hash) - words + 1, 0)
        return reduce(lambda h, k: mix(h, self.hash[k:k + n]), range(words), self.seed[:n])

    def together(self, words: int) -> np.ndarray:
        """Whether the phrase of so many words at each place lies within one piece."""
        n = max(len(self.hash) - words + 1, 0)
        return self.piece[:n] == self.piece[words - 1:][:n]

    def phrases(self, first: np.ndarray, words: int) -> pa.Array:
        """The phrases that start at these words, their words joined by single spaces."""
        before = np.concatenate([[0], self.stop])
        parts = []
        for k in range(words):
            start, end = before[first + k], before[first + k + 1]
            offsets = np.concatenate([[0], np.cumsum(end - start)])
            parts.append(pa.LargeStringArray.from_buffers(
                len(first), pa.py_buffer(offsets), pa.py_buffer(self.letters[_spans(start, end - start)])))
        return pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indexes of all spans, one span after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def _over_texts(docs: DataFrame, rows: Callable[[_Text], pa.Table], schema: str) -> DataFrame:
    """``rows`` of all texts, a few megabytes of them at a time."""
    def each(batches):
        for batch in batches:
            held = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(held // _SLICE_BYTES)) + 1):
                if len(part):
                    some = batch.slice(part[0], len(part))
                    yield from rows(_Text(some["text"], some["lang"])).to_batches()

    return docs.mapInArrow(each, schema)


def _grown(docs: DataFrame, words: int, least: int, common: KeySet, tried: KeySet, shorter: KeySet) -> KeySet:
    """The keys of all phrases of so many words that may occur ``least`` times.

    All their words are ``common``, the first or the last is ``tried``, and one of
    the ``shorter`` phrases is left without the word on the other side.
    """
    def rows(text: _Text) -> pa.Table:
        key = text.keys(words)
        n = len(key)
        word, less = text.keys(1), shorter.holds(text.keys(words - 1))
        known, rare = common.holds(word), tried.holds(word)
        keep = text.together(words) & known[:n] & known[words - 1:][:n] & ((rare[:n] & less[:n]) | (rare[words - 1:][:n] & less[1:][:n]))
        key, count = np.unique(key[keep], return_counts=True)
        return pa.table({"key": key.view(np.int64), "n": count})

    return KeySet(_over_texts(docs, rows, "key long, n long").groupBy("key").agg(F.sum("n").alias("f")).where(F.col("f") >= least),
                  common.bits)


def _counted(docs: DataFrame, wanted: dict[int, KeySet | None], least: int, tried: KeySet | None = None) -> DataFrame:
    """Phrases that occur ``least`` times or more: lang, phrase, size in words, key, inner and f.

    ``wanted`` gives the phrases to count by their number of words, None meaning
    all. ``inner`` tells whether a phrase both starts and ends with a ``tried`` word.
    """
    names = ["lang", "phrase", "size", "key", "inner", "n"]

    def rows(text: _Text) -> pa.Table:
        rare = tried.holds(text.keys(1)) if tried else np.ones(len(text.hash), bool)
        out = []
        for size, keys in wanted.items():
            key = text.keys(size)
            first = np.flatnonzero(text.together(size) if keys is None else text.together(size) & keys.holds(key))
            # Within these few megabytes of text, a phrase is known by its key.
            key, place, count = np.unique(key[first], return_index=True, return_counts=True)
            first = first[place]
            lang = pa.DictionaryArray.from_arrays(text.language.indices.take(pa.array(text.row[first])), text.language.dictionary)
            out.append(pa.table([lang.dictionary_decode(), text.phrases(first, size).cast(pa.string()), pa.array(np.full(len(first), size, np.int32)),
                                 pa.array(key.view(np.int64)), pa.array(rare[first] & rare[first + size - 1]), pa.array(count)], names))
        return pa.concat_tables(out)

    return _over_texts(docs, rows, "lang string, phrase string, size int, key long, inner boolean, n long") \
        .groupBy("lang", "phrase").agg(*[F.first(c).alias(c) for c in names[2:5]], F.sum("n").alias("f")).where(F.col("f") >= least)


def _scored(words: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Score of every phrase that starts and ends with a tried word, except those that a longer phrase stands for."""
    parts = F.split("phrase", " ")
    size = F.size("parts")

    def joined(first: int, count: str) -> str:
        return f"array_join(slice(parts, {first}, {count}), ' ')"

    known = words.select("lang", "phrase", "f").unionByName(phrases.select("lang", "phrase", "f"))
    longer = phrases.withColumn("parts", parts).where("size > 2").select("lang", "f", F.explode(F.array(
        F.expr(joined(1, "size(parts) - 1")), F.expr(joined(2, "size(parts) - 1")))).alias("phrase"))
    open_phrases = phrases.where("inner").join(longer.distinct(), ["lang", "phrase", "f"], "left_anti")
    cuts = open_phrases.withColumn("parts", parts).select("lang", "phrase", F.col("f").alias("a"), "parts", F.explode(
        F.sequence(F.lit(1), size - 1)).alias("k")).select(
            "lang", "phrase", "a", "k", F.expr(joined(1, "k")).alias("head"), F.expr(joined("k + 1", "size(parts) - k")).alias("tail"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    score = F.expr("cast(1000 as decimal(4,0)) * a * n div (cast(l as decimal(19,0)) * r)")
    return cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals.select("lang", "n"), "lang") \
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, max_words: int = MAX_WORDS,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """The highest-scoring phrases of every language: lang, rank, phrase, a, l, r, n and score.

    A phrase has two to ``max_words`` words that follow one another within a piece
    and occurs ``least`` times or more, ``a`` times in all. Its score is
    1000 * a * n / (l * r), rounded down, for the cut that gives the least: ``l``
    and ``r`` count its two parts, ``n`` all words of the language. A phrase that
    only occurs within one longer phrase is left out. Equal scores are ordered by
    ``a``, then by the bytes of the phrase.

    Languages are those of column ``lang``, null being ``und``. A-Z are
    lower-cased. Null, empty and blank texts have no words; repeated rows count
    each. An empty table gives no rows.
    """
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    every = stored(_counted(texts, {1: None}, 1), "words")
    words = stored(every.where(F.col("f") >= least), "common-words")
    totals = every.groupBy("lang").agg(F.sum("f").alias("n"))
    # Counts from one power of two up to the next form a band.
    bands = words.groupBy("lang", F.floor(F.log2("f")).cast("int").alias("band")).agg(F.sum("f").alias("held"), F.max("f").alias("most"))
    rarer = F.sum("held").over(Window.partitionBy("lang").orderBy("band"))
    common = KeySet(words, filter_bits)
    finished = []
    # Highest count of a word that phrases may start or end with, by language.
    limits = stored(bands.withColumn("rarer", rarer).join(totals, "lang").groupBy("lang", "n").agg(F.coalesce(
        F.max(F.when(F.col("rarer") <= FIRST_SHARE * F.col("n"), F.col("most"))), F.min("most")).alias("most")), "limits")
    while not limits.isEmpty():
        tried_words = words.join(limits, "lang").where("f <= most")
        tried = KeySet(tried_words, filter_bits)
        now, frequent = texts.join(F.broadcast(limits.select("lang")), "lang", "left_semi"), {1: common}
        for size in range(2, max_words + 1):
            frequent[size] = _grown(now, size, least, common, tried, frequent[size - 1])
        del frequent[1]
        scored = _scored(words, stored(_counted(now, frequent, least, tried), "phrases"), limits)
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = stored(scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top), "best")
        last = best.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))
        left = words.join(limits, "lang").where("f > most").groupBy("lang", "n").agg(F.min("f").alias("next"), F.max("f").alias("all"))
        # A phrase with a word of count f at either end scores 1000 * n / f at most.
        bound = "cast(1000 as decimal(4,0)) * n div"
        following = stored(left.join(last, "lang", "left").where(f"last is null or {bound} next >= last")
                           .select("lang", "n", F.expr(f"coalesce({bound} last, all)").alias("most")), "limits")
        finished.append(best.join(F.broadcast(following.select("lang")), "lang", "left_anti"))
        limits = following
    empty = texts.sparkSession.createDataFrame([], "lang string, phrase string, a long, l long, r long, n long, score long, rank long")
    return reduce(DataFrame.unionByName, finished, empty).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The collocations of every language over all rows of ``documents``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
