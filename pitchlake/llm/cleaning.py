"""Line-first quality rules for documents.

Every line is judged on its own: does it end like a sentence, is it a menu or
a row of separators, is it shouted or full of symbols, is it a stock notice?
Failing lines are removed, and a document that loses too much of its text with
them is rejected. Everything is built from SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.lets import let

WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50

# A line with this many letters is long enough to be judged by its capitals.
SHOUT_LETTERS = 8
# Symbols per word above which a line is not prose.
SYMBOLS_PER_WORD = 0.3
# Lines without closing punctuation count as menu entries up to this many words.
MENU_WORDS = 3
CLOSING = r"[.!?…:;\"'”»)\]。！？][\x20\x09-\x0D]*$"
# Stock notices, and the most words a line may have to be nothing but one.
NOTICE_WORDS = 25
NOTICES = (
    "all rights reserved", "licensed under", "is licensed", "released under the", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "we use cookies", "enable javascript", "lorem ipsum", "powered by",
    "sign up for our newsletter", "click here to",
)


def _without(text: Column, chars: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs more than once."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(p: Column) -> Column:
            same = F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]).eqNullSafe(True)
                            | (x["h"] == F.get(p, k + 1)["h"]).eqNullSafe(True))
            return F.size(F.array_distinct(F.flatten(F.transform(
                same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, repeated))

    def windows(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
        return let(F.transform(starts, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), covered)

    return let(words, windows)


def line_passes(line: Column) -> Column:
    """Whether a line is worth keeping; blank lines are."""
    def judged(x: Column) -> Column:
        def by_length(words: Column) -> Column:
            symbols = F.octet_length(x) - F.octet_length(_without(x, SYMBOLS))
            shouted = (F.upper(x) == x) & (F.length(F.regexp_replace(x, r"\P{Lu}+", "")) >= SHOUT_LETTERS)
            notice = (words <= NOTICE_WORDS) & F.lower(x).rlike("|".join(NOTICES))
            menu = (words <= MENU_WORDS) & ~x.rlike(CLOSING)
            return ~(menu | notice | shouted | (symbols > SYMBOLS_PER_WORD * words))

        # Words are counted by the spaces between them, which is close enough for these limits.
        words = F.octet_length(x) - F.octet_length(F.replace(x, F.lit(" "), F.lit(""))) + 1
        return ~x.rlike(WORD) | let(words, by_length)
    return let(line, judged)


def judge_documents(docs: DataFrame, max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """Count, clean and judge every document.

    Keeps all columns of ``docs`` in a struct ``document`` and adds n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, clean_text
    (the lines that pass), lost_percent (share of the characters in removed
    lines) and kept. A document fails the base rules with fewer than 50 words or
    when more than half of its words lie in repeated windows of three. A null,
    empty or blank text has no words and is rejected. Rows are judged one by
    one, so repeated rows get the same result; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    full = F.filter(lines, lambda x: x.rlike(WORD))
    counted = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), text.alias("text"), _words(text).alias("words"),
        F.length(_without(text, " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        (F.octet_length(text) - F.octet_length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"))
    measured = counted.select(
        "document", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"), "clean_text",
        (100 - 100 * F.length("clean_text") / F.greatest(F.length("text"), F.lit(1))).alias("lost_percent"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_percent") <= max_lost_percent))


def corpus_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_percent")
