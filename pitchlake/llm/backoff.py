"""Language-model scores from n-gram counts over the whole corpus.

Stupid backoff: a word scores the count of the n-gram it ends divided by the
count of the words before it when that n-gram occurs at least ``min_count`` times
in the corpus, otherwise 0.4 times its score in the next shorter n-gram, down to
its own relative frequency. Scores are natural logarithms summed per document. The count tables are partitioned by hash and
joined to each document's n-grams; no table is collected or broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchlake.llm.counts import with_counts
from pitchlake.llm.words import Words, mix, split_words

BACKOFF = 0.4
_TOTAL = np.uint64(0)  # the item that counts all words


def _grams(words: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 2 to ``order``, the place of the last word of every n-gram and the n-gram's hash."""
    found = []
    for n in range(2, order + 1):
        last = np.arange(n - 1, len(words.row))
        last = last[words.row[last] == words.row[last - n + 1]]
        gram = np.full(len(last), n, np.uint64)
        for back in range(n - 1, -1, -1):
            gram = mix(gram, words.hash[last - back])
        found.append((last, gram))
    return found


def score_documents(docs: DataFrame, min_count: int = 2, order: int = 2) -> DataFrame:
    """Score every document against the counts of all n-grams of up to ``order`` words in all of them.

    Returns doc_id, n_words, n_backed_off (words scored by their own frequency
    because their pair is rarer than ``min_count``), log_score (sum) and
    mean_log_score. Words are runs of non-space characters, A-Z folded. A null,
    empty or blank text has no words, log_score 0 and a null mean. Repeated
    rows each count and are each scored; an empty table gives no rows.
    """

    def items(part: pa.Table) -> np.ndarray:
        words = split_words(part["text"])
        return np.concatenate([np.full(len(words.hash), _TOTAL), words.hash, *[gram for _, gram in _grams(words, order)]])

    def answer(part: pa.Table, hashes: np.ndarray, totals: np.ndarray) -> pa.Table:
        words = split_words(part["text"])
        n = len(words.row)
        shorter = totals[n:2 * n].astype(float)
        score = np.log(shorter) - np.log(totals[0] if n else 1)
        backed, at = np.ones(n, bool), 2 * n
        for last, gram in _grams(words, order):
            count = totals[at:at + len(gram)].astype(float)
            at += len(gram)
            seen = count >= min_count
            score[last] += np.log(BACKOFF)
            score[last[seen]] = np.log(count[seen]) - np.log(shorter[last[seen] - 1])
            backed[last[seen]] = False
            shorter = np.zeros(n)
            shorter[last] = count
        length = words.per_row()
        total = np.bincount(words.row, weights=score, minlength=words.rows)
        return pa.table({
            "doc_id": part["doc_id"], "n_words": pa.array(length, pa.int64()),
            "n_backed_off": pa.array(np.bincount(words.row, weights=backed, minlength=words.rows).astype(np.int64)),
            "log_score": pa.array(total),
            "mean_log_score": pa.array(total / np.maximum(length, 1), mask=length == 0)})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return with_counts(docs, items, answer, f"doc_id {doc_id}, n_words long, n_backed_off long, log_score double, "
                                            "mean_log_score double")


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backoff scores of every row of ``documents``."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
