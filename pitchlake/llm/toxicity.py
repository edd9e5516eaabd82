"""Toxicity scores from a recurrent network over words and their characters.

A word enters the network as how strongly the word itself, and the character
sequences in it, are associated with toxic documents among the labelled ones.
The network reads windows of words in both directions; all overlapping windows
of a text are scored, and the highest one decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.recurrent import logits, new_network, trained
from pitchlake.llm.words import Words, split_words

WINDOW = 32
STRIDE = 16
HIDDEN = 8
TABLE = 1 << 18
# At most this many labelled documents of each class are used for fitting.
TOXIC_SAMPLE = 700
CLEAN_SAMPLE = 1400
_STEPS = 240
_BATCH = 512
_PRIOR = 20.0
_FOLDS = 5
_SLICE = 1 << 17
_CHARS = 4


@dataclass
class Toxicity:
    """A fitted model: association tables of words and character sequences, the network, and its calibration."""

    word_table: np.ndarray
    char_table: np.ndarray
    network: dict[str, np.ndarray]
    slope: float
    shift: float


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) % TABLE


def _char_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of the four-byte sequences of all words, with a mark before each word; and each one's word."""
    marked = np.where(words.data < 65, 0, words.data | np.where(words.data < 128, 32, 0)).astype(np.uint8)
    four = np.ndarray((len(marked) + 1,), "<u4", np.concatenate([marked, np.zeros(_CHARS, np.uint8)]), strides=(1,))
    count = np.maximum(words.end - words.start - _CHARS + 1, 1)
    ends = np.cumsum(count)
    owner = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(owner)) - (ends - count)[owner] + words.start[owner]
    return (four[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(30)).astype(np.int64) % TABLE, owner


def _having(slot: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Distinct pairs of a text and a table slot that occurs in it, as one number each."""
    return np.unique(row * TABLE + slot)


def _association(having: np.ndarray, label: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Log-odds of a ``used`` text being toxic given that it has an item, shrunk towards 0 for rare items."""
    having = having[used[having // TABLE]]
    ones = np.bincount(having % TABLE, weights=label[having // TABLE], minlength=TABLE)
    all_ = np.bincount(having % TABLE, minlength=TABLE)
    share = min(max(label[used].mean(), 1e-3), 1 - 1e-3) if used.any() else 0.5
    return (np.log((ones + _PRIOR * share) / share) - np.log((all_ - ones + _PRIOR * (1 - share)) / (1 - share))).astype(np.float32)


def _inputs(words: Words, word_table: np.ndarray, char_table: np.ndarray) -> np.ndarray:
    """Three features per word, and a last row of zeros for padding."""
    out = np.zeros((len(words.row) + 1, 3), np.float32)
    if len(words.row):
        slot, owner = _char_slots(words)
        value = char_table[slot]
        first = np.searchsorted(owner, np.arange(len(words.row)))
        out[:-1, 0] = word_table[_slots(words.hash)]
        out[:-1, 1] = np.maximum.reduceat(value, first)
        out[:-1, 2] = np.add.reduceat(value, first) / np.bincount(owner)
    return out


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes of all overlapping windows, padded with the index after the last word; and each one's row."""
    count = words.per_row()
    number = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
    row = np.repeat(np.arange(len(count)), number)
    turn = np.arange(len(row)) - (np.cumsum(number) - number)[row]
    begin = np.cumsum(count) - count
    at = (begin[row] + turn * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < (begin + count)[row][:, None], at, len(words.row)), row


def _peaks(words: Words, inputs: np.ndarray, network: dict[str, np.ndarray]) -> np.ndarray:
    """The highest window logit of every text, minus infinity without words."""
    at, row = _windows(words)
    peak = np.full(words.rows, -np.inf)
    for i in range(0, len(row), _SLICE // WINDOW):
        part = slice(i, i + _SLICE // WINDOW)
        np.maximum.at(peak, row[part], logits(network, inputs[at[part]]))
    return peak


def fit(texts: pa.Array, label: np.ndarray) -> Toxicity:
    """Fit a model to labelled texts (label 1 is toxic).

    The network learns from texts whose association values come from the other
    texts only, so it sees them as it will see new ones. Without labelled texts
    of both kinds there is nothing to learn from, and the model scores every text 0.
    """
    label = label.astype(np.float64)
    if len(np.unique(label)) < 2:
        return Toxicity(*np.zeros((2, TABLE), np.float32), new_network(3, HIDDEN), 1.0, -np.inf)
    # Dealt class by class, so that every fold has texts of both.
    fold = np.where(label > 0, np.cumsum(label > 0), np.cumsum(label <= 0)) % _FOLDS
    everything = split_words(texts)
    slot, owner = _char_slots(everything)
    having = _having(_slots(everything.hash), everything.row), _having(slot, everything.row[owner])
    crossed = []
    for k in np.unique(fold):
        words = split_words(texts.filter(pa.array(fold == k)))
        crossed.append((words, _inputs(words, *(_association(h, label, fold != k) for h in having)), label[fold == k]))
    windows, labels = [], []
    for w, x, y in crossed:
        at, row = _windows(w)
        value = np.maximum(x[at, 0], x[at, 1])
        strength = np.sort(value, axis=1)[:, -2:].sum(axis=1)
        order = np.lexsort((-strength, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        # A toxic text need not be toxic everywhere: only its strongest window counts as an example.
        chosen = order[place < np.where(y[row[order]] > 0, 1, 12)]
        windows.append(x[at[chosen]])
        labels.append(y[row[chosen]])
    x, y = np.concatenate(windows), np.concatenate(labels).astype(np.float32)
    rng, ones, zeros = np.random.default_rng(2), np.flatnonzero(y > 0), np.flatnonzero(y == 0)

    def batches():
        for _ in range(_STEPS if len(ones) and len(zeros) else 0):
            pick = np.concatenate([rng.choice(ones, _BATCH // 4), rng.choice(zeros, _BATCH - _BATCH // 4)])
            yield x[pick], y[pick]

    network = trained(new_network(3, HIDDEN), batches())
    peaks = np.concatenate([_peaks(w, inputs, network) for w, inputs, _ in crossed])
    slope, shift = _calibrated(np.where(np.isfinite(peaks), peaks, -10), np.concatenate([y for *_, y in crossed]))
    return Toxicity(*(_association(h, label, fold >= 0) for h in having), network, slope, shift)


def _calibrated(peak: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from peaks to labels, lightly regularised (Newton's method)."""
    x, beta = np.stack([peak, np.ones(len(peak))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1
        beta -= np.linalg.solve(hessian, x.T @ (p - label) + 0.1 * (beta - [1, 0]))
    return float(max(beta[0], 0.05)), float(beta[1])


def scores(model: Toxicity, texts: pa.Array) -> np.ndarray:
    """Probability of being toxic for every text; 0 for texts without words."""
    words = split_words(texts)
    peak = _peaks(words, _inputs(words, model.word_table, model.char_table), model.network)
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-(model.slope * peak + model.shift)))


def fit_on(docs: DataFrame, labels: DataFrame) -> Toxicity:
    """Fit on at most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` other labelled documents, drawn by a hash of doc_id."""
    def drawn(value: int, limit: int) -> DataFrame:
        return labels.where(F.col("toxic") == value).select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic")) \
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    chosen = drawn(1, TOXIC_SAMPLE).unionByName(drawn(0, CLEAN_SAMPLE))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy())


def with_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """doc_id and score of every document. Null, empty and blank texts score 0; repeated rows are scored each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores(shared.value, part["text"]))], ["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {doc_id}, score double")


def corpus_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``; a third of the labels, by a checksum of doc_id, is held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_on(docs, labels.where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
