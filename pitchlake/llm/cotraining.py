"""Quality scores from two classifiers that teach each other.

One classifier sees only the text, the other only the page's metadata. Both
start from the labelled documents. In every round each one labels the
unlabelled documents it is surest about, for the other to learn from. In the end
each view's output is calibrated and the two are combined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.words import Words, mix, split_words

# At most this many labelled and unlabelled documents are used for fitting.
LABELLED_SAMPLE = 6000
UNLABELLED_SAMPLE = 6000
ROUNDS = 5
# Share of the unlabelled documents that a view labels in one round.
TAUGHT = 0.05
_META = ("source", "lang")
_SLOTS = 64
_TEXT_FEATURES = 10
# With fewer labels than this, none are kept aside for calibration.
_FEW = 40


@dataclass
class View:
    """A standardised logistic regression."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return z @ self.weight[:-1] + self.weight[-1]


@dataclass
class CoTrained:
    """Both views and the logistic regression that combines their outputs."""

    text: View
    meta: View
    joint: View

    def score(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        views = np.stack([self.text.logit(text), self.meta.logit(meta)], axis=1)
        return 1 / (1 + np.exp(-np.clip(self.joint.logit(views), -30, 30)))


def _shares(mask: np.ndarray, words: Words) -> np.ndarray:
    """Share of each text's word bytes for which ``mask`` holds."""
    sums = np.concatenate([[0], np.cumsum(mask)])
    hits = np.bincount(words.row, weights=sums[words.end] - sums[words.start], minlength=words.rows)
    return hits / np.maximum(np.bincount(words.row, weights=words.end - words.start, minlength=words.rows), 1)


def text_features(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """How each text is written: length, repetition, capitals, symbols, digits, punctuation, word and line lengths."""
    words = split_words(texts)
    count, data = words.per_row(), words.data
    some = np.maximum(count, 1)
    pairs = mix(words.row.astype(np.uint64), words.hash)
    _, first = np.unique(pairs, return_index=True)
    follows = words.row[1:] == words.row[:-1]
    _, pair = np.unique(mix(pairs[:-1], words.hash[1:])[follows], return_index=True)
    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>{}[]=~^\\_@", np.uint8))
    marks = np.isin(data, np.frombuffer(b".,;:!?", np.uint8))
    length = words.end - words.start
    return np.stack([
        np.log1p(count), np.bincount(words.row[first], minlength=words.rows) / some,
        np.bincount(words.row[:-1][follows][pair], minlength=words.rows) / some,
        _shares((data >= 65) & (data <= 90), words), _shares(symbols, words), _shares((data >= 48) & (data <= 57), words),
        _shares(marks, words), _shares(data == 33, words), np.bincount(words.row, weights=length, minlength=words.rows) / some,
        np.bincount(words.row, weights=length > 25, minlength=words.rows) / some], axis=1)


def meta_features(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Hashed categories of the metadata columns; a null or missing value is a category of its own."""
    out = np.zeros((len(table), _SLOTS * len(_META)), np.float64)
    for k, name in enumerate(_META):
        values = table[name] if name in table.schema.names else pa.nulls(len(table), pa.string())
        words = split_words(pa.array([f"{name}={v}".replace(" ", "_") for v in values.to_pylist()], pa.string()))
        slot = np.zeros(len(table), np.int64)
        slot[words.row] = (words.hash >> np.uint64(30)).astype(np.int64) % _SLOTS
        out[np.arange(len(table)), k * _SLOTS + slot] = 1
    return out


def fit_view(x: np.ndarray, label: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> View:
    """Logistic regression by Newton's method."""
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
    z = np.concatenate([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))], axis=1)
    weight, beta = np.ones(len(x)) if weight is None else weight, np.zeros(z.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        step = np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(beta)),
                               z.T @ (weight * (p - label)) + ridge * beta)
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return View(mean, scale, beta)


def co_train(text: np.ndarray, meta: np.ndarray, label: np.ndarray) -> CoTrained:
    """Fit both views; ``label`` is 1, 0 or, for unlabelled documents, -1.

    Fewer than ``_FEW`` labels serve both for fitting and for calibration. Without any, every document scores 0.5.
    """
    known = label >= 0
    views, x = [], (text, meta)
    if not known.any():
        return CoTrained(*(View(np.zeros(n), np.ones(n), np.zeros(n + 1)) for n in (text.shape[1], meta.shape[1], 2)))
    few = known.sum() < _FEW
    tuning = known & (few | (np.cumsum(known) % 4 == 0))  # used for calibration
    taught = [label.copy() if few else np.where(tuning, -1, label) for _ in x]
    for turn in range(ROUNDS + 1):
        views = [fit_view(f[t >= 0], t[t >= 0]) for f, t in zip(x, taught, strict=True)]
        if turn == ROUNDS:
            break
        for mine, other in ((0, 1), (1, 0)):
            logit, free = views[mine].logit(x[mine]), ~known & (taught[other] < 0)
            for value, sure in ((1, logit), (0, -logit)):
                share = np.mean(label[known] == value)
                best = np.argsort(np.where(free, -sure, np.inf))[:int(TAUGHT * share * (~known).sum())]
                best = best[free[best] & (sure[best] > np.log(9))]
                taught[other][best] = value
    outputs = np.stack([v.logit(f[tuning]) for v, f in zip(views, x, strict=True)], axis=1)
    return CoTrained(*views, fit_view(outputs, label[tuning]))


def fit_on(docs: DataFrame, labels: DataFrame) -> CoTrained:
    """Fit on bounded samples, drawn by a hash of doc_id, of the labelled and the unlabelled documents."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    free = docs.select("doc_id").join(known, "doc_id", "left_anti").withColumn("label", F.lit(-1))
    chosen = known.orderBy(*order).limit(LABELLED_SAMPLE).unionByName(free.orderBy(*order).limit(UNLABELLED_SAMPLE))

    def measured(batches):
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["label"], pa.array(list(text_features(part["text"]))), pa.array(list(meta_features(part)))],
                    ["doc_id", "label", "text", "meta"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", *[c for c in _META if c in docs.columns]).join(F.broadcast(chosen), "doc_id") \
        .mapInArrow(measured, f"doc_id {doc_id}, label int, text array<double>, meta array<double>").toArrow().sort_by("doc_id")
    text, meta = (rows[c].combine_chunks().flatten().to_numpy().reshape(len(rows), width)
                  for c, width in (("text", _TEXT_FEATURES), ("meta", _SLOTS * len(_META))))
    return co_train(text, meta, rows["label"].to_numpy())


def with_quality(docs: DataFrame, model: CoTrained) -> DataFrame:
    """doc_id and quality score (0 to 1) of every document, odd ones included; repeated rows are scored each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                score = shared.value.score(text_features(part["text"]), meta_features(part))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score)], ["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *[c for c in _META if c in docs.columns]) \
        .mapInArrow(scored, f"doc_id {doc_id}, score double")


def corpus_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``; a fifth of the labels, by a hash of doc_id, is held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = fit_on(docs, labels.where(~held_out))
    return with_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).alias("kept"))
