"""Toxicity by character n-grams.

Every text is the set of its character n-grams (with ASCII letters in lower
case), hashed into a fixed number of features.  Each
feature is scaled by its naive Bayes log-count ratio, how much oftener toxic
texts hold it than other texts, and a logistic regression is trained on the
scaled features.  Because scale and weight are both fixed after training,
they fold into one number per feature, and scoring a text is one sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ticketlake.llm.arrays import LOWER, text_blocks, with_field
from ticketlake.llm.labelled import fold, training_sample

#: Lengths of the n-grams, in characters.
ORDERS = (3, 4, 5)
#: Features are numbered by this many bits of their hash.
FEATURE_BITS = 19
#: Labelled documents of each class to learn from.
PER_CLASS = 2000
#: Features held by fewer training texts are noise and get no weight.
MIN_TEXTS = 4
#: How strongly weights are pulled to zero.
PULL = 1e-3
#: Standard deviations by which a feature's count of toxic texts must differ.
CLEAR = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every character of a block, and where each text's characters start."""
    low = LOWER[data].astype(np.uint32)
    if not (data >= 128).any():
        return low, at
    follows = np.append((data & 0xC0) == 0x80, [False] * 3)
    start = np.flatnonzero(~follows[:-3])
    number, inside = low[start], np.ones(len(start), bool)
    for i in (1, 2, 3):
        inside &= follows[start + i]
        more = np.flatnonzero(inside)
        number[more] = number[more] << np.uint32(6) ^ low[start[more] + i]
    return number, np.searchsorted(start, at)


def _ngrams(data: np.ndarray, at: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(features, documents)`` of all n-grams of a block.

    A feature is listed once per document, however often it occurs there.
    ``wanted`` marks the features to list; the others are passed over early.
    """
    low, at = _characters(data, at)
    pairs = []
    rolled = low
    for n in range(2, max(ORDERS) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + low[n - 1 :] if len(rolled) > 1 else rolled[:0]
        if n in ORDERS:
            feature = ((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(
                32 - FEATURE_BITS
            )
            place = np.arange(len(feature)) if wanted is None else np.flatnonzero(wanted[feature])
            doc = np.searchsorted(at, place, "right") - 1
            inside = place + n <= at[doc + 1]
            pairs.append((doc[inside] << FEATURE_BITS) | feature[place[inside]])
    pairs = np.unique(np.concatenate(pairs))
    return pairs & ((1 << FEATURE_BITS) - 1), pairs >> FEATURE_BITS


def _features_of(column: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted features of every text of a column, with the text's position."""
    features, docs, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for data, at in text_blocks(column):
        f, d = _ngrams(data, at, wanted)
        features.append(f)
        docs.append(first + d)
        first += len(at) - 1
    return np.concatenate(features), np.concatenate(docs)


def fit_toxicity(sample: pd.DataFrame) -> ToxicityModel:
    """Learn from ``(text, label)``, label 1 for toxic text.

    With one class missing, every text gets the share of toxic labels.
    """
    y = sample["label"].to_numpy(float)
    size = 1 << FEATURE_BITS
    if not 0 < y.sum() < len(y):
        share = (y.sum() + 1) / (len(y) + 2)
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    column = pa.array(sample["text"])
    texts, toxic, first = np.zeros(size), np.zeros(size), 0
    for data, at in text_blocks(column):
        features, docs = _ngrams(data, at)
        texts += np.bincount(features, minlength=size)
        toxic += np.bincount(features, weights=y[first + docs], minlength=size)
        first += len(at) - 1
    ratio = np.log((toxic + 1) / (toxic.sum() + size)) - np.log((texts - toxic + 1) / ((texts - toxic).sum() + size))

    # A ratio that chance explains is noise: keep those whose count of toxic
    # texts lies far from what the share of toxic texts would give.
    share = y.mean()
    surprise = (toxic - texts * share) / np.sqrt(np.maximum(texts, 1) * share * (1 - share))
    useful = (texts >= MIN_TEXTS) & (np.abs(surprise) >= CLEAR)
    features, docs = _features_of(column, useful)
    ids, column = np.unique(features, return_inverse=True)
    row, value = docs, ratio[features]
    weight_of = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    w = _fit_weights(row, column, value, y, weight_of, len(ids))
    weights = np.zeros(size, np.float32)
    weights[ids] = w[:-1] * ratio[ids]
    return ToxicityModel(weights, float(w[-1]))


def _fit_weights(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, y: np.ndarray, weight: np.ndarray, columns: int
) -> np.ndarray:
    """Logistic regression on sparse ``(row, column, value)``, with the bias last, until the loss settles.

    Newton steps, each found by conjugate gradients and halved while it overshoots.
    """

    def ahead(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=value * w[column], minlength=len(y)) + w[-1]

    def back(v: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, weights=value * v[row], minlength=columns), v.sum())

    pull = np.append(np.full(columns, PULL), 0.0)
    loss = lambda w, z: weight @ (np.logaddexp(0, z) - y * z) + pull @ w**2 / 2
    w = np.zeros(columns + 1)
    z = ahead(w)
    now = loss(w, z)
    while True:
        p = 1 / (1 + np.exp(-np.clip(z, -60, 60)))
        left = back(weight * (y - p)) - pull * w
        curve = weight * p * (1 - p)
        step, way, size = np.zeros_like(w), left.copy(), left @ left
        enough = size * 1e-4
        for _ in range(200):
            if size <= enough or not size:
                break
            bent = back(curve * ahead(way)) + pull * way
            far = size / (way @ bent)
            step += far * way
            left = left - far * bent
            size, before = left @ left, size
            way = left + size / before * way
        for _ in range(30):
            after = loss(w + step, ahead(w + step))
            if after <= now:
                break
            step /= 2
        if not after < now - 1e-7:
            return w
        w, now = w + step, after
        z = ahead(w)


def toxicity_scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text of an Arrow string column is toxic."""
    features, docs = _features_of(column, model.weights != 0)
    total = np.bincount(docs, weights=model.weights[features], minlength=len(column))
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -60, 60)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` plus ``toxicity_score``, 0 to 1, from the whole text.

    Null and empty texts have no n-grams and get the model's bias alone.
    Repeated rows are scored alike, and a column of ``docs`` with this name is replaced.
    """
    docs = docs.drop("toxicity_score")
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(toxicity_scores(batch.column("text"), known.value), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity_score"])

    return docs.mapInArrow(score, with_field(docs.schema, "toxicity_score", DoubleType()))


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that are ``usable``."""
    return fit_toxicity(training_sample(docs, labels, "toxic", usable, PER_CLASS))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one third of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn_toxicity(docs, labels, fold("doc_id", 3) != 1)
    return score_toxicity(docs, model).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.7).cast("int").alias("predicted"),
    )
