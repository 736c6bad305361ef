"""Text quality by compression.

Two zstandard dictionaries are built, one from text that was labelled good
and one from text labelled bad.  Text compresses better with the dictionary
of the kind it resembles, so the difference of the two compressed sizes, over
their sum, tells the kinds apart.  Text that repeats itself shrinks to almost
nothing with either dictionary and leaves little difference to see, so the
curve that turns the difference into a probability also knows how far the
text shrank.  It is a logistic curve, fitted on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ticketlake.llm.arrays import with_field
from ticketlake.llm.labelled import fold, training_sample

#: Bytes compressed at a time, so that the dictionary matters as much at the
#: end of a long text as at its start.
PIECE = 4096
#: Size of each dictionary.
DICTIONARY = 224 * 1024
#: Labelled documents of each class to learn from, half of them for the curve.
PER_CLASS = 2000
LEVEL = 6
#: Bytes that one text gives to a dictionary.
SHARE = 400


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    curve: tuple[float, ...]

    def scorer(self) -> "_Scorer":
        return _Scorer(self)


class _Scorer:
    """Compressors of one model, made once per task."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.pair = [_compressor(model.good), _compressor(model.bad)]

    def measures(self, text: bytes) -> tuple[float, ...]:
        """Compressed-size difference (-1 to 1) and how far the text shrank."""
        good = bad = 0
        for i in range(0, len(text), PIECE):
            piece = text[i : i + PIECE]
            good += len(self.pair[0].compress(piece))
            bad += len(self.pair[1].compress(piece))
        if not text:
            return 0.0, 0.0, 0.0, 0.0, 1.0
        size = (good + bad) / 2 / len(text)
        return (bad - good) / (bad + good), size, min(size, 0.2), float(np.log(len(text))), 1.0

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.model.curve, self.measures(text)), -60, 60))))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _dictionary(texts: list[bytes]) -> bytes:
    """One piece of as many texts as the size allows; the pieces come from all over the texts."""
    starts = [int((i * 0.618034) % 1 * max(0, len(t) - SHARE + 1)) for i, t in enumerate(texts)]
    return b"\n".join(t[at : at + SHARE] for t, at in zip(texts, starts))[:DICTIONARY]


def fit_quality(sample: pd.DataFrame) -> QualityModel:
    """Learn from ``(text, label, weight)``, label 1 for good text.

    Even rows build the dictionaries, odd rows fit the curve.  With one class
    missing, every text gets the share of good labels (one half if none).
    """
    texts = [t.encode() for t in sample["text"]]
    y = (sample["label"] == 1).to_numpy(float)
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    if len(good) < 2 or len(bad) < 2:
        share = (len(good) + 1) / (len(texts) + 2)
        return QualityModel(b"", b"", (0.0, 0.0, 0.0, 0.0, float(np.log(share / (1 - share)))))
    words = [_dictionary([texts[i] for i in kind[::2]]) for kind in (good, bad)]
    scorer = QualityModel(*words, (0.0,) * 5).scorer()
    rest = np.concatenate([good[1::2], bad[1::2]])
    curve = _fit_curve(
        np.array([scorer.measures(texts[i]) for i in rest]), y[rest], sample["weight"].to_numpy(float)[rest]
    )
    return QualityModel(*words, tuple(curve))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, with a slight pull to zero."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    x, weight = x / scale, weight / weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -60, 60)))
        slope = x.T @ (weight * (y - p)) - 1e-5 * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-5 * np.eye(len(w)), slope)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return w / scale


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` plus ``quality_score``, 0 to 1, from the whole text.

    Null and empty texts show no evidence and get the curve's constant.
    Repeated rows are scored alike, and a column of ``docs`` with this name is replaced.
    """
    docs = docs.drop("quality_score")
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = known.value.scorer()
        for batch in batches:
            text = batch.column("text").cast(pa.binary())
            scores = pa.array([scorer.score(t.as_py() or b"") for t in text], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, with_field(docs.schema, "quality_score", DoubleType()))


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column) -> QualityModel:
    """Fit on a bounded sample of the labelled documents that are ``usable``."""
    return fit_quality(training_sample(docs, labels, "quality", usable, PER_CLASS))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one fifth of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn_quality(docs, labels, fold("doc_id", 5) != 0)
    return score_quality(docs, model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
