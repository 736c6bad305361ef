"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read the UTF-8 bytes of a text, one forwards and
one backwards.  At every byte their states together give a probability for
each language, and a text's probability is the mean over all its bytes.  Long
texts are read in windows of fixed length, many at a time, so memory does not
depend on the length of a text.  The network is trained here, with numpy, by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from ticketlake.llm.arrays import LOWER, text_blocks, with_field
from ticketlake.llm.labelled import fold, slices, training_sample

#: Size of the state of each direction.
STATE = 8
#: Bytes that are read at a time.
WINDOW = 128
#: Labelled documents of each language to learn from, and windows of each of them.
PER_LANGUAGE = 300
PER_TEXT = 4
#: Windows read side by side.
SIDE_BY_SIDE = 1024
#: Prediction for texts without a letter.
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Per direction the gate inputs of each byte and the recurrent weights, then the output layer."""

    languages: list[str]
    inputs: tuple[np.ndarray, np.ndarray]
    recurrent: tuple[np.ndarray, np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def _windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bytes, lengths, documents)`` of the windows of a block; short ones are filled up with zeros."""
    count = -(-np.diff(at) // WINDOW)
    doc = np.repeat(np.arange(len(at) - 1), count)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    start = at[doc] + nth * WINDOW
    length = np.minimum(at[doc + 1] - start, WINDOW)
    place = np.arange(WINDOW)
    inside = place < length[:, None]
    windows = np.where(inside, LOWER[data[np.minimum(start[:, None] + place, max(0, len(data) - 1))]], 0)
    return windows.astype(np.uint8), length, doc


def _read(symbols: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after every byte, as (time, state, window); ``symbols`` is (time, window).

    The first two thirds of the gates are update and reset; their weights are
    halved, because a logistic curve is a hyperbolic tangent at half scale.
    """
    size = recurrent.shape[1]
    state = np.zeros((size, symbols.shape[1]), np.float32)
    states = np.empty((len(symbols), *state.shape), np.float32)
    given = np.empty((3 * size, symbols.shape[1]), np.float32)
    for t, now in enumerate(symbols):
        # Bytes are always in range; "clip" only spares the check.
        np.take(inputs, now, axis=1, out=given, mode="clip")
        back = recurrent @ state
        gates = given[: 2 * size] + back[: 2 * size]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:size], gates[size:]
        fresh = reset * back[2 * size :]
        fresh += given[2 * size :]
        np.tanh(fresh, out=fresh)
        if trace is not None:
            trace.append((state, gates, fresh, back[2 * size :]))
        state = np.subtract(state, fresh, out=states[t])
        state *= update
        state += fresh
    return states


def _probabilities(forward: np.ndarray, backward: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Probability of each language at every byte, as (time, language, window)."""
    half = len(model.output) // 2
    chance = np.matmul(model.output[:half].T, forward)
    chance += np.matmul(model.output[half:].T, backward)
    chance += model.bias[:, None]
    chance -= chance.max(axis=1, keepdims=True)
    np.exp(chance, out=chance)
    chance /= chance.sum(axis=1, keepdims=True)
    return chance


def language_probabilities(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """Mean probability of every language over the bytes of each text; zeros for an empty text."""
    found = []
    for data, at in text_blocks(column):
        windows, length, doc = _windows(data, at)
        sums = np.zeros((len(at) - 1, len(model.languages)))
        for i in range(0, len(windows), SIDE_BY_SIDE):
            part = slice(i, i + SIDE_BY_SIDE)
            symbols = np.ascontiguousarray(windows[part].T, dtype=np.intp)
            forward = _read(symbols, model.inputs[0], model.recurrent[0])
            backward = _read(symbols[::-1], model.inputs[1], model.recurrent[1])[::-1]
            chance = _probabilities(forward, backward, model)
            chance *= (np.arange(WINDOW)[:, None] < length[part])[:, None]
            np.add.at(sums, doc[part], chance.sum(axis=0).T)
        found.append(sums / np.maximum(np.diff(at), 1)[:, None])
    return np.concatenate(found) if found else np.zeros((0, len(model.languages)))


def _backpropagate(
    symbols: np.ndarray, trace: list, wanted: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction, from the gradient ``wanted`` of every state."""
    size = recurrent.shape[1]
    at_inputs, at_recurrent = np.zeros_like(inputs), np.zeros_like(recurrent)
    carried = np.zeros_like(wanted[0])
    for t in range(len(symbols) - 1, -1, -1):
        state, gates, fresh, back = trace[t]
        update, reset = gates[:size], gates[size:]
        slope = wanted[t] + carried
        at_fresh = slope * (1 - update) * (1 - fresh**2)
        # The derivative of a logistic gate, at half scale.
        at_update = slope * (state - fresh) * 2 * update * (1 - update)
        at_reset = at_fresh * back * 2 * reset * (1 - reset)
        at_back = np.concatenate([at_update, at_reset, at_fresh * reset])
        at_recurrent += at_back @ state.T
        carried = slope * update + recurrent.T @ at_back
        at_given = np.concatenate([at_update, at_reset, at_fresh])
        order = np.argsort(symbols[t], kind="stable")
        kinds, first = np.unique(symbols[t][order], return_index=True)
        at_inputs[:, kinds] += np.add.reduceat(at_given[:, order], first, axis=1)
    return at_inputs, at_recurrent


def fit_language(sample: pd.DataFrame, epochs: int = 8, batch: int = 256) -> LanguageModel:
    """Learn from ``(text, label)``, label the language; every byte of a text carries its label."""
    languages = sorted(sample["label"].unique())
    rng = np.random.default_rng(7)
    normal = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    model = LanguageModel(
        languages,
        (normal(3 * STATE, 256), normal(3 * STATE, 256)),
        (normal(3 * STATE, STATE), normal(3 * STATE, STATE)),
        normal(2 * STATE, len(languages)),
        np.zeros(len(languages), np.float32),
    )
    if len(languages) < 2:
        return model
    windows, length, label = [], [], []
    known = np.searchsorted(languages, sample["label"])
    first = 0
    for data, at in text_blocks(pa.array(sample["text"])):
        w, n, doc = _windows(data, at)
        # A few windows from all over a text, so that long texts don't outweigh the others.
        first_of, count = np.searchsorted(doc, doc), np.bincount(doc)[doc]
        nth = np.arange(len(doc)) - first_of
        some = np.flatnonzero((nth * PER_TEXT) // count != ((nth - 1) * PER_TEXT) // count)
        windows.append(w[some])
        length.append(n[some])
        label.append(known[first + doc[some]])
        first += len(at) - 1
    windows, length, label = np.concatenate(windows), np.concatenate(length), np.concatenate(label)
    weights = [*model.inputs, *model.recurrent, model.output, model.bias]
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            slopes = _slopes(np.ascontiguousarray(windows[rows].T, dtype=np.intp), length[rows], label[rows], model)
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for w, g, m, v in zip(weights, slopes, mean, spread):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _slopes(symbols: np.ndarray, length: np.ndarray, label: np.ndarray, model: LanguageModel) -> list[np.ndarray]:
    """Gradient of the mean cross-entropy over all bytes, in the order of the weights."""
    ahead, behind = [], []
    forward = _read(symbols, model.inputs[0], model.recurrent[0], ahead)
    backward = _read(symbols[::-1], model.inputs[1], model.recurrent[1], behind)[::-1]
    wrong = _probabilities(forward, backward, model)
    wrong[:, label, np.arange(len(label))] -= 1
    wrong *= (np.arange(len(symbols))[:, None] < length)[:, None] / np.float32(length.sum())
    half = len(model.output) // 2
    first = _backpropagate(
        symbols, ahead, np.matmul(model.output[:half], wrong), model.inputs[0], model.recurrent[0]
    )
    second = _backpropagate(
        symbols[::-1], behind, np.matmul(model.output[half:], wrong)[::-1], model.inputs[1], model.recurrent[1]
    )
    output = np.concatenate([np.einsum("tsw,tlw->sl", states, wrong, optimize=True) for states in (forward, backward)])
    return [first[0], second[0], first[1], second[1], output, wrong.sum(axis=(0, 2))]


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred`` and ``lang_score``, the language's probability.

    Texts that are null or have no letter get ``und`` and 0, as do all texts
    if the model knows no language.  Repeated rows are judged alike, and
    columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(known.value.languages or [UNKNOWN], pa.string())
        for batch in batches:
            text = batch.column("text")
            chance = language_probabilities(text, known.value) if known.value.languages else np.zeros((len(text), 1))
            best = chance.argmax(axis=1)
            readable = np.array([any(map(str.isalpha, t.as_py() or "")) for t in text], dtype=bool)
            readable &= bool(known.value.languages)
            languages = pc.if_else(pa.array(readable), names.take(pa.array(best)), UNKNOWN)
            scores = np.where(readable, chance.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, languages, pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score"],
            )

    schema = with_field(with_field(docs.schema, "lang_pred", StringType()), "lang_score", DoubleType())
    return docs.mapInArrow(predict, schema)


def learn_language(docs: DataFrame, usable: Column) -> LanguageModel:
    """Fit on a bounded sample of the documents that name their language and are ``usable``."""
    return fit_language(training_sample(docs, docs, "lang", usable, PER_LANGUAGE, slices("text", PER_TEXT, WINDOW)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_language(docs, fold("doc_id", 4) != 2)
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )
