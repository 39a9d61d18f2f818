"""Text quality by a convolutional network over bytes, trained and run in numpy.

Each byte becomes a short learned vector.  Filters look at overlapping chunks of
bytes that together cover the whole text; the strongest and the mean response of
each filter, over all chunks, are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import documents, stored

CHUNK = 16
STRIDE = 8
BYTE_WIDTH = 6
FILTERS = 24
#: Chunks that are held as numbers at once, whatever the length of the text.
BLOCK = 8_192
#: A text with at least this probability counts as good.
GOOD = 0.3


@dataclass
class QualityModel:
    """Weights of the network: byte vectors, filters and the final combination."""

    byte_vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.byte_vectors, self.filters, self.filter_bias, self.weights, self.bias]


def new_model(seed: int = 7) -> QualityModel:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.standard_normal(shape).astype(np.float32)
    return QualityModel(
        draw(256, BYTE_WIDTH) * 0.5,
        draw(CHUNK * BYTE_WIDTH, FILTERS) / np.float32(np.sqrt(CHUNK * BYTE_WIDTH)) * 2,
        np.zeros(FILTERS, np.float32),
        draw(2 * FILTERS) * 0.1,
        np.zeros(1, np.float32),
    )


def _chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks as rows of byte values; zero bytes fill the last one."""
    count = max(-(-(len(text) - CHUNK) // STRIDE), 0) + 1
    padded = np.zeros((count - 1) * STRIDE + CHUNK, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


def _responses(model: QualityModel, chunks: np.ndarray) -> np.ndarray:
    inputs = model.byte_vectors[chunks].reshape(len(chunks), -1)
    return np.maximum(inputs @ model.filters + model.filter_bias, 0)


def _pooled(model: QualityModel, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum and mean response of each filter, and the chunk with the maximum."""
    top = np.full(FILTERS, -1, np.float32)
    where = np.zeros(FILTERS, np.int64)
    total = np.zeros(FILTERS, np.float64)
    for start in range(0, len(chunks), BLOCK):
        responses = _responses(model, chunks[start : start + BLOCK])
        best = responses.argmax(axis=0)
        value = responses[best, np.arange(FILTERS)]
        where = np.where(value > top, best + start, where)
        top = np.maximum(top, value)
        total += responses.sum(axis=0)
    return np.concatenate([top, total / len(chunks)]).astype(np.float32), where


def probability(model: QualityModel, text: bytes) -> float:
    pooled, _ = _pooled(model, _chunks(text))
    return float(1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias[0], -30, 30))))


def train(texts: list[bytes], labels: list[int], epochs: int = 8, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Fit a network by gradient descent (Adam) on whole texts.

    Without two different labels there is nothing to tell apart: the network then
    answers with the share of label 1 (one half if there are no texts).
    """
    model = new_model(seed)
    share = (sum(labels) + 1) / (len(labels) + 2)
    model.bias[0] = np.log(share / (1 - share))
    if len(set(labels)) < 2:
        model.weights[:] = 0
        return model
    rng = np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    step, batch = 0, 16
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in model.parameters()]
            rows = order[start : start + batch]
            for i in rows:
                _add_gradient(model, _chunks(texts[i]), labels[i], grads)
            step += 1
            scale = rate * (1 - epoch / epochs)
            for p, g, (m, v) in zip(model.parameters(), grads, moments, strict=True):
                g /= len(rows)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= scale * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


def _add_gradient(model: QualityModel, chunks: np.ndarray, label: int, grads: list[np.ndarray]) -> None:
    """Add one text's gradient of the log loss to ``grads``.

    The maximum passes its gradient to the chunk that had it; the mean passes its
    own to up to 64 chunks spread evenly over the whole text.
    """
    pooled, where = _pooled(model, chunks)
    error = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias[0], -30, 30))) - label
    grads[3] += error * pooled
    grads[4] += error
    spread = np.linspace(0, len(chunks) - 1, min(len(chunks), 64)).astype(np.int64)
    picked = np.concatenate([where, spread])
    inputs = model.byte_vectors[chunks[picked]].reshape(len(picked), -1)
    active = inputs @ model.filters + model.filter_bias > 0
    back = np.zeros((len(picked), FILTERS), np.float32)
    back[np.arange(FILTERS), np.arange(FILTERS)] = error * model.weights[:FILTERS]
    back[FILTERS:] = error * model.weights[FILTERS:] / len(spread)
    back *= active
    grads[1] += inputs.T @ back
    grads[2] += back.sum(axis=0)
    np.add.at(grads[0], chunks[picked].ravel(), (back @ model.filters.T).reshape(-1, BYTE_WIDTH))


def fit(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 3_000) -> QualityModel:
    """Train on different whole labelled texts, at most ``sample_rows``, chosen by the hash of the text.

    ``labels`` has the ids and labels of some of ``texts``.  The chosen texts, however
    long, come to the driver; no other text leaves its task.  Rows without an id, text
    or label are ignored.
    """
    texts = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    coded = texts.dropna().withColumn("code", F.xxhash64("text"))
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = coded.select("id", "code").join(labels, "id").groupBy("code", "label").agg(F.min("id").alias("id"))
    chosen = stored(chosen.orderBy("code", "label").limit(sample_rows), "sample-keys")
    # An id may stand in several rows; the hash tells which of them was chosen.
    found = coded.join(F.broadcast(chosen), ["id", "code"]).groupBy("code", "label").agg(F.first("text").alias("text"))
    sample = found.toPandas().sort_values(["code", "label"])
    return train([bytes(text) for text in sample["text"]], sample["label"].tolist())


def score(text: Column, model: QualityModel) -> Column:
    """Probability of good quality for each whole text; a null text counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([probability(model, text or b"") for text in texts], dtype="float64")

    return scored(text.cast("binary"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones.

    Documents whose ``crc32(doc_id) % 5`` is 0, and those without an id, are held
    out of the training.  Returns doc_id, held_out, score and predicted (1 from a
    score of 0.3 on).
    """
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = fit(docs.filter(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
