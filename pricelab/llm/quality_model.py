"""Document quality by a byte-level convolutional network, in numpy.

A filter looks at a few neighbouring bytes. Each text is cut into overlapping
chunks that cover it from end to end; the strongest response of each filter
in a chunk is kept, and the chunks of a document are combined into one
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.arrays import slices
from pricelab.llm.common import body
from pricelab.llm.samples import fold, labelled

WIDTH, FILTERS, CHUNK = 8, 16, 512
SAMPLE_DOCS, SAMPLE_CHARS = 6_000, 4_000


class ByteNetwork:
    """Filters over bytes, max-pooled by chunk, and the weights that join them."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.filter_bias = np.zeros(FILTERS, np.float32)
        self.weights = rng.normal(0, 0.1, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def respond(self, chunks: np.ndarray) -> np.ndarray:
        """Responses by chunk, position and filter; chunks is a matrix of bytes."""
        places = chunks.shape[1] - WIDTH + 1
        out = self.filters[0][chunks[:, :places]]
        for i in range(1, WIDTH):
            out += self.filters[i][chunks[:, i : i + places]]
        return out

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        return np.maximum(self.respond(chunks).max(axis=1) + self.filter_bias, 0) @ self.weights + self.bias

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 4, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
        """Adam on single chunks, each with its document's label."""
        chunks, doc = cut(texts)
        target = np.asarray(labels, np.float32)[doc]
        names = ("filters", "filter_bias", "weights", "bias")
        moments = {n: [np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))] for n in names}
        rng, step = np.random.default_rng(1), 0
        for _ in range(epochs):
            order = rng.permutation(len(chunks))
            for rows in np.array_split(order, max(1, len(order) // batch)):
                x = chunks[rows]
                response = self.respond(x)
                where = response.argmax(axis=1)
                pooled = np.take_along_axis(response, where[:, None], 1)[:, 0] + self.filter_bias
                hidden = np.maximum(pooled, 0)
                error = (_sigmoid(hidden @ self.weights + self.bias) - target[rows]) / len(rows)
                back = np.outer(error, self.weights) * (pooled > 0)
                grads = {"weights": hidden.T @ error, "bias": error.sum(keepdims=True), "filter_bias": back.sum(axis=0)}
                grads["filters"] = np.zeros_like(self.filters)
                for i in range(WIDTH):
                    seen = np.take_along_axis(x, where + i, 1).astype(np.int64)
                    flat = np.bincount((seen * FILTERS + np.arange(FILTERS)).ravel(), back.ravel(), 256 * FILTERS)
                    grads["filters"][i] = flat.reshape(256, FILTERS)
                step += 1
                for n in names:
                    m, v = moments[n]
                    m += 0.1 * (grads[n] - m)
                    v += 0.001 * (grads[n] ** 2 - v)
                    getattr(self, n)[...] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each whole text: its chunks' mean evidence."""
        chunks, doc = cut(texts)
        total = np.zeros(len(texts))
        for i in range(0, len(chunks), 256):
            total += np.bincount(doc[i : i + 256], self.logits(chunks[i : i + 256]), len(texts))
        return _sigmoid(total / np.bincount(doc, minlength=len(texts)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of CHUNK bytes and the text that each is from. Neighbours share
    WIDTH - 1 bytes, so every window of a filter lies in one of them; the last
    chunk of a text is filled up with zeros, and an empty text has one chunk."""
    step = CHUNK - WIDTH + 1
    sizes = np.array([len(t) for t in texts], np.int64)
    pieces = np.maximum(1, -(-(sizes - WIDTH + 1) // step))
    room = (pieces - 1) * step + CHUNK
    starts = np.cumsum(room) - room
    flat = np.frombuffer(b"".join(t.ljust(n, b"\0") for t, n in zip(texts, room.tolist())), np.uint8)
    doc = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = starts[doc] + nth * step
    return flat[begins[:, None] + np.arange(CHUNK)] if len(begins) else np.zeros((0, CHUNK), np.uint8), doc


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> ByteNetwork:
    """A network fitted to ``labels.quality`` where ``learn`` holds, on at most
    SAMPLE_DOCS documents and SAMPLE_CHARS characters from all over each. Without labelled
    documents the network stays as it starts."""
    sample: pd.DataFrame = labelled(docs, labels, "quality", learn, SAMPLE_DOCS, SAMPLE_CHARS)
    network = ByteNetwork()
    return network.fit([t.encode() for t in sample.text], sample.label.to_numpy()) if len(sample) else network


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of every whole text, learned from four fifths of the labels.

    Returns doc_id, held_out (its label was not learned from), score (0 to 1,
    higher for better texts) and predicted (1 from ``threshold`` on), one row for
    each row of ``docs``. A null text counts as empty and is scored, too.
    """
    held_out = fold("doc_id", 5) == 0
    network = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, ~held_out))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 500_000):
            scores = network.value.score(batch.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "held_out")), pa.array(scores)], ["doc_id", "held_out", "score"])

    ready = docs.select("doc_id", held_out.alias("held_out"), body().alias("text"))
    schema = ready.select("doc_id", "held_out", F.lit(0.0).alias("score")).schema
    return ready.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
