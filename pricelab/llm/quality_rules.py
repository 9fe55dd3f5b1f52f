"""Quality rules over document statistics, learned as boosted trees.

Statistics of the whole text say how much of it is symbols, repeated lines or
repeated phrases. Fixed limits on them drop the worst documents; boosted trees,
fitted to labelled documents, judge the rest. The trees are flattened into
node arrays that score a batch of documents at once, and may be bound to
fall with chosen statistics: more repetition can then never raise a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.llm.arrays import covered, slices
from pricelab.llm.common import body
from pricelab.llm.samples import known_labels

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the trees see, and whether a document may only get worse (-1) as it grows.
# All are shares, so that length alone hardly counts. Only repeat_share grows with it,
# as more sequences recur by chance; the trees learn from whole texts to allow for that.
FEATURES = {
    "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1,
    "repeat_share": -1, "exclamations_per_word": -1, "capital_share": 0,
}
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
SAMPLE_DOCS = 8_000
DEPTH, TREES, BINS = 3, 60, 32


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a ``window``-word sequence found twice or more in the text."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    places = len(ids) - window + 1
    names = ids[:places]
    for i in range(1, window):
        # Distinct names keep below the number of words, so the product can't overflow.
        names = np.unique(names * len(number) + ids[i : i + places], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(names)[names] > 1)
    return int(covered(again, again + window, len(ids)).sum())


def statistics(text: str) -> tuple[list[int], list[float]]:
    """COUNTS and FEATURES of one whole text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # of bytes: at the six ASCII white space characters
    n, chars = len(words), len(text) - sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    copies = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    per = 1 / max(1, n)
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    features = [
        chars * per, symbols * per, copies / max(1, len(lines)),
        repeats * per, text.count("!") * per, capitals / max(1, chars),
    ]
    return [n, chars, symbols, copies, repeats], features


class BoostedTrees:
    """Full binary trees of one depth, kept as arrays of nodes.

    Node i of a tree leads to 2 i + 1 if its feature is at most its threshold,
    else to 2 i + 2. ``signs`` holds 1 or -1 for features that a score may only
    rise or fall with, 0 for others.
    """

    def __init__(self, signs: list[int], depth: int = DEPTH):
        self.signs, self.depth, self.start = np.array(signs), depth, 0.0
        self.feature = np.zeros((0, 2**depth - 1), np.int32)
        self.threshold = np.zeros((0, 2**depth - 1))
        self.value = np.zeros((0, 2**depth))

    def raw(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(x)))

    def fit(self, x: np.ndarray, labels: np.ndarray, trees: int = TREES, rate: float = 0.2) -> BoostedTrees:
        """Newton boosting of the logistic loss over binned features."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], axis=1)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        total = np.full(len(x), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            feature, threshold, value, leaf = self._tree(binned, edges, p - labels, p * (1 - p))
            self.feature = np.vstack([self.feature, feature])
            self.threshold = np.vstack([self.threshold, threshold])
            self.value = np.vstack([self.value, value * rate])
            total += value[leaf] * rate
        return self

    def _tree(self, binned: np.ndarray, edges: list, gradient: np.ndarray, curve: np.ndarray):
        inner = 2**self.depth - 1
        feature, threshold = np.zeros(inner, np.int32), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(binned), np.int64)
        for i in range(inner):
            own = np.flatnonzero(node == i)
            best = (1e-6, None)
            for f, edge in enumerate(edges):
                g = np.cumsum(np.bincount(binned[own, f], gradient[own], len(edge) + 1))
                h = np.cumsum(np.bincount(binned[own, f], curve[own], len(edge) + 1))
                left, right = -g[:-1] / (h[:-1] + 1), -(g[-1] - g[:-1]) / (h[-1] - h[:-1] + 1)
                gain = left**2 * (h[:-1] + 1) + right**2 * (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                left, right = np.clip(left, low[i], high[i]), np.clip(right, low[i], high[i])
                gain[(right - left) * self.signs[f] < 0] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (left[k] + right[k]) / 2))
            low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
            goes_right = np.zeros(len(own), np.int64)
            if best[1]:
                f, k, middle = best[1]
                feature[i], threshold[i] = f, edges[f][k]
                goes_right = binned[own, f] > k
                # What lies below either side stays on its side of the middle.
                if self.signs[f] > 0:
                    high[2 * i + 1] = low[2 * i + 2] = middle
                elif self.signs[f] < 0:
                    low[2 * i + 1] = high[2 * i + 2] = middle
            node[own] = 2 * i + 1 + goes_right
        leaf = node - inner
        value = -np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        return feature, threshold, np.clip(value, low[inner:], high[inner:]), leaf


def _measured(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """doc_id, label and FEATURES of the whole texts to learn from; the texts aren't collected."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([statistics(text)[1] for text in batch.column("text").to_pylist()])
            columns = [pa.array(np.ascontiguousarray(c)) for c in found.T]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *columns], ["doc_id", "label", *FEATURES])

    chosen = known_labels(docs, labels, "quality", F.lit(True), SAMPLE_DOCS)
    texts = docs.select("doc_id", body().alias("text")).join(F.broadcast(chosen), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, label double, {', '.join(f'{f} double' for f in FEATURES)}"
    found = texts.select("doc_id", F.col("label").cast("double"), "text").mapInArrow(measure, schema).toPandas()
    return found.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)


def judge_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Statistics and verdict for every whole text.

    ``base_failed`` marks texts of fewer than MIN_WORDS words and those with over
    MAX_REPEAT_PERCENT percent of their words in repeated 3-word sequences. Other
    documents are ``kept`` if the trees, fitted to ``labels.quality`` on the
    whole texts of at most SAMPLE_DOCS documents, score them ``threshold`` or more.
    Without labels only the fixed limits count. A null text has no words. One row for each row of
    ``docs``: doc_id, the COUNTS, base_failed, kept and score.
    """
    sample = _measured(docs, labels)
    trees = BoostedTrees(list(FEATURES.values()))
    if len(sample):
        trees.fit(sample[list(FEATURES)].to_numpy(), sample.label.to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [statistics(text) for text in batch.column("text").to_pylist()]
            counts = np.array([c for c, _ in found], np.int64)
            score = shared.value.score(np.array([f for _, f in found]))
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
            columns = [*counts.T, failed, ~failed & (score >= threshold), score]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.ascontiguousarray(c)) for c in columns)],
                ["doc_id", *COUNTS, "base_failed", "kept", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, base_failed boolean, kept boolean, score double"
    return docs.select("doc_id", body().alias("text")).mapInArrow(judge, schema)
