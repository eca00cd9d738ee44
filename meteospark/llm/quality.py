"""Quality classifier: histogram gradient-boosted trees over document statistics.

Workers turn each text into a row of statistics: length, kinds of characters,
repetition of words and lines. The driver fits the trees to a bounded sample of
labelled rows. A fitted tree is complete and stored level by level, so all trees
together are three arrays, and numpy walks many documents down at once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.llm.text import as_bytes, slices

SAMPLE_ROWS = 40_000
TREES, DEPTH, BINS, RATE = 60, 4, 64, 0.2

FEATURES = ("words", "word_length", "lower", "upper", "digits", "stops", "symbols", "other",
            "distinct_words", "repeated_words", "lines", "distinct_lines", "longest_word",
            "symbol_words")


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 5)
    for i, kind in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,",
                              "".join(c for c in string.punctuation if c not in ".,"))):
        classes[np.frombuffer(kind.encode(), np.uint8)] = i
    classes[np.frombuffer(string.whitespace.encode(), np.uint8)] = 6
    return classes


_CLASSES = _byte_classes()


def statistics(text: bytes) -> tuple[float, ...]:
    """``FEATURES`` of a UTF-8 text; all 0 without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n = len(words)
    kinds = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=7)
    lines = text.split(b"\n")
    inked = max(1, len(text) - int(kinds[6]))
    return (np.log1p(n), inked / n, *(kinds[:6] / inked), len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, len(lines) / n, len(set(lines)) / len(lines),
            np.log1p(max(map(len, words))), kinds[4] / n)


class Trees(NamedTuple):
    """Complete trees of one depth: ``feature`` and ``threshold`` (tree, inner node), a row goes
    right if its value is above the threshold; ``leaf`` (tree, leaf); ``start`` is the score
    before any tree. Scores are log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        odds, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            odds += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-odds))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosted trees for labels 0 and 1, with second-order steps on the logistic loss.

    Splits are sought between at most ``BINS`` quantiles of each feature. Without
    both labels in the sample, every score is the label's own.
    """
    n, width = rows.shape
    inner = 2**depth - 1
    share = np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if not n or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS)[1:-1])) for x in rows.T]
    bins = np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)])
    odds = np.full(n, model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            for f in range(width):
                cell = (node - first) * BINS + bins[f]
                g, h = (np.bincount(cell, weights=w, minlength=nodes * BINS).reshape(nodes, BINS)
                        .cumsum(axis=1) for w in (slope, weight))
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g**2 / (h + 1) + right_g**2 / (right_h + 1)
                        - g[:, -1:]**2 / (h[:, -1:] + 1))[:, :len(edges[f])]
                cut = gain.argmax(axis=1)
                found = gain[np.arange(nodes), cut]
                better = np.flatnonzero(found > best)
                best[better] = found[better]
                model.feature[t, first + better] = f
                model.threshold[t, first + better] = edges[f][cut[better]]
            value = rows[np.arange(n), model.feature[t, node]]
            node = 2 * node + 1 + (value > model.threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, weights=w, minlength=inner + 1) for w in (slope, weight))
        model.leaf[t] = RATE * g / (h + 1)
        odds += model.leaf[t][leaf]
    return model


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted to the documents (doc_id, text) that ``labels`` (doc_id, quality) marks.

    At most ``sample_rows`` labels are used, chosen by a hash of their doc_id;
    labels that are NULL or have no document are left out. The sample is small
    enough to be sent to all workers, so the texts are not shuffled, and only
    their statistics come to the driver.
    """
    sample = labels.filter("quality is not null").select(
        F.col("doc_id").alias("labelled"), "quality").orderBy(
        F.xxhash64("labelled"), "labelled", "quality").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(
        F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select(
        "doc_id", "quality", _statistics("text").alias("statistics")).toPandas()
    rows = rows.sort_values("doc_id")
    found = np.array(rows["statistics"].tolist()).reshape(-1, len(FEATURES))
    return fit(found, rows["quality"].to_numpy(np.float64))


def _table(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(t) for part in slices(texts) for t in as_bytes(part)]).reshape(
        -1, len(FEATURES))


def _statistics(text: str | Column) -> Column:
    @F.arrow_udf("array<double>")
    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(list(_table(batch)), pa.list_(pa.float64()))

    return rows(text)


def score(text: str | Column, model: Trees) -> Column:
    """Probability that a text's label is 1, from its own statistics. NULL counts as empty."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.predict(_table(batch)))

    return scored(text)
