"""A quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned features from a bounded sample of labelled documents.
They are complete binary trees stored as flat arrays, so a whole batch of documents walks down
every tree with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import map_batches, written
from .text_stats import COUNTS, text_stats


def features(counts: np.ndarray) -> np.ndarray:
    """Size-free ratios of a text's ``COUNTS``, and its length on a logarithmic scale."""
    of = dict(zip(COUNTS, counts.T.astype(np.float64)))
    words, lines = np.maximum(of["n_words"], 1), np.maximum(of["n_lines"], 1)
    chars, letters = np.maximum(of["word_chars"], 1), np.maximum(of["n_letters"], 1)
    return np.column_stack([
        np.log1p(of["n_words"]), of["word_chars"] / words, of["n_symbols"] / words, of["n_punctuation"] / words,
        of["n_upper"] / letters, of["n_digits"] / chars, of["n_wide_chars"] / chars, of["n_letters"] / chars,
        of["n_dup_lines"] / lines, of["n_repeat_words"] / words, of["n_distinct_words"] / words, words / lines])


@dataclass
class Trees:
    """``feature`` and ``limit`` by tree and inner node (root first, level by level), ``leaf`` by tree and leaf."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
               ridge: float = 1.0, least_rows: int = 20) -> Trees:
    """Boosts the logistic loss. With a single label the result is a constant near it; without rows, 0.5."""
    start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if len(y) == 0 or len(np.unique(y)) < 2:
        trees = 0
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T] if trees else []
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)]) if trees else x
    inner = 2 ** depth - 1
    out = Trees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            cut = np.full((width, 2), -1)
            for f in range(x.shape[1]):
                cell = node * bins + binned[:, f]
                g, h, n = (np.bincount(cell, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, curve, None))
                right = [s[:, -1:] - s for s in (g, h, n)]
                gain = g ** 2 / (h + ridge) + right[0] ** 2 / (right[1] + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain[(n < least_rows) | (right[2] < least_rows)] = 0
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                cut[better] = np.column_stack([np.full(width, f), at])[better]
            for k, (f, b) in enumerate(cut):
                if f >= 0:
                    out.feature[t, first + k], out.limit[t, first + k] = f, edges[f][b]
            chosen = cut[node]
            node = 2 * node + ((chosen[:, 0] >= 0) & (binned[np.arange(len(y)), chosen[:, 0]] > chosen[:, 1]))
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        out.leaf[t] = rate * g / (h + ridge)
        total += out.leaf[t][node]
    return out


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int = 20_000,
                  threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` for each row of ``docs``.

    Learns from ``labels`` (doc_id, quality 0 or 1) of the documents where ``learn_from`` holds: all
    of them, or about ``most`` drawn by a hash of the id. Ids labelled both 0 and 1, and NULL labels,
    teach nothing. NULL and empty texts are scored like any other, from counts of zero.
    """
    stats = written(text_stats(docs, ["doc_id"]), "document-stats")
    clear = (labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("most")).filter("label = most"))
    usable = clear.filter(learn_from)
    share = most / max(1, usable.count())
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = np.array(stats.join(drawn, "doc_id").select("label", *COUNTS).orderBy("doc_id").collect(), np.int64)
    rows = rows.reshape(-1, 1 + len(COUNTS))
    model = grow_trees(features(rows[:, 1:]), rows[:, 0].astype(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            scores = model.score(features(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return map_batches(stats.select("doc_id", *COUNTS), run, f"doc_id {kind}, score double, predicted int")
