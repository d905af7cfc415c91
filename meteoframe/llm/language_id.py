"""Language identification with a small convolutional network over bytes.

Filters two to four bytes wide slide over windows of fixed length, each filter's largest response
in a window is kept, and a softmax layer turns these into probabilities. The network is trained
with numpy on a bounded sample of labelled windows and applied to every window of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import declared, map_batches, with_text

WINDOW = 256
WIDTHS = (2, 3, 4)
_REACH = max(WIDTHS)
_LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


def _byte_classes() -> np.ndarray:
    """Case, digits, punctuation and spaces say little about a language: each is one class."""
    of = np.full(256, 1, np.uint16)
    of[:33] = 0
    of[ord("0"):ord("9") + 1] = 2
    for k in range(26):
        of[ord("a") + k] = of[ord("A") + k] = 3 + k
    of[128:] = 29 + np.arange(128)
    return of


_CLASS = _byte_classes()
_CLASSES = int(_CLASS.max()) + 1


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last one of each filled up with spaces, and how many each has."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    flat = np.zeros(int(counts.sum()) * WINDOW, np.uint16)
    for text, at in zip(texts, (np.cumsum(counts) - counts) * WINDOW):
        flat[at:at + len(text)] = _CLASS[np.frombuffer(text, np.uint8)]
    return flat.reshape(-1, WINDOW), counts


@dataclass
class ByteNetwork:
    """``filters``: weight by place in the filter, byte class and filter; ``dense``: by filter and language."""

    languages: list[str]
    filters: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to two neighbouring bytes, so that a filter takes two look-ups and not four."""
        w = self.filters
        return tuple((w[j][:, None] + w[j + 1][None]).reshape(_CLASSES ** 2, -1) for j in (0, 2))

    def window_probabilities(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        pooled = np.empty((len(windows), self.dense.shape[0]), np.float32)
        for at in range(0, len(windows), 32):
            part = windows[at:at + 32].astype(np.int32)
            pairs = part[:, :-1] * _CLASSES + part[:, 1:]
            response = np.take(tables[0], pairs[:, :-2], axis=0)
            response += np.take(tables[1], pairs[:, 2:], axis=0)
            pooled[at:at + 32] = response.max(axis=1)
        return _softmax(pooled @ self.dense + self.bias)

    def predict(self, texts: list[str | None], tables: tuple[np.ndarray, np.ndarray]) -> tuple[list[str], np.ndarray]:
        """For each text the likeliest language over all its windows and that language's mean probability."""
        if not texts or not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows, counts = _windows([(t or "").encode() for t in texts])
        first = np.cumsum(counts) - counts
        # A window counts by the bytes of text in it: the last one is often nearly empty.
        filled = np.full(len(windows), WINDOW, np.float64)
        filled[first + counts - 1] = [max(1, len((t or "").encode()) - WINDOW * (n - 1)) for t, n in zip(texts, counts)]
        by_text = np.add.reduceat(self.window_probabilities(windows, tables) * filled[:, None], first)
        by_text /= np.add.reduceat(filled, first)[:, None]
        known = np.array([t is not None and _LETTER.search(t) is not None for t in texts])
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(by_text.argmax(1), known)]
        return names, np.where(known, np.clip(by_text.max(1), 0, 1), 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(texts: list[bytes], labels: list[str], filters: int = 8, steps: int = 500, batch: int = 64,
                  rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fits the network by Adam; each language is drawn equally often."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    total = filters * len(WIDTHS)
    reach = np.repeat(WIDTHS, filters)
    live = (np.arange(_REACH)[:, None] < reach)[:, None, :]
    w = (rng.normal(0, 0.3, (_REACH, _CLASSES, total)) * live).astype(np.float32)
    net = ByteNetwork(languages, w, rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return net
    x = _windows([t[:WINDOW] for t in texts])[0]
    y = np.searchsorted(languages, labels)
    rows_of = [np.flatnonzero(y == k) for k in range(len(languages))]
    params = [net.filters, net.dense, net.bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    places = WINDOW - _REACH + 1
    for step in range(1, steps + 1):
        target = rng.integers(0, len(languages), batch)
        chosen = x[[rng.choice(rows_of[k]) for k in target]]
        upto = np.where(rng.random(batch) < 0.4, rng.integers(16, WINDOW, batch), WINDOW)
        chosen[np.arange(WINDOW) >= upto[:, None]] = 0  # short texts leave most of a window empty
        response = sum(net.filters[j][chosen[:, j:j + places]] for j in range(_REACH))
        peak = response.argmax(axis=1)
        pooled = np.take_along_axis(response, peak[:, None], axis=1)[:, 0]
        error = _softmax(pooled @ net.dense + net.bias)
        error[np.arange(batch), target] -= 1
        error /= batch
        back = error @ net.dense.T
        grads = [np.zeros_like(net.filters), pooled.T @ error, error.sum(0)]
        for j in range(_REACH):
            np.add.at(grads[0][j], (chosen[np.arange(batch)[:, None], peak + j], np.arange(total)), back)
        grads[0] *= live
        for p, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def labelled_windows(docs: DataFrame, most: int = 6000) -> tuple[list[bytes], list[str]]:
    """About ``most`` windows from random places of labelled texts (``lang``), evenly over languages.

    This is the bounded sample the network learns from. Which texts and places are taken depends
    on hashes of the text alone, so reruns and other partitionings give the same sample.
    """
    usable = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not rows:
        return [], []
    share = F.create_map(*[F.lit(v) for lang, n in rows.items() for v in (lang, min(1.0, most / len(rows) / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    window = F.substring(F.col("text"), (start + 1).cast("int"), F.lit(WINDOW))
    taken = (usable.filter(draw < share[F.col("lang")]).select("lang", window.alias("text"))
             .orderBy("lang", "text").collect())
    return [r["text"].encode() for r in taken], [r["lang"] for r in taken]


def identify_language(docs: DataFrame, learn_from: Column, most: int = 6000, keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to the columns to keep (doc_id), one row for each row of ``docs``.

    The network learns from ``text`` and non-NULL ``lang`` where ``learn_from`` holds, and sees
    only the text when it predicts. NULL texts and texts without a letter get 'und' and score 0,
    as does every text if no row is labelled. Repeated rows get equal results.
    """
    keep = keep or ["doc_id"]
    network = train_network(*labelled_windows(docs.filter(learn_from), most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables()
        for batch in batches:
            names, scores = network.predict(batch.column(text_at).to_pylist(), tables)
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(keep)] + [pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*keep, "lang_pred", "score"])

    chosen, text_at = with_text(docs, keep)
    return map_batches(chosen, run, declared(docs, keep) + "lang_pred string, score double")
