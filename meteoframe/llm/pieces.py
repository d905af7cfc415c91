"""Sampled segmentation of texts into SentencePiece pieces, and its lossless reversal.

Training on several segmentations of the same words makes a model robust. A segmentation is drawn from
all that the vocabulary allows: sums over the piece lattice run forward, and pieces are drawn backward
in proportion to them. The draws come from the row's key, so a rerun repeats them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import map_batches
from .words import mix

#: No piece goes past a space that follows another character, so these parts have lattices of their own.
_UNIT = re.compile(rb" *[^ ]+| +")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that share a lattice. Its arrays take some 200 times as much memory.
_PORTION = 1 << 18


@dataclass
class Vocabulary:
    """Bytes of each piece, with a space for the mark of a word's start, and a tree of these bytes.

    Node 0 is the root. ``steps`` holds 256 * node + byte for each branch in ascending order and
    ``nodes`` where it leads; ``piece`` and ``weight`` (a log-probability) tell which piece ends at a
    node, -1 if none does. ``single`` has the piece of each byte that stands alone.
    """

    pieces: list[bytes]
    steps: np.ndarray
    nodes: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    single: np.ndarray

    @classmethod
    def load(cls, model_file: str, sharpness: float = 2.0) -> Vocabulary:
        """Reads a model of either kind.

        A unigram model has log-probabilities. A BPE model only ranks its pieces by frequency; by
        Zipf's law the probability falls as the inverse of the rank. A higher ``sharpness`` draws
        frequent pieces, and so longer ones, more often. Bytes that no piece has stand alone.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = [model.get_score(k) for k in range(model.get_piece_size())]
        ranked = min(s for s in scores if s > -1e8) < -1000
        pieces, single = [], np.full(256, -1, np.int32)
        tree, ends = {b"": 0}, {}
        for k, score in enumerate(scores):
            piece = b""
            if model.is_byte(k):
                piece = bytes([int(model.id_to_piece(k)[1:-1], 16)])
                single[piece[0]] = k
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                piece = model.id_to_piece(k).replace("▁", " ").encode()
                for upto in range(1, len(piece) + 1):
                    tree.setdefault(piece[:upto], len(tree))
                # Characters that a BPE model lists without a rank count as its rarest pieces.
                weight = score if not ranked else -np.log(10 - score if score > -1e8 else len(scores))
                ends[tree[piece]] = (k, sharpness * weight)
            pieces.append(piece)
        if (single < 0).any():
            raise ValueError("the model has no byte pieces, so not every text could be restored")
        branches = sorted((tree[part[:-1]] * 256 + part[-1], node) for part, node in tree.items() if part)
        steps, nodes = np.ascontiguousarray(np.array(branches, np.int32).T)
        ending = [ends.get(node, (-1, 0.0)) for node in range(len(tree))]
        return cls(pieces, steps, nodes, np.array([k for k, _ in ending], np.int32), np.array([w for _, w in ending]), single)


#: Log-probability of a byte that stands alone.
_SINGLE = -30.0


def lattices(units: list[bytes], words: Vocabulary) -> tuple[np.ndarray, ...]:
    """For each place after a byte, counted through all units, the pieces that may end there.

    Returns the number of each place's first piece, and of all pieces the place's number plus the
    cumulative probability, the length and the id. Longer pieces come first, as the likelier ones.
    """
    data = np.frombuffer(b"".join(units), np.uint8).astype(np.int32)  # half the memory of the default
    sizes = np.array([len(u) for u in units])
    limit = np.repeat(np.cumsum(sizes).astype(np.int32), sizes)
    place = np.arange(len(data), dtype=np.int32)
    found = [(place, place + 1, words.single[data], np.full(len(data), _SINGLE))]
    start, node, length = place, np.zeros(len(data), np.int32), 0
    while len(start):
        step = node * 256 + data[start + length]
        # All start at the root, which has 256 branches at most.
        at = (np.searchsorted(words.steps, step) if length else np.searchsorted(words.steps, np.arange(256))[step])
        at = np.minimum(at, len(words.steps) - 1)
        known = words.steps[at] == step
        start, node, length = start[known], words.nodes[at[known]], length + 1
        whole = words.piece[node] >= 0
        found.append((start[whole], start[whole] + length, words.piece[node[whole]], words.weight[node[whole]]))
        inside = start + length < limit[start]
        start, node = start[inside], node[inside]
    begin, end, ids, weight = map(np.concatenate, zip(*found[::-1]))
    order = np.argsort(end, kind="stable")
    begin, end, ids, weight = begin[order], end[order], ids[order], weight[order]

    # Forward sums, for the same place in all units at once. ``total[p]`` belongs to the place after
    # byte p - 1; a piece at a unit's start takes 0.
    first_byte = limit - np.repeat(sizes, sizes)
    total = np.zeros(len(data) + 1)
    edges = np.searchsorted(end, np.arange(1, len(data) + 2))  # where the pieces of each place begin
    opening = begin == first_byte[begin]
    by_place = np.argsort(place - first_byte, kind="stable")
    upto = np.searchsorted((place - first_byte)[by_place], np.arange(sizes.max() + 1))
    for a, b in zip(upto[:-1], upto[1:]):
        places = by_place[a:b]
        low, count = edges[places], edges[places + 1] - edges[places]
        heads = np.cumsum(count) - count
        chosen = np.arange(count.sum()) + np.repeat(low - heads, count)
        value = weight[chosen] + np.where(opening[chosen], 0.0, total[begin[chosen]])
        most = np.maximum.reduceat(value, heads)
        total[places + 1] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, count)), heads))
    chance = np.exp(weight + np.where(opening, 0.0, total[begin]) - total[end])
    upto = np.cumsum(chance)
    draws = end - 1 + np.minimum(upto - np.concatenate([[0.0], upto])[edges[end - 1]], 1.0)
    draws[edges[1:] - 1] = np.arange(1, len(data) + 1)
    return edges, draws, end - begin, ids


def sample_units(texts: list[bytes], seeds: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Sampled ids of all texts, and how many each text has. An empty text has none."""
    units = [_UNIT.findall(b" " + t) if t else [] for t in texts]
    index: dict[bytes, int] = {}
    which = np.array([index.setdefault(u, len(index)) for row in units for u in row], np.int64)
    if not len(which):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    text_of = np.repeat(np.arange(len(texts)), [len(row) for row in units])
    first, draws, lengths, ids = lattices(list(index), words)
    sizes = np.array([len(u) for u in index], np.int64)
    base = np.cumsum(sizes) - sizes

    # Every unit walks from its end to its start; all units take a step at the same time. A draw
    # depends on the text's seed and the place in the text.
    ends = np.cumsum(sizes[which])
    text_ends = np.cumsum([len(t) + 1 if t else 0 for t in texts])
    keys = seeds[text_of] + (text_ends[text_of] - ends + sizes[which]).astype(np.uint64) * _GOLDEN
    live, left = np.arange(len(which)), sizes[which]
    steps = []
    while len(live):
        chance = (mix(keys[live] - left.astype(np.uint64) * _GOLDEN) >> np.uint64(11)) * 2.0 ** -53
        place = base[which[live]] + left - 1
        edge, draw, open_ = first[place], place + chance, np.arange(len(live))
        while len(open_ := open_[draw[open_] >= draws[edge[open_]]]):
            edge[open_] += 1
        steps.append((live, ids[edge]))
        left = left - lengths[edge]
        live, left = live[left > 0], left[left > 0]
    counts = np.zeros(len(which), np.int64)
    for walking, _ in steps:
        counts[walking] += 1
    last = np.cumsum(counts) - 1
    out = np.empty(int(counts.sum()), np.int32)
    for step, (walking, found) in enumerate(steps):
        out[last[walking] - step] = found
    return out, np.bincount(text_of, counts, len(texts)).astype(np.int64)


def portions(batch: pa.RecordBatch, text: int, most: int = _PORTION) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts (column ``text``) have about ``most`` bytes, or one long text more."""
    before = np.cumsum([0, *pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()])[:-1]
    edges = [0, *(np.flatnonzero(np.diff(before // most)) + 1).tolist(), len(batch)]
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)


def sample_pieces(docs: DataFrame, model_file: str, key: Column, sharpness: float = 2.0,
                  keep: list[str] | None = None) -> DataFrame:
    """Adds ``piece_ids`` to the columns to keep (doc_id): a sampled segmentation of ``text``.

    ``key`` seeds a row's draws: equal keys and texts give equal pieces, at any partitioning. NULL and
    empty texts have no pieces.
    """
    keep = keep or ["doc_id"]
    words = Vocabulary.load(model_file, sharpness)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, len(keep) + 1)):
            texts = [(t or "").encode() for t in batch.column(len(keep) + 1).to_pylist()]
            ids, counts = sample_units(texts, batch.column(len(keep)).to_numpy().view(np.uint64), words)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(batch.columns[:len(keep)] + [pa.ListArray.from_arrays(offsets, pa.array(ids))],
                                             [*keep, "piece_ids"])

    chosen = docs.select(*keep, F.xxhash64(key).alias("row_seed"), F.col("text").alias("whole_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-2]] + ["piece_ids array<int>"])
    return map_batches(chosen, run, schema)


def decode_pieces(pieces: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text that ``piece_ids`` came from: exactly, whatever characters it has."""
    table = Vocabulary.load(model_file).pieces
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(p) for p in table], np.int64)
        for batch in batches:
            ids = batch.column(names.index("piece_ids"))
            flat = ids.flatten().to_numpy()
            data = b"".join(map(table.__getitem__, flat.tolist()))
            upto = np.concatenate([[0], np.cumsum(lengths[flat])])[np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
            texts = [data[a + 1:b].decode() for a, b in zip([0, *upto[:-1].tolist()], upto.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema] + ["decoded string"])
    return map_batches(pieces, run, schema)
