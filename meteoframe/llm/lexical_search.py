"""Ranked search over whole documents by their words, with bit-sliced Bloom signatures.

The index holds, for each block of documents, a bitmap over its documents for each place of a Bloom filter (a slice).
ANDing the slices of a term gives every document that may hold it, and a few that don't. Slices also exist for
terms that occur twice, four times and so on, so that summing what each adds gives an upper bound of a document's
score. Documents whose bound lies below an item's tenth-best score are excluded; the texts of all others are read and
scored exactly. The index is a small part of the texts and serves any set of items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sizing import join_lookup
from .frames import joined, map_batches, written
from .words import Words, mix

#: Bytes that aren't part of a term: ASCII other than letters and digits.
_NOT_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Occurrences from which on a term is also entered at the next level.
LEVELS = (1, 2, 4, 8)
#: Slices of a block for each entry of its longest signature, places of an entry, and the range of slices.
_SLICES_PER_ENTRY, _PLACES, _LEAST, _MOST = 6, 2, 1 << 10, 1 << 16
#: Documents in a block, text joined before blocks are cut, and query items that one pass serves.
_BLOCK, _TEXT_BYTES, _ITEMS = 512, 4 << 20, 2000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different terms of each text: number of the text, hash, occurrences; and all occurrences in each text."""
    words = Words(texts, lower=True, separators=_NOT_TERM)
    sizes = np.diff(words.first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((words.hashes, text))
    text, hashes = text[order], words.hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    starts = np.flatnonzero(new)
    return text[starts], hashes[starts], np.diff(np.append(starts, len(text))), sizes


def _entry(hashes: np.ndarray, level: int) -> np.ndarray:
    return mix(hashes + np.uint64(level + 1) * _ODD)


def _places(entries: np.ndarray, slices: int) -> Iterator[np.ndarray]:
    for k in range(_PLACES):
        yield ((entries >> np.uint64(32 * k)) & np.uint64(slices - 1)).astype(np.int64)


def _signature(text: np.ndarray, hashes: np.ndarray, times: np.ndarray, documents: int) -> tuple[bytes, int]:
    """Slices of a block, one after the other, and their number (a power of two that suits the longest document)."""
    longest = int(np.bincount(text, minlength=1).max())
    slices = 1 << int(np.clip(math.ceil(math.log2(max(1, longest) * _SLICES_PER_ENTRY)), math.log2(_LEAST), math.log2(_MOST)))
    bits = np.zeros((slices, documents), bool)
    for level, least in enumerate(LEVELS):
        often = times >= least
        for place in _places(_entry(hashes[often], level), slices):
            bits[place, text[often]] = True
    return np.packbits(bits, axis=1).tobytes(), slices


def build_index(docs: DataFrame) -> DataFrame:
    """One row per block of documents (doc_id, text): their ``ids``, numbers of terms ``sizes``, and the ``slices``.

    Blocks hold documents of similar length, so that short ones need no long signature. Documents without a term are
    left out. Ids may repeat or be NULL.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined(batches, _TEXT_BYTES):
            text, hashes, times, sizes = _terms(batch.column(1))
            distinct = np.bincount(text, minlength=len(sizes))
            order = np.argsort(distinct, kind="stable")
            order = order[distinct[order] > 0]
            # A block ends after so many documents, or where signatures would have to be more than twice as long.
            length = np.ceil(np.log2(np.maximum(distinct[order] * _SLICES_PER_ENTRY, _LEAST)))
            cuts = np.flatnonzero(np.diff(length)) + 1
            for part in np.split(order, cuts):
                for at in range(0, len(part), _BLOCK):
                    chosen = part[at:at + _BLOCK]
                    number = np.full(len(sizes), -1)
                    number[chosen] = np.arange(len(chosen))
                    own = number[text] >= 0
                    slices, count = _signature(number[text[own]], hashes[own], times[own], len(chosen))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0).take(pa.array(chosen)).to_pylist()], pa.list_(batch.schema.field(0).type)),
                         pa.array([sizes[chosen].tolist()], pa.list_(pa.int64())), pa.array([count], pa.int32()),
                         pa.array([slices], pa.binary())], ["ids", "sizes", "n_slices", "slices"])

    return written(map_batches(docs.select("doc_id", "text"), run,
                               f"ids array<{kind}>, sizes array<bigint>, n_slices int, slices binary"), "signatures")


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the ``terms`` (sorted hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            hashes = _terms(batch.column(0))[1]
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            total += np.bincount(at[terms[at] == hashes], minlength=len(terms))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    found = np.zeros(len(terms), np.int64)
    if len(terms):
        rows = map_batches(docs.select("text"), run, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents").alias("documents"))
        for r in rows.collect():  # at most one row for each term of the items
            found[r["term"]] = r["documents"]
    return found


class Query:
    """A block of items: their terms with weights, and how documents are scored for them."""

    def __init__(self, items: list[tuple], terms: np.ndarray, weights: np.ndarray, documents: int, occurrences: int):
        self.ids, self.terms, self.weights = [i for i, _ in items], terms, weights
        self.of_item = [np.searchsorted(terms, hashes) for _, hashes in items]
        self.documents, self.occurrences = documents, occurrences

    def damping(self, sizes: np.ndarray) -> np.ndarray:
        """Long documents need more occurrences for the same score."""
        return 10 + 90 * sizes * self.documents // self.occurrences

    def bounds(self, slices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """An upper bound of each document's score for each item, from the weighted sums of slices."""
        damping, total, before = self.damping(sizes), np.zeros((len(self.ids), len(sizes))), 0
        for level in range(len(LEVELS)):
            places = list(_places(_entry(self.terms, level), len(slices)))
            present = slices[places[0]]
            for place in places[1:]:
                present = present & slices[place]
            present = np.unpackbits(present, axis=1, count=len(sizes)).astype(np.float32)
            most = np.minimum(LEVELS[level + 1] - 1, sizes) if level + 1 < len(LEVELS) else sizes
            upto = saturated(most, damping)
            summed = np.array([self.weights[of].astype(np.float32) @ present[of] for of in self.of_item]).reshape(total.shape)
            total += summed * np.maximum(upto - before, 0)
            before = np.maximum(upto, before)
        return total * (1 + 1e-5) + 1  # single precision rounds

    def scores(self, texts: pa.Array, asked: list[list[int]]) -> Iterator[tuple[int, int, int]]:
        """(item, text, exact score) of the given items for each text, if above zero."""
        text, hashes, times, sizes = _terms(texts)
        first, damping = np.searchsorted(text, np.arange(len(sizes) + 1)), self.damping(sizes)
        times_of = np.zeros(len(self.terms), np.int64)
        for k, items in enumerate(asked):
            own = slice(first[k], first[k + 1])
            at = np.minimum(np.searchsorted(self.terms, hashes[own]), max(0, len(self.terms) - 1))
            held = self.terms[at] == hashes[own]
            times_of[at[held]] = times[own][held]
            for item in items:
                of = self.of_item[item]
                score = int((self.weights[of] * saturated(times_of[of], damping[k])).sum())
                if score > 0:
                    yield item, k, score
            times_of[at[held]] = 0


def saturated(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds, in millionths of its weight: each further occurrence adds less."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest score above zero for each row of ``items`` (item_id, text):
    item_id, rank, doc_id, score. Equal scores go to the smaller id.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z in lower case. A term weighs more the
    fewer documents hold it; see ``saturated`` for repeats. NULL texts have no terms, and items without terms no rows.
    Rows that repeat an id are ranked one by one. Items are served in blocks of ``_ITEMS``, one after the other.
    """
    docs = docs.select("doc_id", "text")
    index = build_index(docs)
    documents, occurrences = index.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()
    numbered = items.select("item_id", "text").orderBy("item_id", "text")
    out, count = None, items.count()
    for at in range(0, max(count, 1), _ITEMS):
        rows = numbered.offset(at).limit(_ITEMS).toArrow()
        text, hashes, _, sizes = _terms(rows.column(1).combine_chunks())
        asked = list(zip(rows.column(0).to_pylist(), np.split(hashes, np.searchsorted(text, np.arange(1, len(sizes))))))
        terms = np.unique(hashes)
        held = document_frequencies(docs, terms)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in held], np.int64)
        query = Query(asked, terms, weights, documents, max(1, occurrences))
        found = _search_block(docs, index, query, k)
        names = docs.sparkSession.createDataFrame(list(enumerate(query.ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = found.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def _search_block(docs: DataFrame, index: DataFrame, query: Query, k: int) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()

    def candidates(least: np.ndarray | None):
        """Documents that an item can't exclude; without scores to beat, the ``k`` with the highest bounds in each task."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top = np.zeros((len(query.ids), k))
            for batch in batches:
                for ids, sizes, slices, packed in zip(*batch.columns):
                    sizes, count = np.array(sizes.as_py(), np.int64), slices.as_py()
                    bounds = query.bounds(np.frombuffer(packed.as_buffer(), np.uint8).reshape(count, -1), sizes)
                    if least is None:
                        chosen = bounds > np.maximum(top[:, :1], 1)
                        top = np.sort(np.concatenate([top, bounds], axis=1), axis=1)[:, -k:]
                    else:
                        chosen = bounds >= least[:, None]
                    item, doc = np.nonzero(chosen)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item.astype(np.int32)), ids.values.take(pa.array(doc)), pa.array(bounds[item, doc])], ["item", "doc_id", "bound"])
        return map_batches(index, run, f"item int, doc_id {kind}, bound double")

    def rescored(found: DataFrame) -> DataFrame:
        """Exact scores of the documents found, each text read once for all its items."""
        wanted = written(found.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "candidates")
        wanted = wanted.withColumnRenamed("doc_id", "wanted_id")
        some = join_lookup(docs, wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), max_rows=200_000)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = list(query.scores(batch.column(1), batch.column(2).to_pylist()))
                item, text, score = (np.array(c, np.int64) for c in (zip(*scores) if scores else ([], [], [])))
                yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), batch.column(0).take(pa.array(text)), pa.array(score)],
                                                 ["item", "doc_id", "score"])
        return map_batches(some.select("doc_id", "text", "items"), run, f"item int, doc_id {kind}, score bigint")

    # The documents with the highest bounds give each item a score that the rest must reach.
    likely = candidates(None)
    highest = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id"))
    first = _best(rescored(likely.withColumn("place", highest).filter(F.col("place") <= 3 * k)), k)
    least = np.ones(len(query.ids))
    for r in first.groupBy("item").agg(F.min("score").alias("score"), F.count("*").alias("n")).filter(F.col("n") == k).collect():
        least[r["item"]] = r["score"]
    return _best(rescored(candidates(least)), k)
