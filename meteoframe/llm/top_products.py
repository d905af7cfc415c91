"""Exact search for the largest inner products, with vectors grouped by length.

An inner product is the product of two lengths and a cosine. Once a query has ten good scores, the
least of them and the lengths in a group tell which cosine a better vector needs: above 1 the group is
skipped; a high one confines single coordinates of the direction; a low one leaves only the length to
prune by. What remains is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sizing import join_lookup
from .frames import map_batches, written

#: Vectors in a group, and queries that are held against a group at once.
GROUP, QUERIES = 2048, 512
#: From this cosine on, coordinates prune better than lengths.
_COORDINATE_COSINE = 0.6
_FOCUS = 4
_SLACK = 1e-9

_PACKED = "ids binary, vectors binary, width int, longest double"


def _pack(most: int):
    """Turns rows (vec_id, components), sorted by descending length, into groups of ``most`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def group() -> pa.RecordBatch:
            width = max(map(len, rows))
            matrix = np.zeros((len(rows), width), np.int64)
            for k, row in enumerate(rows):
                matrix[k, :len(row)] = row
            longest = float(np.sqrt((matrix.astype(np.float64) ** 2).sum(1).max()))
            return pa.RecordBatch.from_arrays(
                [pa.array([np.array(ids, np.int64).tobytes()]), pa.array([matrix.tobytes()]),
                 pa.array([width], pa.int32()), pa.array([longest])], ["ids", "vectors", "width", "longest"])

        for batch in batches:
            for vec_id, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(vec_id)
                rows.append(row)
                if len(ids) == most:
                    yield group()
                    ids, rows = [], []
        if ids:
            yield group()
    return run


def _unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, width)


def _products(vectors: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products: doubles hold every integer below 2**53, beyond it Python's own integers serve."""
    if bound < 2 ** 53:
        return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return np.clip((vectors.astype(object) @ query.astype(object)).astype(object), -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def search_group(queries: tuple[np.ndarray, np.ndarray], group: tuple[np.ndarray, np.ndarray], k: int,
                 least: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, vector ids, scores) of up to ``k`` best vectors of a group scoring at least ``least``."""
    (query_ids, asked), (ids, vectors) = queries, group
    width = max(asked.shape[1], vectors.shape[1])
    asked, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (asked, vectors))
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    directions = vectors / np.maximum(lengths, 1)[:, None]
    for q, (query_id, query) in enumerate(zip(query_ids, asked)):
        size = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        alive = np.ones(len(ids), bool)
        floor = None if least is None else int(least[q])
        if floor is not None and floor > 0:
            cosine = floor / max(size * lengths.max(), 1e-300) - _SLACK
            if cosine > 1:
                continue
            if cosine < _COORDINATE_COSINE:
                alive = lengths * size >= floor * (1 - _SLACK)
            else:
                direction = query / size
                for f in np.argsort(-np.abs(direction))[:_FOCUS]:
                    reach = np.sqrt(max(0.0, 1 - cosine ** 2) * max(0.0, 1 - direction[f] ** 2)) + _SLACK
                    middle = cosine * direction[f]
                    # Past the query's own value a coordinate may go up to the cap's edge.
                    low = -1 if direction[f] <= -cosine else middle - reach
                    high = 1 if direction[f] >= cosine else middle + reach
                    alive &= (directions[:, f] >= low - _SLACK) & (directions[:, f] <= high + _SLACK)
        alive &= ids != query_id
        chosen = np.flatnonzero(alive)
        scores = _products(vectors[chosen], query, size * float(lengths.max()) + 1)
        if floor is not None:
            chosen, scores = chosen[scores >= floor], scores[scores >= floor]
        order = np.lexsort((ids[chosen], -scores))[:k]
        if len(order):
            yield int(query_id), ids[chosen][order], scores[order]


def numbered(blocks: DataFrame) -> DataFrame:
    """Adds ``number``, from 0 on in the order of ``block``. Only the ids pass through one task, not what the blocks hold."""
    numbers = blocks.select("block").withColumn("number", F.row_number().over(Window.orderBy("block")) - 1)
    return join_lookup(blocks, numbers, "block")


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank, vec_id, score.

    Components of ``embedding`` become floor(scale * x). ``is_query`` picks the queries among the rows;
    all rows but the query's own are candidates, ties go to the smaller id. Vectors that are NULL, or
    hold NULL or non-finite components, take no part, nor do rows without an id. Of rows that repeat an
    id the smallest vector counts. Shorter vectors are as if filled up with zeros.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = (vectors.filter(usable & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long"), is_query.alias("asks"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))
            .groupBy("vec_id").agg(F.max("asks").alias("asks"), F.min("v").alias("v"))
            .withColumn("length", F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    rows = written(rows, "vectors")
    groups = written(map_batches(rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"), "vec_id")
                                 .select("vec_id", "v"), _pack(GROUP), _PACKED)
                     .withColumn("part", F.monotonically_increasing_id()), "vector-groups")
    queries = written(map_batches(rows.filter("asks").repartitionByRange("vec_id").select("vec_id", "v"), _pack(QUERIES), _PACKED)
                      .withColumn("block", F.monotonically_increasing_id()), "query-blocks")

    # The group with the longest vectors gives each query a first score to beat.
    longest = groups.orderBy(F.desc("longest"), "part").limit(1).collect()

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = _unpack(longest[0]["ids"], longest[0]["vectors"], longest[0]["width"])
        for batch in batches:
            floors = []
            for ids, packed, width in zip(*(batch.column(c).to_pylist() for c in ("ids", "vectors", "width"))):
                asked = _unpack(ids, packed, width)
                best = {q: s[-1] for q, _, s in search_group(asked, start, k) if len(s) == k}
                floors.append(np.array([best.get(int(q), -2 ** 63) for q in asked[0]], np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floors, pa.binary())], [*batch.schema.names, "least"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list(search_group(_unpack(row["ids"], row["vectors"], row["width"]),
                                          _unpack(row["g_ids"], row["g_vectors"], row["g_width"]), k,
                                          np.frombuffer(row["least"], np.int64)))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])),
                         pa.array(np.concatenate([i for _, i, _ in found])),
                         pa.array(np.concatenate([s for _, _, s in found]))], ["query_id", "vec_id", "score"])

    if longest:
        queries = written(map_batches(queries, first_scores, f"{_PACKED}, block bigint, least binary"), "query-floors")
    else:
        queries = queries.withColumn("least", F.lit(b""))
    # Every block of queries meets every group once. Lanes spread the meetings over tasks.
    blocks, lanes = queries.count(), max(1, min(groups.count(), 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    meetings = (groups.select(F.col("ids").alias("g_ids"), F.col("vectors").alias("g_vectors"), F.col("width").alias("g_width"),
                              F.pmod(F.xxhash64("part"), F.lit(lanes)).alias("lane"),
                              F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))).alias("number"))
                .join(numbered(queries).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).withColumn("lane", F.col("lane").cast("long")),
                      ["number", "lane"]))
    found = map_batches(meetings.select("ids", "vectors", "width", "least", "g_ids", "g_vectors", "g_width"), search,
                        "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
