"""Forests and boosted regression trees over any number of rows.

MLlib keeps every row in memory, with a number for each tree, while it fits a forest. Here the rows are written once,
as blocks of bin numbers with one byte a feature. Each level of the trees is one pass over the blocks: tasks add up rows
and labels per node, feature and bin, the sums of each tree are shuffled together, and its nodes get their best splits.

Trees are stored as full binary trees. Where a node isn't split, all its rows go on to one side and keep its value.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..llm.frames import joined, map_batches
from ..session import ship_package
from ..sources.tables import written

#: Parameters of MLlib's estimators that these fits know.
KNOWN = {"numTrees", "maxDepth", "maxIter", "stepSize", "maxBins", "subsamplingRate", "minInstancesPerNode"}
#: About as many bytes of features make a block, and at most so many bytes of sums are held by a task.
_BLOCK_BYTES, _SUMS_BYTES = 2 << 20, 64 << 20
#: Boosting iterations after which the residuals are written, so that no executor's loss costs more than these.
_WRITE_EVERY = 10
_DRAWS = 1 << 16
_BLOCKS = "id long, bins binary, target binary"
_SPLITS = "tree int, node int, slot int, cut int, gain double, mean double, below double, above double"


def suits(params: dict) -> bool:
    """Whether bin numbers fit into a byte, and full trees into memory."""
    return set(params) <= KNOWN and params.get("maxBins", 32) <= 256 and 1 <= params.get("maxDepth", 5) <= 14


def _blocks(batches: Iterator[pa.RecordBatch], cuts: list[list[float]]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for i, batch in enumerate(joined(batches, _BLOCK_BYTES)):
        rows = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
        bins = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)]).astype(np.uint8)
        target = batch.column(1).to_numpy().astype(float)
        yield pa.RecordBatch.from_pydict({"id": [part << 32 | i], "bins": [bins.tobytes()], "target": [target.tobytes()]})


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for key, bins, target in zip(*(c.to_pylist() for c in batch.columns)):
            yield key, np.frombuffer(bins, np.uint8), np.frombuffer(target)


def _descend(values: np.ndarray, rows: np.ndarray, n: int, feature: np.ndarray, limit: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after some levels; ``values`` holds n rows feature by feature."""
    node = np.zeros(len(rows), np.int64)
    start = feature.astype(np.int64) * n
    for _ in range(levels):
        node = 2 * node + 1 + (values.take(start.take(node) + rows) > limit.take(node))
    return node


def _add_up(batches: Iterator[pa.RecordBatch], first: int, level: int, feature: np.ndarray, cut: np.ndarray,
            chosen: np.ndarray, bins: int, draws: np.ndarray | None, seed: int) -> Iterator[pa.RecordBatch]:
    """Rows and labels of each tree by node, chosen feature and bin. ``draws`` tells how often a row counts."""
    trees, slots, nodes = chosen.shape
    sums = np.zeros((trees, 2, slots, nodes * bins))
    for key, values, target in _each_block(batches):
        n = len(target)
        for t in range(trees):
            if draws is None:
                rows, weight = np.arange(n), np.ones(n)
            else:  # the same draw at each level
                times = draws.take(np.random.default_rng([seed, first + t, key]).integers(0, _DRAWS, n, np.uint16))
                rows = np.flatnonzero(times)
                weight = times.take(rows).astype(float)
            label = weight * target.take(rows)
            node = _descend(values, rows, n, feature[t], cut[t], level) - (nodes - 1)
            for slot in range(slots):
                place = node * bins + values.take((chosen[t, slot].astype(np.int64) * n).take(node) + rows)
                sums[t, 0, slot] += np.bincount(place, weight, nodes * bins)
                sums[t, 1, slot] += np.bincount(place, label, nodes * bins)
    for t in range(trees):
        yield pa.RecordBatch.from_pydict({"tree": pa.array([first + t], pa.int32()), "sums": [sums[t].tobytes()]})


def _best_splits(parts: pa.Table, nodes: int, bins: int, least: int) -> pa.Table:
    """The split of each node of one tree that lowers the squared error most; a gain of 0 where none does."""
    total = sum(np.frombuffer(s.as_buffer()) for s in parts["sums"]).reshape(2, -1, nodes, bins)
    (n, s), (below_n, below_s) = total.sum(-1, keepdims=True), total.cumsum(-1)[..., :-1]
    above_n, above_s = n - below_n, s - below_s
    with np.errstate(divide="ignore", invalid="ignore"):
        below, above, mean = below_s / below_n, above_s / above_n, s / n
        gain = np.where((below_n >= least) & (above_n >= least), below * below_s + above * above_s - mean * s, 0.0)
    node = np.arange(nodes)
    best = gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(1)
    slot, cut = np.divmod(best, bins - 1)
    at = slot, node, cut
    return pa.table({"tree": pa.array([parts["tree"][0].as_py()] * nodes, pa.int32()), "node": pa.array(node, pa.int32()),
                     "slot": pa.array(slot, pa.int32()), "cut": pa.array(cut, pa.int32()), "gain": gain[at],
                     "mean": mean[0, :, 0], "below": below[at], "above": above[at]})


def _grow(blocks: DataFrame, trees: int, width: int, slots: int, params: dict, draws: np.ndarray | None, seed: int) -> dict:
    """Grows trees level by level, each node over ``slots`` features drawn for it."""
    depth, bins = params["maxDepth"], params["maxBins"]
    feature, cut = np.zeros((trees, 2 ** depth - 1), np.int16), np.full((trees, 2 ** depth - 1), 255, np.int16)
    value, gains = np.zeros((trees, 2 ** (depth + 1) - 1)), np.zeros((trees, width))
    split = np.ones((trees, 2 ** (depth + 1) - 1), bool)
    rng = np.random.default_rng(seed)
    for level in range(depth):
        nodes = 2 ** level
        chosen = rng.random((trees, nodes, width)).argsort(-1)[..., :slots].transpose(0, 2, 1).astype(np.int16)
        at_once = max(1, _SUMS_BYTES // (16 * nodes * slots * bins))
        for first in range(0, trees, at_once):
            part = slice(first, first + at_once)
            sums = map_batches(blocks, partial(_add_up, first=first, level=level, feature=feature[part], cut=cut[part],
                                               chosen=chosen[part], bins=bins, draws=draws, seed=seed), "tree int, sums binary")
            best = partial(_best_splits, nodes=nodes, bins=bins, least=params["minInstancesPerNode"])
            for t, i, slot, at, gain, mean, below, above in sums.groupBy("tree").applyInArrow(lambda rows: best(rows), _SPLITS).collect():
                node = nodes - 1 + i
                if level == 0:
                    value[t, 0] = mean
                sides = slice(2 * node + 1, 2 * node + 3)
                value[t, sides] = value[t, node]
                split[t, sides] = split[t, node] and gain > 0
                if split[t, sides].all():
                    feature[t, node], cut[t, node], value[t, sides] = chosen[t, slot, i], at, (below, above)
                    gains[t, feature[t, node]] += gain
    return {"feature": feature, "cut": cut, "value": value, "gains": gains}


def _take_away(batches: Iterator[pa.RecordBatch], feature: np.ndarray, cut: np.ndarray, value: np.ndarray, levels: int) -> Iterator[pa.RecordBatch]:
    """Leaves of each row's label what a tree doesn't explain."""
    for key, values, target in _each_block(batches):
        rows = np.arange(len(target))
        left = target - value.take(_descend(values, rows, len(rows), feature, cut, levels))
        yield pa.RecordBatch.from_pydict({"id": [key], "bins": [values.tobytes()], "target": [left.tobytes()]})


def _boost(blocks: DataFrame, width: int, params: dict, draws: np.ndarray | None, seed: int) -> dict:
    """Each tree is fitted to what the earlier ones leave. As in MLlib, the first counts in full, and later ones are
    fitted to the gradient of the squared error, which is twice the residual."""
    grown, held = [], []
    for i in range(params["maxIter"]):
        tree = _grow(blocks, 1, width, width, params, draws, seed + i)
        tree["value"] *= 2 * params["stepSize"] if i else 1
        grown.append(tree)
        for old in held[:-1]:
            old.unpersist()
        held = held[-1:]
        blocks = map_batches(blocks, partial(_take_away, feature=tree["feature"][0], cut=tree["cut"][0], value=tree["value"][0],
                                             levels=params["maxDepth"]), _BLOCKS)
        if (i + 1) % _WRITE_EVERY == 0:
            blocks = written(blocks, "residuals")
        else:
            blocks = blocks.persist()
            held.append(blocks)
    for old in held:
        old.unpersist()
    return {name: np.concatenate([tree[name] for tree in grown]) for name in grown[0]}


def _draws(rate: float, replace: bool) -> np.ndarray | None:
    """How often a row is taken, for each of equally likely draws: by the Poisson distribution, or at most once."""
    if not replace:
        return None if rate >= 1 else (np.arange(_DRAWS) < rate * _DRAWS).astype(np.uint8)
    upto = np.cumsum([math.exp(-rate) * rate ** k / math.factorial(k) for k in range(20)])
    return np.searchsorted(upto, (np.arange(_DRAWS) + 0.5) / _DRAWS).astype(np.uint8)


def fit_trees(rows: DataFrame, features: str, label: str, params: dict, boosted: bool, seed: int = 42) -> TreesModel:
    """Fits a forest or boosted trees to a vector column. ``params`` holds all ``KNOWN`` that the kind of model has."""
    data = rows.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"))
    width, bins = len(data.first()["x"]), params["maxBins"]
    shares = [i / bins for i in range(1, bins)]
    found = data.agg(*[F.percentile_approx(F.col("x")[i], shares, 1000) for i in range(width)]).first()
    cuts = [sorted(set(c)) for c in found]
    blocks = written(map_batches(data, partial(_blocks, cuts=cuts), _BLOCKS), "tree-rows")
    if boosted:
        grown = _boost(blocks, width, params, _draws(params["subsamplingRate"], False), seed)
    else:
        trees = params["numTrees"]
        slots = width if trees == 1 else math.ceil(width / 3)
        grown = _grow(blocks, trees, width, slots, params, _draws(params["subsamplingRate"], True), seed)
        grown["value"] = grown["value"] / trees
    limit = [[cuts[f][c] if c < 255 else math.inf for f, c in zip(*tree)] for tree in zip(grown["feature"], grown["cut"])]
    model = (BoostedTreesModel if boosted else TreesModel)()
    held = {"feature": grown["feature"].tolist(), "limit": limit, "value": grown["value"].tolist(), "gains": grown["gains"].tolist()}
    return model._set(featuresCol=features, labelCol=label, trees=json.dumps(held))


def _told(x: pa.Array, trees: dict) -> np.ndarray:
    """What each tree (first axis) adds to the prediction of each row. All trees go down together, since batches may be small."""
    n, (count, inner) = len(x), trees["feature"].shape
    values = np.ascontiguousarray(x.flatten().to_numpy().reshape(n, -1).T).ravel()
    start, limit, value = (trees["feature"] * n).ravel(), trees["limit"].ravel(), trees["value"]
    tree, node = np.arange(count)[:, None], np.zeros((count, n), np.int64)
    for _ in range(value.shape[1].bit_length() - 1):
        at = tree * inner + node
        node = 2 * node + 1 + (values.take(start.take(at) + np.arange(n)) > limit.take(at))
    return value.ravel().take(tree * value.shape[1] + node)


class TreesModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees, whose values add up to the prediction."""

    trees = Param(Params._dummy(), "trees", "features, limits, values and gains of all trees, as JSON", TypeConverters.toString)

    def _arrays(self) -> dict[str, np.ndarray]:
        return {name: np.array(rows) for name, rows in json.loads(self.getOrDefault(self.trees)).items()}

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of what the splits gain; all trees count alike."""
        gains = self._arrays()["gains"]
        total = (gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)).sum(0)
        return Vectors.dense(total / max(total.sum(), 1e-300))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        trees = self._arrays()

        def predicted(x: pa.Array) -> pa.Array:
            return pa.array(_told(x, trees).sum(0), pa.float64())

        return dataset.withColumn(self.getPredictionCol(), F.arrow_udf(predicted, "double")(vector_to_array(self.getFeaturesCol())))


def _squared_errors(batches: Iterator[pa.RecordBatch], trees: dict) -> Iterator[pa.RecordBatch]:
    n, errors = 0, np.zeros(len(trees["value"]))
    for batch in joined(batches, _BLOCK_BYTES):
        left = batch.column(1).to_numpy() - _told(batch.column(0), trees).cumsum(0)
        n += batch.num_rows
        errors += (left * left).sum(1)
    yield pa.RecordBatch.from_pydict({"n": [n], "errors": [errors.tolist()]})


class BoostedTreesModel(TreesModel):
    """Trees that were fitted one after the other."""

    def evaluateEachIteration(self, dataset: DataFrame, loss: str = "squared") -> list[float]:
        """Mean squared error of the first tree, the first two, and so on."""
        if loss != "squared":
            raise ValueError(f"unknown loss {loss!r}")
        data = dataset.select(vector_to_array(self.getFeaturesCol()), F.col(self.getLabelCol()).cast("double"))
        parts = map_batches(data, partial(_squared_errors, trees=self._arrays()), "n long, errors array<double>").collect()
        return list(np.sum([p["errors"] for p in parts], axis=0) / sum(p["n"] for p in parts))
