"""Quality rules with limits that adapt to each language and source.

Fixed cutoffs suit one kind of text and misjudge the next: a forum's lines repeat, a code site is
full of symbols. Here each (language, source) gets its own limits, read from quantiles of its own
documents, and every document is held against the limits of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import join_lookup
from .frames import map_batches, written
from .text_stats import text_stats



def _rules() -> dict[str, tuple[Column, float]]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": (F.col("word_chars") / words, 1.0),
        "symbols_per_word": (F.col("n_symbols") / words, 0.05),
        "punctuation_per_word": (F.col("n_punctuation") / words, 0.1),
        "duplicate_lines": (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1),
        "upper_case": (F.col("n_upper") / F.greatest(F.col("n_letters"), F.lit(1)), 0.05),
    }


#: Relative width of a sketch's bins, and the value that separates 0 from the first of them.
BIN_WIDTH, LEAST = 0.02, 0.001


def _bin(value: Column) -> Column:
    return F.round(F.log(value + LEAST) / BIN_WIDTH).cast("int")


#: Half the width of the band of ranks around a quartile over which values are averaged.
_BAND = 0.05


def _quartile(shares: np.ndarray, values: np.ndarray, at: float) -> np.ndarray:
    """Mean of the values ranked close to ``at``, for each row of ``shares``: it has no jumps as shares change."""
    upto = np.cumsum(shares, axis=1)
    inside = np.clip(upto, at - _BAND, at + _BAND) - np.clip(upto - shares, at - _BAND, at + _BAND)
    return inside @ values / inside.sum(1)


def group_limits(stats: DataFrame, width: float = 3.0, prior_rows: float = 20) -> DataFrame:
    """Lower and upper limit of each ratio for each (lang, source).

    The quantile sketch is a histogram with logarithmic bins (relative error 1%): sketches merge
    by adding counts, so partial ones are combined before the shuffle, and those of a language's
    sources add up to the language's. Limits lie ``width`` quartile distances outside the
    quartiles. To each group's sketch its language's is added with the weight of ``prior_rows``
    documents, and to a language's that of all documents: the fewer documents a group has, the
    more it leans on the others, and no number of them switches from one rule to another.
    """
    rules = _rules()
    pairs = F.array(*[F.struct(F.lit(k).alias("rule"), _bin(ratio).alias("bin")) for k, (ratio, _) in enumerate(rules.values())])
    sketch = (stats.select("lang", "source", F.inline(pairs))
              .groupBy("lang", "source", "rule", "bin").agg(F.count("*").alias("rows")))
    sketch = written(sketch, "quality-sketch")
    # Bins are few, whatever the number of documents.
    by_lang = sketch.groupBy("lang", "rule", "bin").agg(F.sum("rows").alias("rows")).collect()
    first = min((r["bin"] for r in by_lang), default=0)
    bins = max((r["bin"] for r in by_lang), default=0) - first + 1
    values = np.exp((first + np.arange(bins)) * BIN_WIDTH) - LEAST
    names, least = list(rules), np.array([spread for _, spread in rules.values()])

    def shares(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(counts.sum(1, keepdims=True), 1e-9)

    priors = {r["lang"]: np.zeros((len(names), bins)) for r in by_lang}
    for r in by_lang:
        priors[r["lang"]][r["rule"], r["bin"] - first] = r["rows"]
    everything = shares(sum(priors.values(), np.zeros((len(names), bins))))
    priors = {lang: shares(counts + prior_rows * everything) for lang, counts in priors.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limits = []
            for lang, own in zip(batch.column(0).to_pylist(), batch.column(2)):
                rule, bin_, rows = (own.values.field(k).to_numpy() for k in range(3))
                counts = prior_rows * priors[lang]
                counts[rule, bin_ - first] += rows
                low, high = (_quartile(shares(counts), values, q) for q in (0.25, 0.75))
                reach = width * np.maximum(high - low, least)
                limits.append({name: {"low": a, "high": b} for name, a, b in zip(names, low - reach, high + reach)})
            kind = pa.struct([(name, pa.struct([("low", pa.float64()), ("high", pa.float64())])) for name in names])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(limits, kind)], ["lang", "source", "limits"])

    groups = sketch.groupBy("lang", "source").agg(F.collect_list(F.struct("rule", "bin", "rows")).alias("own"))
    kinds = ", ".join(f"{name}: struct<low: double, high: double>" for name in names)
    return map_batches(groups, run, f"lang string, source string, limits struct<{kinds}>")


def judge_documents(docs: DataFrame, width: float = 3.0, prior_rows: float = 20, min_words: int = 20,
                    max_repeat_percent: int = 30) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, lang, source): its counts and verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of the
    words in repeated windows. ``kept``: not that, and every ratio within its group's limits.
    NULL and empty texts have no words and fail; NULL languages and sources form groups of their
    own; repeated rows are judged one by one; an empty table gives an empty result.
    """
    stats = written(text_stats(docs, ["doc_id", "lang", "source"]), "quality-stats")
    limits = written(group_limits(stats.filter(F.col("n_words") >= min_words), width, prior_rows)
                     .withColumnsRenamed({"lang": "of_lang", "source": "of_source"}), "quality-limits")
    within = reduce(Column.__and__, [
        ratio.between(F.col("limits")[name]["low"], F.col("limits")[name]["high"])
        for name, (ratio, _) in _rules().items()])
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (join_lookup(stats, limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                        & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & F.coalesce(within, F.lit(True))).alias("kept")))
