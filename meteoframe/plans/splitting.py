"""The split job: clean table to trimmed train and test tables.

Trims the label to its 5%-95% quantiles (inclusive), then cuts the time span at 70%: rows at or
before the cutoff train, later rows test. The thresholds and the cutoff are scalars from small
aggregate jobs; the split itself is two filters over one scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .. import presets as P
from ..operators.splits import split_by_time, time_bounds, trim_by_quantiles


class Split:
    def __init__(self, clean: DataFrame, *, label: str = P.LABEL, ts: str = P.TIME,
                 lo: float = 0.05, hi: float = 0.95, fraction: float = 0.7, rel_err: float = 0.0):
        self.clean = clean
        self.ts = ts
        self.trimmed, self.q_lo, self.q_hi = trim_by_quantiles(clean, label, lo, hi, rel_err)
        self.bounds_df = time_bounds(self.trimmed, ts, fraction)
        self.bounds = self.bounds_df.withColumn("cutoff_micros", F.unix_micros("cutoff")).first()
        self.train, self.test = split_by_time(self.trimmed, ts, self.bounds["cutoff_micros"])

    def labelled(self) -> DataFrame:
        """Both splits in one table with a leading ``split`` column."""
        cols = self.clean.columns
        return (self.train.select(F.lit("train").alias("split"), *cols)
                .unionByName(self.test.select(F.lit("test").alias("split"), *cols)))


def run_split(clean: DataFrame, train_path: str, test_path: str, *, mode: str = "overwrite",
              rel_err: float = 0.0) -> dict:
    """Writes the train and test tables, replacing earlier ones; returns thresholds, bounds and row counts."""
    s = Split(clean, rel_err=rel_err)
    obs_train, obs_test = Observation("train"), Observation("test")
    s.train.observe(obs_train, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(train_path)
    s.test.observe(obs_test, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(test_path)
    n_train, n_test = obs_train.get.get("n", 0), obs_test.get.get("n", 0)
    return {
        "train_path": train_path, "test_path": test_path,
        "tmp_q05": s.q_lo, "tmp_q95": s.q_hi,
        "min_ts": s.bounds["min_ts"], "max_ts": s.bounds["max_ts"], "cutoff": s.bounds["cutoff"],
        "cutoff_micros": s.bounds["cutoff_micros"],
        "n_trimmed": n_train + n_test, "n_train": n_train, "n_test": n_test,
    }
