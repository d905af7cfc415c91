"""The cleaning job: raw station reports to the clean feature table.

Step order (each step sees only the rows the previous one kept):

1. drop stations whose row count is not above the 5% quantile of rows per station;
2. parse the report time and take minutes since the station's previous report (rows with no
   previous timed report go);
3. drop rows whose gap exceeds the 95% quantile of all gaps (the gap is not recomputed);
4. decode packed readings and null their missing-value codes;
5. drop rows missing any of the seven readings;
6. lag features over the surviving rows, warming rate and its change (rows without them go);
7. wind, calendar and coordinate encodings;
8. drop rows with a NULL or NaN anywhere (coordinates and elevation only go now, after they
   fed their neighbours' lags).

Physical plan: one partial aggregate per station and month (row counts), a lookup join that
broadcasts the per-station table only after counting it, one shuffle by (station, time block)
for the gap window, and one more for the lag window over the survivors. Blocks bound what one
task sorts even when a single station holds a large share of all rows. The rows of both windows
are written to the shared work folder, since thresholds, audits and later steps read them again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.decode import decode_packed, null_sentinels, parse_time, to_number
from ..functions.encode import angle_sin_cos, cyclic_features
from ..operators.quality import all_present, all_present_and_numbers, code_counts, null_counts, worked_out
from ..operators.quantiles import quantiles
from ..operators.series import (BLOCK, DEFAULT_BLOCK_ROWS, POS, block_of, lag_across_blocks, series_blocks,
                                with_gap_minutes)
from ..operators.sizing import deal_for_sort, join_lookup
from ..session import join_path
from ..sources.tables import written

SEQ = "_seq"      # position of a row within its block in the series order of the gap step
RAW = "_raw"      # the untouched raw row, carried only when rejects are wanted

# Columns of the gap step once its packed cells are numbers.
DECODED_GAP_COLUMNS = [P.KEY, P.TIME, P.GAP, "LATITUDE", "LONGITUDE", "ELEVATION", *P.READINGS]

STAGES = ["raw", "sparse_station_filter", "gap_minutes", "gap_filter", "drop_incomplete",
          "acceleration_feature", "clean"]
REJECT_STAGES = ["sparse_station", "no_gap", "long_gap", "incomplete", "no_rate", "final_null"]


def decode_columns(df: DataFrame) -> DataFrame:
    """Packed readings to numbers, coordinates to numbers; codes are kept."""
    d = df.withColumns(decode_packed(P.PACKED_FIELDS))
    return d.withColumns({"LATITUDE": to_number("LATITUDE"), "LONGITUDE": to_number("LONGITUDE")})


def decode_and_null(df: DataFrame) -> DataFrame:
    """Decoding followed by nulling of the missing-value codes."""
    return decode_columns(df).withColumns(null_sentinels(P.SENTINELS, P.ABS_SENTINELS))


def decode_observations(raw: DataFrame) -> DataFrame:
    """Raw reports to typed readings: parsed time, decoded measurements, codes as NULL.

    A row-wise projection: no shuffle, and the result does not depend on row order or
    partitioning."""
    d = raw.withColumn(P.TIME, parse_time(P.TIME_TEXT))
    return decode_and_null(d).select(*P.DECODED_COLUMNS)


def rate_columns(df: DataFrame) -> DataFrame:
    """Warming rate and its change from the lag columns; any zero or NULL divisor gives NULL."""
    s1 = F.try_divide(F.col("TMP") - F.col("TMP_lag1"), F.col("dt_min"))
    m = (F.unix_timestamp("DATE_TS_lag1") - F.unix_timestamp("DATE_TS_lag2")) / F.lit(60.0)
    s2 = F.try_divide(F.col("TMP_lag1") - F.col("TMP_lag2"), m)
    d = df.withColumns({"s1": s1, "s2": s2})
    d = d.withColumn("time_speed", (F.col("s1") + F.col("s2")) / F.lit(2.0))
    return d.withColumn("time_a", F.try_divide(F.col("s2") - F.col("time_speed"), F.col("dt_min")))


def encode_columns(df: DataFrame) -> DataFrame:
    """Wind direction, calendar and coordinates as sine and cosine pairs."""
    ws, wc = angle_sin_cos("WND_Dir")
    las, lac = angle_sin_cos("LATITUDE")
    los, loc = angle_sin_cos("LONGITUDE")
    cols = {"WND_sin": ws, "WND_cos": wc}
    cols.update(cyclic_features(P.TIME, P.CYCLIC_PERIODS))
    cols.update({"lat_sin": las, "lat_cos": lac, "lon_sin": los, "lon_cos": loc})
    return worked_out(df.withColumns(cols), list(cols))


def _raw_struct():
    """The raw report, packed so it survives the decoding of its cells."""
    return F.struct(*[F.col(c) for c in P.RAW_COLUMNS])


class Cleaning:
    """Lazy stages of the cleaning job over one raw observations DataFrame.

    Thresholds are computed once, when first needed, with small jobs (exact discrete quantiles
    unless ``rel_err`` > 0). ``keep_raw`` carries each raw row along so that rejected rows can
    be reported unchanged. ``keep_packed`` leaves the cells of the gap step's rows as text; without it they are
    decoded once, as these rows are written, and not by each later step again. Without ``drop_sparse`` and
    ``drop_long_gaps`` a report's fate depends on its own station alone.
    """

    def __init__(self, raw: DataFrame, *, station_q: float = 0.05, gap_q: float = 0.95,
                 rel_err: float = 0.0, rows_per_block: int = DEFAULT_BLOCK_ROWS,
                 keep_raw: bool = False, keep_packed: bool = True, drop_sparse: bool = True,
                 drop_long_gaps: bool = True):
        self.raw = raw
        self.drop_sparse = drop_sparse
        self.drop_long_gaps = drop_long_gaps
        self.station_q = station_q
        self.gap_q = gap_q
        self.rel_err = rel_err
        self.rows_per_block = rows_per_block
        self.keep_raw = keep_raw
        self.keep_packed = keep_packed or keep_raw

    # ---- step 1: sparse stations -------------------------------------------------------------
    @cached_property
    def station_stats(self) -> DataFrame:
        """Per station: rows, and how its series is cut into blocks."""
        return written(series_blocks(self.raw.where(F.col(P.KEY).isNotNull()), P.KEY, parse_time(P.TIME_TEXT),
                                     self.rows_per_block), "stations")

    @cached_property
    def _sizes(self) -> tuple[int, int]:
        """Stations, plus the months listed for those cut into blocks; and the rows of all stations."""
        months = F.coalesce(F.size("_months"), F.lit(0))
        entries, rows = self.station_stats.agg(F.sum(F.greatest(months, F.lit(0)) + 1), F.sum("n_rows")).first()
        return entries or 0, rows or 0

    @cached_property
    def station_threshold(self) -> float | None:
        return quantiles(self.station_stats, "n_rows", [self.station_q], self.rel_err)[0]

    def _raw_with_stats(self, how: str) -> DataFrame:
        raw = self.raw
        lookup = self.station_stats.select(P.KEY, "n_rows", "_month0", "_months")
        return join_lookup(raw, lookup, P.KEY, how, lookup_rows=self._sizes[0])

    def _keep_station(self):
        if not self.drop_sparse:
            return F.lit(True)
        t = self.station_threshold
        if t is None:
            return F.lit(False)
        return F.col("n_rows") > F.lit(float(t))

    @cached_property
    def sparse_kept(self) -> DataFrame:
        """Rows of stations with more rows than the threshold (strictly)."""
        return self._raw_with_stats("inner").where(self._keep_station())

    def sparse_rejects(self) -> DataFrame:
        d = self._raw_with_stats("left")
        d = d.where(F.col(P.KEY).isNull() | F.col("n_rows").isNull() | ~self._keep_station())
        return d.withColumn(RAW, _raw_struct())

    # ---- step 2: gaps ----------------------------------------------------------------------
    def _timed(self) -> DataFrame:
        d = self.sparse_kept.withColumn(P.TIME, parse_time(P.TIME_TEXT))
        return d

    @cached_property
    def _gaps_all(self) -> DataFrame:
        """Timed rows of kept stations with dt_min (NULL for a series' first row)."""
        d = self._timed().where(F.col(P.TIME).isNotNull())
        sec = F.unix_timestamp(F.col(P.TIME))
        d = d.withColumn(BLOCK, block_of(F.col(P.TIME), self.rows_per_block))
        ties = P.TIE_BREAK if self.keep_raw else P.SHORT_TIE_BREAK
        order = [F.col(P.TIME).asc()] + [F.col(c).asc_nulls_first() for c in ties]
        # With rejects wanted, the raw columns ride through the window once and are packed into
        # the raw-row struct only afterwards (packing first would shuffle them twice).
        carried = P.RAW_COLUMNS if self.keep_raw else [c for c in P.GAP_COLUMNS if c != P.GAP]
        keep = list(dict.fromkeys([*carried, P.TIME]))
        d = deal_for_sort(d, self._sizes[1], P.KEY, BLOCK)
        ready = (lambda rows: rows) if self.keep_packed else (lambda rows: decode_columns(rows).drop(P.TIME_TEXT, "WND"))
        d = with_gap_minutes(d, P.KEY, sec, order, out=P.GAP, pos=POS,
                             cache=lambda rows: written(ready(rows), "gaps"), keep=keep)
        if self.keep_raw:
            d = d.withColumn(RAW, _raw_struct())
        columns = P.GAP_COLUMNS if self.keep_packed else DECODED_GAP_COLUMNS
        keep = list(columns) + [BLOCK, POS] + ([RAW] if self.keep_raw else [])
        return d.select(*keep).withColumnRenamed(POS, SEQ)

    @cached_property
    def gaps(self) -> DataFrame:
        """Output of the gap step."""
        return self._gaps_all.where(F.col(P.GAP).isNotNull())

    def gap_rejects(self) -> DataFrame:
        untimed = self._timed().where(F.col(P.TIME).isNull()).withColumn(RAW, _raw_struct())
        first = self._gaps_all.where(F.col(P.GAP).isNull())
        carried = [P.KEY, *([RAW] if self.keep_raw else [])]
        return untimed.select(*carried).unionByName(first.select(*carried))

    @cached_property
    def gap_threshold(self) -> float | None:
        return quantiles(self.gaps, P.GAP, [self.gap_q], self.rel_err)[0]

    def _keep_gap(self):
        if not self.drop_long_gaps:
            return F.lit(True)
        g = self.gap_threshold
        if g is None:
            return F.lit(False)
        return F.col(P.GAP) <= F.lit(float(g))

    @cached_property
    def gap_kept(self) -> DataFrame:
        return self.gaps.where(self._keep_gap())

    # ---- steps 4-5: decode, null codes, drop incomplete ------------------------------------------
    def _with_codes(self, gaps: DataFrame) -> DataFrame:
        """Rows of the gap step with decoded cells; codes are kept."""
        return decode_columns(gaps) if self.keep_packed else gaps

    @cached_property
    def decoded(self) -> DataFrame:
        d = self._with_codes(self.gap_kept).withColumns(null_sentinels(P.SENTINELS, P.ABS_SENTINELS))
        d = d.select(*DECODED_GAP_COLUMNS, BLOCK, SEQ, *([RAW] if self.keep_raw else []))
        return worked_out(d, P.READINGS) if self.keep_packed else d

    @cached_property
    def complete(self) -> DataFrame:
        return self.decoded.where(all_present(P.READINGS))

    # ---- step 6: lags and rates over survivors --------------------------------------------------
    @cached_property
    def rated(self) -> DataFrame:
        """Every complete row with lags, s1, s2, time_speed and time_a (none dropped)."""
        d = deal_for_sort(self.complete, self._sizes[1], P.KEY, BLOCK)
        d = lag_across_blocks(d, P.KEY, [F.col(SEQ)], {
            "TMP_lag1": ("TMP", 1), "TMP_lag2": ("TMP", 2),
            "DATE_TS_lag1": (P.TIME, 1), "DATE_TS_lag2": (P.TIME, 2),
        }, pos=POS, cache=lambda rows: written(rows, "lags"), keep=self.complete.columns)
        return rate_columns(d)

    def _has_rates(self):
        return (F.col("TMP_lag1").isNotNull() & F.col("time_speed").isNotNull()
                & F.col("time_a").isNotNull())

    @cached_property
    def accelerated(self) -> DataFrame:
        return self.rated.where(self._has_rates())

    # ---- steps 7-8: encodings and the final NULL filter --------------------------------------------
    @cached_property
    def encoded(self) -> DataFrame:
        return encode_columns(self.accelerated)

    def clean_from(self, encoded: DataFrame) -> DataFrame:
        return encoded.where(all_present_and_numbers(encoded, P.CLEAN_COLUMNS)).select(*P.CLEAN_COLUMNS)

    @cached_property
    def clean(self) -> DataFrame:
        return self.clean_from(self.encoded)

    # ---- reports ------------------------------------------------------------------------------
    def station_filter_report(self) -> DataFrame:
        t = self.station_threshold
        keep = self._keep_station()
        return self.station_stats.agg(
            F.lit(t).cast("double").alias("threshold"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("rows_before"),
            F.coalesce(F.sum(F.when(keep, F.col("n_rows"))), F.lit(0)).cast("long").alias("rows_after"),
            F.count(F.lit(1)).alias("stations_total"),
            F.count_if(~keep).alias("stations_removed"),
        )

    def gap_stats(self) -> DataFrame:
        def summary(df: DataFrame, stage: str) -> DataFrame:
            return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("n_rows"),
                          F.min(P.GAP).alias("min_dt_min"), F.max(P.GAP).alias("max_dt_min"),
                          F.avg(P.GAP).alias("mean_dt_min"))
        return summary(self.gaps, "before").unionByName(summary(self.gap_kept, "after"))

    def sentinel_counts(self) -> DataFrame:
        d = self._with_codes(self.gap_kept)
        counts = code_counts(d, {**P.SENTINELS, "ELEVATION": P.ELEVATION_SENTINEL}, P.ABS_SENTINELS, ["ELEVATION"])
        return counts.select(*P.SENTINELS, *P.ABS_SENTINELS, "ELEVATION")

    def null_counts(self) -> DataFrame:
        return null_counts(self.complete, DECODED_GAP_COLUMNS)

    def audit(self) -> dict:
        """Gap statistics, code counts, NULL counts and the complete-row count in one pass over
        the gap step's output (conditional aggregates instead of one job per report)."""
        kept = self._keep_gap()
        d = self._with_codes(self.gaps).withColumn("_kept", kept)
        d = d.withColumn("_elev", to_number("ELEVATION"))
        nulled = {f"_nn_{c}": v for c, v in null_sentinels(P.SENTINELS, P.ABS_SENTINELS).items()}
        d = d.withColumns(nulled)
        complete = F.col("_kept")
        for c in P.READINGS:
            complete = complete & F.col(f"_nn_{c}").isNotNull()
        d = d.withColumn("_complete", complete)
        gap = F.col(P.GAP)
        aggs = [
            F.count(F.lit(1)).alias("before_n"), F.min(gap).alias("before_min"),
            F.max(gap).alias("before_max"), F.avg(gap).alias("before_mean"),
            F.count_if(F.col("_kept")).alias("after_n"), F.min(F.when(F.col("_kept"), gap)).alias("after_min"),
            F.max(F.when(F.col("_kept"), gap)).alias("after_max"), F.avg(F.when(F.col("_kept"), gap)).alias("after_mean"),
            F.count_if(F.col("_complete")).alias("complete_n"),
        ]
        aggs += [F.count_if(F.col("_kept") & (F.col(c) == F.lit(code))).alias(f"code_{c}") for c, code in P.SENTINELS.items()]
        aggs += [F.count_if(F.col("_kept") & (F.abs(F.col(c)) == F.lit(code))).alias(f"code_{c}")
                 for c, code in P.ABS_SENTINELS.items()]
        aggs.append(F.count_if(F.col("_kept") & (F.col("_elev") == F.lit(P.ELEVATION_SENTINEL))).alias("code_ELEVATION"))
        null_cols = DECODED_GAP_COLUMNS
        renamed = {c: (f"_nn_{c}" if f"_nn_{c}" in nulled else c) for c in null_cols}
        aggs += [F.count_if(F.col("_complete") & F.col(src).isNull()).alias(f"null_{c}") for c, src in renamed.items()]
        r = d.agg(*aggs).first().asDict()
        return {
            "gap_stats": [("before", r["before_n"], r["before_min"], r["before_max"], r["before_mean"]),
                          ("after", r["after_n"], r["after_min"], r["after_max"], r["after_mean"])],
            "sentinel_counts": {c: r[f"code_{c}"] for c in list(P.SENTINELS) + list(P.ABS_SENTINELS) + ["ELEVATION"]},
            "null_counts": {c: r[f"null_{c}"] for c in null_cols},
            "n_gaps": r["before_n"], "n_gap_kept": r["after_n"], "n_complete": r["complete_n"],
        }

    # ---- rejects --------------------------------------------------------------------------------
    def rejects(self) -> DataFrame:
        """Every raw row the job discards, with the first step that discarded it."""
        if not self.keep_raw:
            raise ValueError("rejects need keep_raw=True")
        return self._rejects([F.col(f"{RAW}.{c}").alias(c) for c in P.RAW_COLUMNS])

    def reject_stages(self) -> DataFrame:
        """Station and discarding step of every raw row the job discards; the raw rows need not be carried along."""
        return self._rejects([F.col(P.KEY)])

    def _rejects(self, columns: list) -> DataFrame:
        def tag(df: DataFrame, stage: str) -> DataFrame:
            return df.select(F.lit(stage).alias("stage"), *columns)

        parts = [
            tag(self.sparse_rejects(), "sparse_station"),
            tag(self.gap_rejects(), "no_gap"),
            tag(self.gaps.where(~self._keep_gap()), "long_gap"),
            tag(self.decoded.where(~all_present(P.READINGS)), "incomplete"),
            tag(self.rated.where(~self._has_rates()), "no_rate"),
            tag(self.encoded.where(~all_present_and_numbers(self.encoded, P.CLEAN_COLUMNS)), "final_null"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_cleaning(raw: DataFrame, out_path: str, *, mode: str = "overwrite",
                 rel_err: float = 0.0, rows_per_block: int = DEFAULT_BLOCK_ROWS,
                 job: Cleaning | None = None) -> dict:
    """Runs the cleaning job and writes the clean table as Parquet at ``out_path``.

    ``job`` may hold stages over the same ``raw`` that other reports share; what they have written isn't redone.

    The audits (``station_filter_report``, ``gap_stats``, ``sentinel_counts``, ``null_counts`` and
    ``stage_row_counts``) are returned, and written as tables under ``<out_path>_audits``. The counts of
    the last two stages are observed during the write, so the feature window runs once.
    """
    spark = raw.sparkSession
    job = job or Cleaning(raw, rel_err=rel_err, rows_per_block=rows_per_block, keep_packed=False)
    n_raw = raw.count()
    filter_report = job.station_filter_report().collect()
    audit = job.audit()

    accel_obs, clean_obs = Observation("accelerated"), Observation("clean")
    accelerated = job.accelerated.observe(accel_obs, F.count(F.lit(1)).alias("n"))
    clean = job.clean_from(encode_columns(accelerated)).observe(clean_obs, F.count(F.lit(1)).alias("n"))
    clean.write.mode(mode).parquet(out_path)
    counts = [
        ("raw", n_raw), ("sparse_station_filter", filter_report[0]["rows_after"]),
        ("gap_minutes", audit["n_gaps"]), ("gap_filter", audit["n_gap_kept"]),
        ("drop_incomplete", audit["n_complete"]),
        ("acceleration_feature", accel_obs.get.get("n", 0)), ("clean", clean_obs.get.get("n", 0)),
    ]
    by_column = "column string, n_rows long"
    audits = {
        "station_filter_report": (filter_report, job.station_filter_report().schema),
        "gap_stats": (audit["gap_stats"], "stage string, n_rows long, min_dt_min double, max_dt_min double, mean_dt_min double"),
        "sentinel_counts": (list(audit["sentinel_counts"].items()), by_column),
        "null_counts": (list(audit["null_counts"].items()), by_column),
        "stage_row_counts": (counts, "stage string, n_rows long"),
    }
    audit_path = f"{out_path.rstrip('/')}_audits"
    for name, (rows, schema) in audits.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(join_path(audit_path, name))
    return {
        "path": out_path,
        "audit_path": audit_path,
        "station_threshold": job.station_threshold,
        "gap_threshold": job.gap_threshold,
        "station_filter_report": filter_report,
        "gap_stats": audit["gap_stats"],
        "sentinel_counts": audit["sentinel_counts"],
        "null_counts": audit["null_counts"],
        "stage_row_counts": counts,
    }
