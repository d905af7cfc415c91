"""Named reports over the raw observations of a dataset folder: the cleaning steps one by one,
their audits, and decoding of all rows. Each function takes (spark, folder) and returns a
DataFrame; thresholds are exact unless the name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import presets as P
from ..functions.decode import decode_packed, null_sentinels, parse_time
from ..functions.encode import angle_sin_cos, calendar_parts as _calendar_parts, cyclic_sin_cos
from ..operators.histogram import histogram
from ..operators.quality import key_counts
from ..operators.quantiles import approx_quantiles, quantiles
from ..operators.series import BLOCK, DEFAULT_BLOCK_ROWS, block_of, interpolate_linear, series_blocks
from ..operators.sizing import join_lookup
from ..operators.timeline import without_anomalies
from ..session import join_path, new_run_dir
from ..sources.tables import written
from .cleaning import Cleaning, decode_and_null, decode_observations as _decode, run_cleaning
from .datasets import clean_table, cleaning_stages, observations, prepared


def station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw report rows per station."""
    return key_counts(observations(spark, folder), P.KEY)


def _thresholds(spark: SparkSession, folder: str, rel_err: float) -> DataFrame:
    job = cleaning_stages(spark, folder)
    if rel_err > 0:
        station_q = approx_quantiles(job.station_stats, "n_rows", [0.05], rel_err)[0]
        gap_q = approx_quantiles(job.gaps, P.GAP, [0.95], rel_err)[0]
        tmp = approx_quantiles(clean_table(spark, folder), "TMP", [0.05, 0.95], rel_err)
    else:
        station_q = job.station_threshold
        gap_q = job.gap_threshold
        tmp = quantiles(clean_table(spark, folder), "TMP", [0.05, 0.95])
    row = tuple(None if v is None else float(v) for v in (station_q, gap_q, tmp[0], tmp[1]))
    return spark.createDataFrame([row], "station_q05 double, gap_q95 double, tmp_q05 double, tmp_q95 double")


def quantile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Exact cleaning thresholds."""
    return _thresholds(spark, folder, 0.0)


def approx_quantile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning thresholds from bounded-memory sketches with rank error 0.01."""
    return _thresholds(spark, folder, 0.01)


def sparse_station_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every report of stations with more rows than the 5% quantile of rows per station."""
    return cleaning_stages(spark, folder).sparse_kept.select(*P.RAW_COLUMNS)


def station_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_stages(spark, folder).station_filter_report()


def gap_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes since each station's previous timed report, over all stations."""
    job = cleaning_stages(spark, folder, drop_sparse=False, keep_packed=True)
    return job.gaps.select(*P.GAP_COLUMNS)


def gap_filter(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_stages(spark, folder, keep_packed=True).gap_kept.select(*P.GAP_COLUMNS)


def gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_stages(spark, folder).gap_stats()


def station_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: gap count, zero gaps, min, max, mean and exact median of dt_min.

    The median comes from a per-station frequency table (one row per distinct gap), so a hot
    station costs its number of distinct gaps, not its number of rows."""
    gaps = cleaning_stages(spark, folder, drop_sparse=False, keep_packed=True).gaps
    base = gaps.groupBy(P.KEY).agg(
        F.count(F.lit(1)).alias("n_gaps"), F.count_if(F.col(P.GAP) == 0).alias("zero_gaps"),
        F.min(P.GAP).alias("min_dt_min"), F.max(P.GAP).alias("max_dt_min"), F.avg(P.GAP).alias("mean_dt_min"))
    freq = gaps.groupBy(P.KEY, P.GAP).agg(F.count(F.lit(1)).alias("w"))
    w = Window.partitionBy(P.KEY).orderBy(P.GAP)
    cum = (freq.withColumn("cum", F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("tot", F.sum("w").over(Window.partitionBy(P.KEY))))
    med = (cum.where(F.col("cum") >= F.ceil(F.lit(0.5) * F.col("tot")))
           .groupBy(P.KEY).agg(F.min(P.GAP).alias("median_dt_min")))
    return base.join(med, P.KEY).select(P.KEY, "n_gaps", "zero_gaps", "min_dt_min", "max_dt_min",
                                         "mean_dt_min", "median_dt_min")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    cols = [P.KEY, P.TIME, P.GAP, "LATITUDE", "LONGITUDE", "ELEVATION"] + P.READINGS
    return cleaning_stages(spark, folder).complete.select(*cols)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_stages(spark, folder).null_counts()


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_stages(spark, folder).rated.select(
        P.KEY, P.TIME, "TMP", "TMP_lag1", "TMP_lag2", "DATE_TS_lag1", "DATE_TS_lag2")


def rate_feature(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_stages(spark, folder).rated.select(
        P.KEY, P.TIME, P.GAP, "TMP", "TMP_lag1", "s1", "s2", "time_speed")


def acceleration_feature(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_stages(spark, folder).accelerated.select(
        P.KEY, P.TIME, P.GAP, "TMP", "TMP_lag1", "time_speed", "time_a")


def decode_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _decode(observations(spark, folder))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    raw = observations(spark, folder)
    return raw.select(P.KEY, P.TIME_TEXT, parse_time(P.TIME_TEXT).alias(P.TIME))


def decode_temperature(spark: SparkSession, folder: str) -> DataFrame:
    raw = observations(spark, folder)
    spec = {k: P.PACKED_FIELDS[k] for k in ("TMP", "DEW")}
    return raw.withColumns(decode_packed(spec)).select(P.KEY, P.TIME_TEXT, "TMP", "DEW")


def decode_wind(spark: SparkSession, folder: str) -> DataFrame:
    raw = observations(spark, folder)
    spec = {k: P.PACKED_FIELDS[k] for k in ("WND_Dir", "WND_Speed")}
    return raw.withColumns(decode_packed(spec)).select(P.KEY, P.TIME_TEXT, "WND_Dir", "WND_Speed")


def decode_vis_cig_slp(spark: SparkSession, folder: str) -> DataFrame:
    raw = observations(spark, folder)
    spec = {k: P.PACKED_FIELDS[k] for k in ("VIS", "CIG", "SLP")}
    return raw.withColumns(decode_packed(spec)).select(P.KEY, P.TIME_TEXT, "VIS", "CIG", "SLP")


def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    raw = observations(spark, folder)
    return decode_and_null(raw).select(P.KEY, P.TIME_TEXT, "LATITUDE", "LONGITUDE", "ELEVATION",
                                       *P.READINGS)


def sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_stages(spark, folder).sentinel_counts()


def wind_encoding(spark: SparkSession, folder: str) -> DataFrame:
    d = _decode(observations(spark, folder))
    s, c = angle_sin_cos("WND_Dir")
    return d.select(P.KEY, P.TIME, "WND_Dir", s.alias("WND_sin"), c.alias("WND_cos"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    d = _decode(observations(spark, folder)).where(F.col(P.TIME).isNotNull())
    parts = _calendar_parts(P.TIME)
    return d.select(P.KEY, P.TIME, *[v.alias(k) for k, v in parts.items()])


def calendar_encoding(spark: SparkSession, folder: str) -> DataFrame:
    d = calendar_parts(spark, folder)
    cols = []
    for name, period in P.CYCLIC_PERIODS.items():
        s, c = cyclic_sin_cos(name, period)
        cols += [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]
    return d.select(P.KEY, P.TIME, *cols)


def geo_encoding(spark: SparkSession, folder: str) -> DataFrame:
    d = _decode(observations(spark, folder))
    las, lac = angle_sin_cos("LATITUDE")
    los, loc = angle_sin_cos("LONGITUDE")
    return d.select(P.KEY, P.TIME, las.alias("lat_sin"), lac.alias("lat_cos"),
                    los.alias("lon_sin"), loc.alias("lon_cos"))


#: The raw columns that order a station's reports of the same time.
_TIES = [f"_o_{c}" for c in P.SHORT_TIE_BREAK]


def _timed_readings(raw: DataFrame, cols: list[str]) -> DataFrame:
    """Decoded readings of the rows with a time, and the raw columns that order rows of equal time."""
    d = raw.withColumn(P.TIME, parse_time(P.TIME_TEXT)).where(F.col(P.TIME).isNotNull())
    spec = {k: P.PACKED_FIELDS[k] for k in cols}
    d = d.select(P.KEY, P.TIME, *[F.col(c).alias(f"_o_{c}") for c in P.SHORT_TIE_BREAK],
                 *[v.alias(k) for k, v in decode_packed(spec).items()])
    return d.withColumns(null_sentinels({k: P.SENTINELS[k] for k in cols}))


def _interpolated(d: DataFrame, cols: list[str], rows_per_block: int, ties: list[str]) -> DataFrame:
    blocks = written(series_blocks(d, P.KEY, F.col(P.TIME), rows_per_block), "stations")
    d = join_lookup(d, blocks, P.KEY).withColumn(BLOCK, block_of(F.col(P.TIME), rows_per_block))
    d = d.drop("n_rows", "_month0", "_months")
    return interpolate_linear(d, P.KEY, P.TIME, [P.TIME, *ties], cols,
                              cache=lambda rows: written(rows.drop(*ties), "neighbours"))


def interpolate_missing(spark: SparkSession, folder: str, rows_per_block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Linear-in-time fill of NULL readings between a station's nearest known neighbours, in the
    station order of the gap step (time, then the raw columns)."""
    cols = ["TMP", "DEW", "WND_Speed", "VIS", "CIG", "SLP"]
    out = _interpolated(_timed_readings(observations(spark, folder), cols), cols, rows_per_block, _TIES)
    return out.select(P.KEY, P.TIME, *cols)


def repair_readings(raw: DataFrame, out_path: str, mode: str = "overwrite",
                    rows_per_block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Writes temperature, dew point and pressure without anomalous readings and without inner gaps.

    A reading far outside the station's quartiles of the 12 hours around it is removed; then every missing one is
    filled between its nearest known neighbours. ``n_anomalies`` counts the readings removed from a row.
    """
    cols = ["TMP", "DEW", "SLP"]
    # A number among the reports of the same time stands for the raw columns, which need not go further.
    instant = Window.partitionBy(P.KEY, P.TIME).orderBy(*[F.asc_nulls_first(c) for c in _TIES])
    readings = _timed_readings(raw, cols).withColumn("_tie", F.row_number().over(instant)).drop(*_TIES)
    judged = written(without_anomalies(readings, P.KEY, P.TIME, cols), "judged")
    out = _interpolated(judged, cols, rows_per_block, ["_tie"]).select(P.KEY, P.TIME, *cols, "n_anomalies")
    out.write.mode(mode).parquet(out_path)
    return raw.sparkSession.read.schema(out.schema).parquet(out_path)


def repaired_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of all stations but the sparse ones, repaired."""
    return repair_readings(cleaning_stages(spark, folder).sparse_kept, join_path(new_run_dir(spark, "repaired"), "readings"))


def feature_label_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Counts clean rows whose temperature is not rebuilt from lag, gap and rate features."""
    c = clean_table(spark, folder)
    rebuilt = F.col("TMP_lag1") + F.col(P.GAP) * (F.col("time_speed") - F.col("time_a") * F.col(P.GAP))
    err = F.abs(F.col("TMP") - rebuilt)
    return c.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(err > F.lit(1e-6) * (F.lit(1.0) + F.abs(F.col("TMP")))).alias("n_mismatch"),
                 F.max(err).alias("max_abs_error"))


def station_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    counts = written(key_counts(observations(spark, folder), P.KEY), "station-counts")
    out = histogram(counts, "n_rows", 5000, label="data").unionByName(
        histogram(counts, "n_rows", 200, 0.0, 10000.0, label="fixed"))
    return out


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    gaps = cleaning_stages(spark, folder).gaps
    return histogram(gaps, P.GAP, 100, label="data").unionByName(
        histogram(gaps, P.GAP, 100, 0.0, 180.0, label="fixed"))


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the cleaning job into a fresh folder and returns the written clean table."""
    out = join_path(new_run_dir(spark, "clean"), "clean")
    report = run_cleaning(observations(spark, folder), out)
    return spark.read.parquet(report["path"])


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each cleaning and splitting step."""
    rep = prepared(spark, folder)
    counts = list(rep["clean"]["stage_row_counts"])
    s = rep["split"]
    counts += [("quantile_trim", s["n_trimmed"]), ("train", s["n_train"]), ("test", s["n_test"])]
    rows = [(i + 1, name, int(n)) for i, (name, n) in enumerate(counts)]
    return spark.createDataFrame(rows, "step int, stage string, n_rows bigint")


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw report the cleaning job discards, with the step that discarded it, written to
    its own table."""
    job = cleaning_stages(spark, folder, keep_raw=True)
    out = join_path(new_run_dir(spark, "rejects"), "rejects")
    job.rejects().write.parquet(out)
    return spark.read.parquet(out)


def station_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: raw rows, clean rows, and rows discarded at each cleaning step, so a station
    that loses most of its reports can be traced to the step that removed them. Built from the
    tagged rejects and the clean table with two grouped counts (partial aggregates, so a hot
    station costs nothing extra)."""
    from .cleaning import REJECT_STAGES

    raw = observations(spark, folder)
    job = cleaning_stages(spark, folder)
    rejects = (job.reject_stages().groupBy(P.KEY).pivot("stage", REJECT_STAGES)
               .agg(F.count(F.lit(1))).na.fill(0, REJECT_STAGES))
    clean = job.clean.groupBy(P.KEY).agg(F.count(F.lit(1)).alias("n_clean"))
    total = key_counts(raw, P.KEY).withColumnRenamed("n_rows", "n_raw")
    out = total.join(clean, P.KEY, "left").join(rejects, P.KEY, "left")
    return out.select(P.KEY, "n_raw", F.coalesce("n_clean", F.lit(0)).alias("n_clean"),
                      *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in REJECT_STAGES])
