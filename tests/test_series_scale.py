"""Series are cut evenly, wide text stays out of the cleaning windows, and results follow the input files."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteoframe.operators.series import block_of, series_blocks
from meteoframe.plans import datasets as D
from meteoframe.plans.cleaning import Cleaning, run_cleaning
from meteoframe.plans.cleaning_reports import sparse_station_filter
from meteoframe.session import new_run_dir

from .conftest import data_folder


def test_one_stray_date_leaves_the_blocks_near_their_size(spark):
    minutes = spark.range(100_000).select(F.lit("a").alias("key"), F.timestamp_seconds(F.col("id") * 60 + 1_700_000_000).alias("t"))
    stray = spark.sql("SELECT 'a' AS key, timestamp'1900-01-01 00:00:00' AS t")
    small = spark.sql("SELECT 'b' AS key, timestamp'2024-01-01 00:00:00' AS t")
    rows = minutes.unionByName(stray).unionByName(small)
    blocks = series_blocks(rows, "key", F.col("t"), 1000)
    placed = rows.join(blocks, "key").withColumn("block", block_of(F.col("t"), 1000))
    sizes = [r["count"] for r in placed.where("key = 'a'").groupBy("block").count().collect()]
    assert max(sizes) <= 1100 and len(sizes) >= 100
    ends = placed.where("key = 'a'").groupBy("block").agg(F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("block").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(ends, ends[1:]))
    assert placed.where("key = 'b'").first()["block"] == 0


def test_cleaning_does_not_read_remarks(spark, monkeypatch):
    plans = []

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr("meteoframe.plans.cleaning.written", recorded)
    Cleaning(D.observations(spark, data_folder("sf0.001"))).gaps
    scans = [line for plan in plans for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and not any("REM:" in line or "AA1:" in line for line in scans)


def test_reports_follow_added_files(spark):
    folder = new_run_dir(spark, "growing")
    rows = spark.read.parquet(f"{data_folder('sf0.001')}/observations.parquet")
    rows.write.parquet(f"{folder}/observations.parquet")
    before = sparse_station_filter(spark, folder).count()
    rows.write.mode("append").parquet(f"{folder}/observations.parquet")
    assert sparse_station_filter(spark, folder).count() == 2 * before


def test_a_second_run_replaces_the_table_and_its_audits(spark):
    rows = D.observations(spark, data_folder("sf0.001"))
    path = new_run_dir(spark, "clean")
    for _ in range(2):
        report = run_cleaning(rows, path)
    clean = spark.read.parquet(path).count()
    stages = {r["stage"]: r["n_rows"] for r in spark.read.parquet(f"{report['audit_path']}/stage_row_counts").collect()}
    assert stages["clean"] == clean and stages["raw"] == rows.count() and len(stages) == 7
    for name in ("station_filter_report", "gap_stats", "sentinel_counts", "null_counts"):
        assert spark.read.parquet(f"{report['audit_path']}/{name}").count() > 0


def test_windows_get_more_tasks_with_more_rows(spark):
    from meteoframe.operators.sizing import deal_for_sort

    rows = spark.range(100).selectExpr("id % 50 as block")
    assert deal_for_sort(rows, 100, "block") is rows
    assert deal_for_sort(rows, 100, "block", task_rows=2).rdd.getNumPartitions() == 50
