"""Whole-pipeline properties on the smallest tables: keys, rejects, reruns,
the search stream with restarts, and the saved models."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rentscope.operators import marts, search
from rentscope.plans import build
from rentscope.plans import queries as q
from rentscope.plans.layers import Layers
from rentscope.sources import read_table


def test_fact_plus_rejects_equal_clean(spark, sf0001):
    lay = Layers.open(spark, sf0001)
    clean = lay.clean.count()
    fact = lay.silver.listings.count()
    rejects = q.unmatched_neighbourhood_rows(spark, sf0001).count()
    assert fact + rejects == clean


def test_silver_report_is_clean(spark, sf0001):
    report = {r["table_name"]: r for r in q.build_silver(spark, sf0001).collect()}
    assert set(report) == set(build.SILVER_TABLES)
    assert all(r["key_violations"] == 0 and r["orphan_rows"] == 0 for r in report.values())
    assert q.fact_orphan_keys(spark, sf0001).count() == 0


def test_marts_have_unique_keys(spark, sf0001):
    assert q.mart_key_violations(spark, sf0001).count() == 0
    lay = Layers.open(spark, sf0001)
    assert lay.listings_aggregated.count() == lay.silver.listings.select("id").distinct().count()


def test_batch_build_reports_and_refuses_rerun(spark, sf0001):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    report = {(r["layer"], r["table_name"]): r["n_rows"] for r in build.batch_build(spark, sf0001, warehouse).collect()}
    assert len(report) == 13
    lay = Layers.open(spark, sf0001)
    assert report[("gold", "earnings_summary")] == lay.earnings_summary.count()
    assert report[("silver", "listings")] == lay.silver.listings.count()
    with pytest.raises(Exception):
        build.batch_build(spark, sf0001, warehouse)
    stored = build.read_silver(spark, {n: os.path.join(warehouse, "silver", n) for n in build.SILVER_TABLES})
    # Host tables are replaced, the others refuse.
    build.write_silver(stored, tempfile.mkdtemp(prefix="wh2-"))
    with pytest.raises(Exception):
        build.write_silver(stored, warehouse)


def test_bronze_append_refuses_stored_keys(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="bronze-"), "listings_raw")
    from rentscope.operators import cleaning

    bronze = cleaning.ingest_snapshots(read_table(spark, sf0001, "listing_snapshots"))
    first = bronze.where(F.col("quarter") == "Q1")
    build.append_bronze(first, path)
    build.append_bronze(bronze.where(F.col("quarter") == "Q2"), path)
    assert spark.read.parquet(path).count() == bronze.where(F.col("quarter").isin("Q1", "Q2")).count()
    with pytest.raises(ValueError):
        build.append_bronze(first, path)


def test_no_task_writes_a_large_fact_alone(spark):
    assert build.bucket_count(spark.range(120_000)) == 3


def test_fact_joins_host_activity_without_a_shuffle(spark, sf0001, monkeypatch):
    monkeypatch.setattr(build, "BUCKET_ROWS", 100)
    lay = Layers.open(spark, sf0001)
    silver = build.write_silver(lay.silver, tempfile.mkdtemp(prefix="wh-"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = marts.with_host_activity(silver.listings, silver, ["host_about"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == lay.silver.listings.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
