"""Snapshot publication, failed writes, and repeat loads over the small tables."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sunledger.plans.pipeline import PageLoad, ingest_all, ingest_countries
from sunledger.sources.store import TableStore
from sunledger.sources.tables import read_source


def new_store(spark, seed=None):
    return TableStore(spark, tempfile.mkdtemp(prefix="sunledger-store-"), seed=seed)


def test_scan_unknown_table_is_an_error(spark, small_dir):
    with pytest.raises(ValueError):
        new_store(spark, small_dir).scan_table("nope")


def test_snapshot_round_trip_and_failed_write(spark, small_dir):
    store = new_store(spark)
    systems = read_source(spark, small_dir, "pv_system")
    store.publish({"system": systems})
    first = store.scan_table("system")
    assert Counter(first.collect()) == Counter(systems.collect())
    # A value that does not fit its declared type (INT) fails the write ...
    too_big = systems.withColumn("number_of_panels", F.lit(10**12))
    with pytest.raises(Exception):
        store.publish({"system": too_big})
    # ... and the previous version stays readable and unchanged, also for a new reader.
    reader = TableStore(spark, store.root)
    assert Counter(reader.scan_table("system").collect()) == Counter(systems.collect())


def test_ingest_all_twice_changes_nothing(spark, small_dir):
    store = new_store(spark, small_dir)
    pages = read_source(spark, small_dir, "pv_pages")
    ingest_all(store, PageLoad(pages, materialize=True))
    tables = {t: Counter(store.scan_table(t).collect()) for t in ("country", "system", "daily", "weekly")}
    summary = ingest_all(store, PageLoad(pages, materialize=True))
    assert summary.filter(F.col("action") == "created").count() == 0
    for t, rows in tables.items():
        assert Counter(store.scan_table(t).collect()) == rows


def test_stopped_run_leaves_previous_snapshot(spark, small_dir):
    store = new_store(spark, small_dir)
    pages = read_source(spark, small_dir, "pv_pages")
    ingest_countries(store, PageLoad(pages))
    before = Counter(store.scan_table("country").collect())
    # A run that writes its table files but stops before publishing.
    orphan = os.path.join(store.root, "tables", "country", "99999999999999999999")
    store.scan_table("country").limit(1).write.parquet(orphan)
    assert Counter(TableStore(spark, store.root).scan_table("country").collect()) == before
    ingest_countries(store, PageLoad(pages))
    assert Counter(store.scan_table("country").collect()) == before


def test_decimal_that_would_round_fails_the_write(spark):
    store = new_store(spark)
    daily = spark.createDataFrame([(1, 1, "2026-07-01", "1.1234567")], "pk bigint, sid bigint, date string, g string")
    daily = daily.select("pk", "sid", F.col("date").cast("date").alias("date"),
                         F.col("g").cast("decimal(20,7)").alias("generated_kwh"))
    with pytest.raises(Exception):
        store.publish({"daily": daily})
    ok = daily.withColumn("generated_kwh", F.lit("1.123456").cast("decimal(20,7)"))
    store.publish({"daily": ok})
    assert store.scan_table("daily").first()["generated_kwh"] == __import__("decimal").Decimal("1.123456")
