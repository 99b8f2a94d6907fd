"""CSV and JDBC round trips, forecast against a plain fit, and plan shape checks."""

import datetime as dt
import os
import tempfile
import uuid

import numpy as np
from pyspark.sql import functions as F

from sunledger import schemas as S
from sunledger.plans import jobs
from sunledger.plans import pipeline as P
from sunledger.plans.forecast import HALF_LIFE, SHRINKAGE, forecast_daily, forecast_errors
from sunledger.plans.reports import country_generation
from sunledger.session import cut_lineage


def test_forecast_is_a_weighted_fit_of_the_whole_history(spark):
    start = dt.date(2026, 1, 1)
    ys = [10.0 + 0.5 * i + (i % 3) for i in range(40)]
    rows = [(i + 1, 1, start + dt.timedelta(days=i), y) for i, y in enumerate(ys)]
    rows.append((100, 1, start + dt.timedelta(days=39), 99.0))  # a repeated key; the greater pk wins
    rows.append((101, 2, start, 4.0))
    ys[39] = 99.0
    daily = spark.createDataFrame(rows, "pk bigint, sid bigint, date date, generated_kwh double").withColumn(
        "generated_kwh", F.col("generated_kwh").cast("decimal(18,6)"))
    systems = spark.createDataFrame([(1, 5000.0), (2, None)], "sid bigint, size double")
    got = {(r.sid, r.date): float(r.predicted_kwh) for r in forecast_daily(daily, systems, 3).collect()}
    x, y = np.arange(-39.0, 1.0), np.array(ys)
    w = 2 ** (x / HALF_LIFE)
    mean_x, mean_y = np.average(x, weights=w), np.average(y, weights=w)
    slope = (w * (x - mean_x) * (y - mean_y)).sum() / ((w * (x - mean_x) ** 2).sum() + SHRINKAGE)
    for h in (1, 2, 3):
        reach = HALF_LIFE * (1 - 2 ** (-h / HALF_LIFE))
        assert abs(got[(1, start + dt.timedelta(days=39 + h))] - (mean_y + slope * (reach - mean_x))) < 1e-5
        assert got[(2, start + dt.timedelta(days=h))] == 4.0


def test_backtest_beats_the_last_reading(spark, small_dir):
    scored = jobs.forecast_backtest(spark, small_dir.replace("sf0.001", "sf0.01"))
    errors = forecast_errors(scored).where("sid is null").first()
    assert errors.days > 100 and errors.forecast_error < errors.naive_error


def test_forecast_errors_by_hand(spark):
    scored = spark.createDataFrame([(1, 10.0, 8.0, 13.0), (1, 4.0, 5.0, 4.0), (2, 1.0, 1.0, 7.0)],
                                   "sid long, actual_kwh double, predicted_kwh double, naive_kwh double")
    assert {tuple(r) for r in forecast_errors(scored).collect()} == {(1, 2, 1.5, 1.5), (2, 1, 0.0, 6.0), (None, 3, 1.0, 3.0)}


def test_country_report_by_hand(spark):
    day = dt.date
    daily = spark.createDataFrame(
        [(1, 5, day(2026, 1, 1), 4.0, 1.0), (2, 5, day(2026, 1, 1), 6.0, None), (3, 5, day(2026, 1, 2), 2.0, None),
         (4, 9, day(2026, 1, 2), None, 3.0)],
        "pk long, sid long, date date, generated_kwh double, exported_kwh double")
    systems = spark.createDataFrame([(1, 5, 7, 2000.0)], "pk long, sid long, country_sid long, size double")
    countries = spark.createDataFrame([(1, 7, "old"), (2, 7, "Chile")], "pk long, sid long, name string")
    rows = {r.country_sid: r for r in country_generation(daily, systems, countries).collect()}
    chile, none = rows[7], rows[None]
    assert (chile.country_name, chile.systems, float(chile.generated_kwh), chile.exported_kwh) == ("Chile", 1, 8.0, None)
    assert chile.kwh_per_kw_day == 2.0
    assert (none.country_name, none.generated_kwh, float(none.exported_kwh), none.kwh_per_kw_day) == (None, None, 3.0, None)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.filter_compare(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-07-01), LessThan(date,2026-10-01)]" in text
    text = plan_text(jobs.filter_equal(spark, small_dir))
    assert "EqualTo(country_sid,0)" in text and "IsNull(post_code)" in text


def test_page_jobs_stay_in_the_jvm(spark, small_dir):
    for name in ("extract_daily_rows", "build_weekly", "latest_pages", "normalize_systems", "attach_children"):
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_pages_are_parsed_once_whatever_is_taken_from_them(spark, small_dir):
    # Filters and columns taken from table cells must not bring the parsing of the HTML into the plan again.
    for name in ("build_daily", "build_daily_legacy", "build_weekly", "validate_rows", "upsert_by_key", "normalize_energy",
                 "normalize_efficiency", "period_key_collisions", "high_generation_days_by_country"):
        assert "regexp_extract_all" not in plan_text(getattr(jobs, name)(spark, small_dir)), name


def test_efficiencies_are_read_without_writing_the_rows(spark, tmp_path, monkeypatch):
    # A made-up page with two heading rows and one row.
    page = '<table id="tb"><tr></tr><tr></tr><tr><td>2026-26</td><td>5kWh</td><td>900Wh/kW</td></tr></table>'
    fetch = {"fetch_id": 1, "url": "https://pv.example/aggregate.jsp?id=1&sid=2&t=w", "status": 200,
             "fetched_at": dt.datetime(2026, 7, 1), "html": page}
    spark.createDataFrame([fetch], S.PAGES).write.parquet(str(tmp_path / "pv_pages.parquet"))
    written = []
    monkeypatch.setattr(P, "cut_lineage", lambda df: written.append(df.columns) or cut_lineage(df))
    rows = jobs.normalize_efficiency(spark, str(tmp_path)).collect()
    assert [(r.raw, float(r.kwh_per_kw)) for r in rows] == [("900Wh/kW", 0.9)]
    assert written and not any("efficiency" in columns for columns in written)
