"""Typing of extracted page text: units, calendar labels and specification fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions import calendar as C
from sunledger.functions import units as U
from sunledger.functions.html import trim_unicode

ORDER_COLS = ["url", "page_no", "row_pos", "fetched_at"]
ENERGY_CELLS = ["generated", "exported", "low", "high", "average"]


def normalize_energy(daily_rows: DataFrame, period_rows: DataFrame, legacy: bool = False) -> DataFrame:
    """kWh for every distinct energy text on the generation pages (NULL when unreadable)."""
    raw = daily_rows.select(F.explode(F.array("generated", "exported")).alias("raw")).unionByName(
        period_rows.select(F.explode(F.array(*ENERGY_CELLS)).alias("raw"))
    )
    return raw.filter(F.col("raw").isNotNull()).distinct().select(
        "raw", U.energy_kwh(F.col("raw"), legacy).alias("kwh")
    )


def normalize_efficiency(daily_rows: DataFrame, period_rows: DataFrame, legacy: bool = False) -> DataFrame:
    """kWh per kW for every distinct efficiency text on the generation pages."""
    raw = daily_rows.select(F.col("efficiency").alias("raw")).unionByName(
        period_rows.select(F.col("efficiency").alias("raw"))
    )
    return raw.filter(F.col("raw").isNotNull()).distinct().select(
        "raw", U.efficiency_kwh_per_kw(F.col("raw"), legacy).alias("kwh_per_kw")
    )


def _text(c: str):
    return F.nullif(trim_unicode(F.col(c)), F.lit(""))


def normalize_systems(specs: DataFrame) -> DataFrame:
    """Typed specification columns: watts, counts, tilt degrees and trimmed texts."""
    return specs.select(
        "sid",
        U.whole_number(trim_unicode(F.col("number_of_panels"))).alias("number_of_panels"),
        U.power_watts(F.col("panel_max_power")).alias("panel_max_power"),
        U.power_watts(F.col("size")).alias("size"),
        _text("panel_brand").alias("panel_brand"),
        _text("orientation").alias("orientation"),
        U.whole_number(trim_unicode(F.col("number_of_inverters"))).alias("number_of_inverters"),
        _text("inverter_brand").alias("inverter_brand"),
        U.power_watts(F.col("inverter_size")).alias("inverter_size"),
        _text("post_code").alias("post_code"),
        _text("installation_date").alias("installation_date"),
        _text("shading").alias("shading"),
        U.leading_number(trim_unicode(F.col("tilt"))).alias("tilt"),
        _text("comments").alias("comments"),
        *([F.col("fetched_at")] if "fetched_at" in specs.columns else []),
    )


def build_daily(daily_rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Typed daily records from rows of complete daily chains; unreadable dates drop the row."""
    rows = daily_rows.filter(F.col("complete"))
    typed = rows.select(
        "sid",
        C.day_date(F.col("date")).alias("date"),
        U.energy_kwh(F.col("generated"), legacy).alias("generated_kwh"),
        U.efficiency_kwh_per_kw(F.col("efficiency"), legacy).alias("efficiency_kwh_per_kw"),
        U.energy_kwh(F.col("exported"), legacy).alias("exported_kwh"),
        "peak_power",
        C.peak_time(F.col("peak_time")).alias("peak_time"),
        "conditions",
        *ORDER_COLS,
    )
    return typed.filter(F.col("date").isNotNull()).select(
        "sid", "date", "generated_kwh", "efficiency_kwh_per_kw", "exported_kwh",
        "peak_power", "peak_time", "conditions", "url", "page_no", "row_pos", "fetched_at",
    )


def _period_measures(legacy: bool):
    return [
        U.energy_kwh(F.col("generated"), legacy).alias("generated_kwh"),
        U.efficiency_kwh_per_kw(F.col("efficiency"), legacy).alias("efficiency_kwh_per_kw"),
        U.energy_kwh(F.col("exported"), legacy).alias("exported_kwh"),
        F.col("fit_credit"),
        U.energy_kwh(F.col("low"), legacy).alias("low_kwh"),
        U.energy_kwh(F.col("high"), legacy).alias("high_kwh"),
        U.energy_kwh(F.col("average"), legacy).alias("average_kwh"),
    ]


def build_weekly(period_rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Typed weekly records keyed by the ISO year and week of the label's Monday."""
    rows = period_rows.filter(F.col("complete") & (F.col("grain") == "w"))
    monday = C.week_monday(F.col("period"))
    return rows.withColumn("_monday", monday).filter(F.col("_monday").isNotNull()).select(
        "sid",
        C.iso_year(F.col("_monday")).alias("year"),
        C.iso_week(F.col("_monday")).alias("week"),
        *_period_measures(legacy),
        *ORDER_COLS,
    )


def build_monthly(period_rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Typed monthly records; 'Mon yy' labels mean year 2000 + yy."""
    rows = period_rows.filter(F.col("complete") & (F.col("grain") == "m"))
    year, month = C.month_label(F.col("period"))
    return rows.withColumn("_year", year).withColumn("_month", month).filter(
        F.col("_year").isNotNull()
    ).select(
        "sid",
        F.col("_year").alias("year"),
        F.col("_month").alias("month"),
        *_period_measures(legacy),
        *ORDER_COLS,
    )


def build_yearly(period_rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Typed yearly records; the label must be exactly four digits."""
    rows = period_rows.filter(F.col("complete") & (F.col("grain") == "y"))
    return rows.withColumn("_year", C.year_label(F.col("period"))).filter(
        F.col("_year").isNotNull()
    ).select("sid", F.col("_year").alias("year"), *_period_measures(legacy), *ORDER_COLS)
