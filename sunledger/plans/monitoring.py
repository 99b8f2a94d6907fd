"""Checks of loaded generation data: periods against their days, and systems against those around them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.calendar import iso_week, iso_year
from sunledger.operators.merge import dedupe_by_key
from sunledger.operators.near import neighbour_middles


def compare_periods(daily: DataFrame, weekly: DataFrame, monthly: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Each weekly and monthly record beside the sum of its days.

    All three tables have one row per key and generated_kwh; the periods also have the
    url of their page. `disagrees` is true if the two differ by more than `tolerance`
    times the period's value, and NULL if that value or one of the days is missing.
    """
    known = daily.where("generated_kwh is not null")
    parts = []
    for grain, periods, name, year, period, length in (
            ("w", weekly, "week", iso_year(F.col("date")), iso_week(F.col("date")), F.lit(7)),
            ("m", monthly, "month", F.year("date"), F.month("date"), F.day(F.last_day("date")))):
        sums = known.groupBy("sid", year.cast("int").alias("year"), period.cast("int").alias("period")).agg(
            F.count(F.lit(1)).cast("int").alias("days"), F.max(length).alias("length"),
            F.sum("generated_kwh").cast("decimal(28,6)").alias("daily_kwh"))
        records = periods.select(F.lit(grain).alias("grain"), "sid", "year", F.col(name).alias("period"), "url",
                                 F.col("generated_kwh").alias("period_kwh"))
        parts.append(records.join(sums, ["sid", "year", "period"], "left"))
    apart = F.abs(F.col("period_kwh") - F.col("daily_kwh")) > F.lit(Decimal(tolerance)) * F.abs("period_kwh")
    return parts[0].unionByName(parts[1]).select(
        "grain", "sid", "year", "period", "url", "period_kwh", F.coalesce("days", F.lit(0)).alias("days"), "daily_kwh",
        F.when(F.col("days") == F.col("length"), apart).alias("disagrees"))


def underperforming_days(daily: DataFrame, systems: DataFrame, radius_km: float = 100.0,
                         share: str = "0.5") -> DataFrame:
    """Each day's yield per kW of a system beside the median of the systems within `radius_km` on that day.

    `low` marks yields below `share` of the median: a likely fault, since neighbours have
    the same weather. `daily` has one row per (sid, date). Days without a yield of the
    system or of any neighbour are left out.
    """
    places = dedupe_by_key(systems.select("pk", "sid", "latitude", "longitude"), ["sid"])
    micro = (F.col("efficiency_kwh_per_kw") * 1000000).cast("bigint")
    values = daily.where("efficiency_kwh_per_kw is not null").select("sid", "date", micro.alias("value"))
    own = (F.col("value") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    median = ((F.col("low_middle") + F.col("high_middle")) * F.lit(Decimal("0.0000005"))).cast("decimal(19,7)")
    return neighbour_middles(values, places, radius_km).select(
        "sid", "date", own.alias("efficiency_kwh_per_kw"), "neighbours", median.alias("neighbour_median")).withColumn(
        "low", F.col("efficiency_kwh_per_kw") < F.lit(Decimal(share)) * F.col("neighbour_median"))
