"""Reports over page loads: period key collisions and newly discovered systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.merge import dedupe_by_key

SEQ = ["fetched_at", "page_no", "row_pos"]


def _keyed(load, grain: str) -> DataFrame:
    if grain == "d":
        df = load.batch("daily")
        period = F.date_format("date", "yyyy-MM-dd")
    elif grain == "w":
        df = load.batch("weekly")
        period = F.format_string("%04d-W%02d", F.col("year"), F.col("week"))
    elif grain == "m":
        df = load.batch("monthly")
        period = F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    else:
        df = load.batch("yearly")
        period = F.format_string("%04d", F.col("year"))
    return df.select(F.lit(grain).alias("grain"), "sid", period.alias("period"), "url", *SEQ)


def period_key_collisions(load) -> DataFrame:
    """(grain, sid, period) keys held by two or more page rows, and the row a load keeps.

    The kept row has the greatest (fetched_at, page_no, row_pos), as in the merge.
    """
    rows = None
    for grain in ("d", "w", "m", "y"):
        part = _keyed(load, grain)
        rows = part if rows is None else rows.unionByName(part)
    grouped = rows.groupBy("grain", "sid", "period").agg(
        F.count("*").alias("rows"),
        F.max_by(F.struct("url", "row_pos"), F.struct(*SEQ)).alias("_kept"),
    )
    return grouped.filter(F.col("rows") > 1).select(
        "grain", "sid", "period", "rows",
        F.col("_kept.url").alias("kept_url"), F.col("_kept.row_pos").alias("kept_row_pos"),
    )


def new_systems_discovered(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed sids the store does not hold, with their latest listing and listing count."""
    fresh = listings.join(stored.select("sid"), "sid", "left_anti")
    return fresh.groupBy("sid").agg(
        F.max_by(F.struct("country_sid", "id", "name"), F.struct(*SEQ)).alias("_w"),
        F.count("*").alias("listings"),
    ).select("sid", "_w.country_sid", "_w.id", "_w.name", "listings")


def country_generation(daily: DataFrame, systems: DataFrame, countries: DataFrame) -> DataFrame:
    """Monthly generation, export and yield per installed kW of each country.

    Of repeated records, systems and countries the greatest pk counts. Records of
    systems that aren't stored belong to the NULL country.
    """
    facts = dedupe_by_key(daily.select("pk", "sid", "date", "generated_kwh", "exported_kwh"), ["sid", "date"])
    owners = dedupe_by_key(systems.select("pk", "sid", "country_sid", "size"), ["sid"]).select(
        F.col("sid").alias("_sid"), "country_sid", (F.col("size") / 1000.0).alias("kw"))
    names = dedupe_by_key(countries.select("pk", "sid", "name"), ["sid"]).select(
        F.col("sid").alias("_country"), F.col("name").alias("country_name"))
    rated = F.col("generated_kwh").isNotNull() & (F.col("kw") > 0)
    months = facts.join(owners, F.col("sid") == F.col("_sid"), "left").groupBy(
        "country_sid", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count_distinct("sid").alias("systems"),
        F.sum("generated_kwh").cast("decimal(28,6)").alias("generated_kwh"),
        F.sum("exported_kwh").cast("decimal(28,6)").alias("exported_kwh"),
        (F.sum(F.when(rated, F.col("generated_kwh").cast("double"))) / F.sum(F.when(rated, F.col("kw")))).alias(
            "kwh_per_kw_day"))
    return months.join(names, F.col("country_sid") == F.col("_country"), "left").select(
        "country_sid", "country_name", "year", "month", "systems", "generated_kwh", "exported_kwh", "kwh_per_kw_day")
