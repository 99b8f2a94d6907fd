"""Model input, generation forecasts and their held-out errors, from stored histories.

`system_history` is the nested training set: one row per system with its daily,
weekly, monthly and yearly series. `fit_daily` describes each system's whole
history by a level and a trend in which recent days weigh more. It needs only five
sums per system, so it is one grouped aggregate with map-side partial sums: a
system with a very long history costs no more shuffle than any other, and no
series is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger import schemas as S
from sunledger.operators.merge import dedupe_by_key
from sunledger.operators.relations import attach_children

HALF_LIFE = 14.0  # days after which a reading weighs half
SHRINKAGE = 4000.0  # pulls the trend of short histories towards zero

ORDER = {"daily": ["date"], "weekly": ["year", "week"], "monthly": ["year", "month"], "yearly": ["year"]}


def system_history(systems: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Every stored system with all its columns and a sorted list per grain with all measures.

    Lists are empty when there is no data. Each child table is aggregated by sid
    before its join, so the four joins never multiply rows.
    """
    out = systems.select(*S.column_names(S.SYSTEM))
    for grain, df in facts.items():
        order = [*ORDER[grain], "pk"]
        fields = order + [c for c in df.columns if c not in (*order, "sid")]
        out = attach_children(out, df, "sid", "sid", fields, grain, order)
    return out


def readings(daily: DataFrame) -> DataFrame:
    """(sid, date, generated_kwh): one reading per key, that of the greatest pk, without NULLs."""
    facts = dedupe_by_key(daily.select("pk", "sid", "date", "generated_kwh"), ["sid", "date"])
    return facts.where("sid is not null and date is not null and generated_kwh is not null").select(
        "sid", "date", "generated_kwh")


def fit_daily(facts: DataFrame) -> DataFrame:
    """(sid, last, days_used, last_kwh, level, slope): weighted level and shrunken daily trend at the last reading."""
    last = facts.groupBy("sid").agg(F.max(F.struct("date", "generated_kwh")).alias("_last"))
    x = F.datediff("date", "_last.date").cast("double")
    y = F.col("generated_kwh").cast("double")
    weighted = facts.join(last, "sid").select("sid", "_last", x.alias("x"), y.alias("y"),
                                              F.pow(F.lit(2.0), x / HALF_LIFE).alias("w"))
    sums = weighted.groupBy("sid", "_last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(F.expr("w * x")).alias("wx"),
        F.sum(F.expr("w * y")).alias("wy"), F.sum(F.expr("w * x * x")).alias("wxx"),
        F.sum(F.expr("w * x * y")).alias("wxy"))
    slope = F.expr("wxy - wx * wy / w") / (F.expr("wxx - wx * wx / w") + SHRINKAGE)
    return sums.select("sid", F.col("_last.date").alias("last"), F.col("n").alias("days_used"),
                       F.col("_last.generated_kwh").alias("last_kwh"),
                       (F.expr("wy / w") - slope * F.expr("wx / w")).alias("level"), slope.alias("slope"))


def predicted(days_ahead: Column) -> Column:
    """kWh so many days after the last reading; the trend fades with the half-life and never goes below zero."""
    reach = HALF_LIFE * (1 - F.pow(F.lit(2.0), -days_ahead / HALF_LIFE))
    return F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * reach)


def forecast_daily(daily: DataFrame, systems: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Daily generation of each system for the days after its last record, from its whole history.

    Columns: sid, date, predicted_kwh, days_used, slope_kwh_per_day, per_kw
    (predicted kWh per kW of size, when known).
    """
    ahead = fit_daily(readings(daily)).withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    kwh = predicted(F.col("_h"))
    sized = systems.select("sid", "size").filter(F.col("size") > 0).groupBy("sid").agg(F.max("size").alias("_size"))
    return ahead.join(sized, "sid", "left").select(
        "sid",
        F.date_add("last", F.col("_h")).alias("date"),
        F.round(kwh, 6).cast("decimal(18,6)").alias("predicted_kwh"),
        "days_used",
        F.round("slope", 6).alias("slope_kwh_per_day"),
        F.round(kwh / (F.col("_size") / 1000.0), 6).alias("per_kw"),
    )


def backtest(daily: DataFrame, cutoff: str = "2026-09-30") -> DataFrame:
    """Forecasts for every reading after `cutoff`, fitted on the readings up to it.

    Columns: sid, date, actual_kwh, predicted_kwh, naive_kwh (the last reading up to
    the cut-off). Systems without a reading up to the cut-off aren't scored.
    """
    facts = readings(daily)
    day = F.lit(cutoff).cast("date")
    model = fit_daily(facts.where(F.col("date") <= day))
    return facts.where(F.col("date") > day).join(model, "sid").select(
        "sid", "date", F.col("generated_kwh").alias("actual_kwh"),
        predicted(F.datediff("date", "last")).alias("predicted_kwh"), F.col("last_kwh").alias("naive_kwh"))


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Mean absolute errors of a backtest by system, and overall (sid NULL)."""
    return scored.rollup("sid").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("actual_kwh") - F.col("predicted_kwh"))).alias("forecast_error"),
        F.avg(F.abs(F.col("actual_kwh") - F.col("naive_kwh"))).alias("naive_error"))
