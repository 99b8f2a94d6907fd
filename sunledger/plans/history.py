"""What the stored daily records tell about systems over time: outages, levels of yield, gaps, specifications in force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.urls import page_kind
from sunledger.operators.extract import extract_system_specs
from sunledger.operators.intervals import as_of, count_touching
from sunledger.operators.merge import dedupe_by_key
from sunledger.operators.normalize import normalize_systems
from sunledger.session import cut_lineage

SPECS = ["number_of_panels", "size", "inverter_size", "orientation", "tilt"]


def daily_with_specs(daily: DataFrame, pages: DataFrame) -> DataFrame:
    """Each daily record with the specifications that were last fetched by the end of its day, and its yield by them.

    Every successful fetch of a specifications page counts, not only the latest, so a later
    fetch never changes an earlier day.
    """
    fetched = pages.where((F.col("status") == 200) & F.col("url").contains("display.jsp")).select(
        "url", "html", page_kind(F.col("url")).alias("kind"), F.struct("fetched_at", "fetch_id").alias("fetched_at"))
    # The extraction hands `fetched_at` on as it is, here with the number of the fetch.
    versions = normalize_systems(extract_system_specs(fetched)).select(
        "sid", F.to_date("fetched_at.fetched_at").alias("date"),
        F.struct("fetched_at.fetched_at", "fetched_at.fetch_id", *SPECS).alias("version"))
    rows = as_of(daily.select("pk", "sid", "date", "generated_kwh"), versions, "sid", "date")
    kw = F.col("version.size") / 1000
    return rows.select("pk", "sid", "date", "generated_kwh", F.col("version.fetch_id").alias("specs_fetch_id"),
                       *[F.col(f"version.{c}").alias(c) for c in SPECS],
                       F.when(kw != 0, F.col("generated_kwh").cast("double") / kw).alias("kwh_per_kw"))


def find_outages(daily: DataFrame, systems: DataFrame) -> DataFrame:
    """Runs of days without generation, and how many other systems of the country were watched and out meanwhile.

    A system is watched from its first record to its last; a missing record is a day out.
    Many others out at once point to the grid, none to the system itself.
    """
    records = dedupe_by_key(daily.select("pk", "sid", "date", "generated_kwh"), ["sid", "date"])
    owners = dedupe_by_key(systems.select("pk", "sid", "country_sid"), ["sid"]).select("sid", "country_sid")
    watched = cut_lineage(records.groupBy("sid").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day")).join(owners, "sid", "left"))
    # Outages lie between days with generation; the days around the watched ones close the first and the last.
    on = records.where("generated_kwh > 0").select("sid", "date").unionByName(watched.select(
        "sid", F.explode(F.array(F.date_sub("first_day", 1), F.date_add("last_day", 1))).alias("date")))
    following = F.lead("date").over(Window.partitionBy("sid").orderBy("date"))
    gaps = on.select("sid", F.date_add("date", 1).alias("first_day"), F.date_sub(following, 1).alias("last_day"))
    outages = cut_lineage(gaps.where("first_day <= last_day").join(watched.select("sid", "country_sid"), "sid"))
    period = ["country_sid", "first_day", "last_day"]
    around = count_touching(watched, outages, "country_sid", "sid").withColumnRenamed("touching", "watched")
    out = count_touching(outages, outages, "country_sid", "sid").withColumnRenamed("touching", "out")
    return outages.join(around, period, "left").join(out, period, "left").select(
        "sid", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), "country_sid",
        (F.col("watched") - 1).alias("others_watched"), (F.col("out") - 1).alias("others_out"))


def best_splitting(values: np.ndarray, weight: float = 3.0) -> list[int]:
    """Starts of the runs that explain `values` best: least squared error plus a price for every run.

    The price is `weight` times the variance between neighbours times ln(n). Among equal
    splittings the one with the fewest runs counts, then the one whose runs start earliest.
    Starts that can't lead to the best splitting of any longer series are dropped on the way.
    """
    n = len(values)
    price = weight * float(np.mean(np.diff(values) ** 2)) / 2 * math.log(n) if n > 1 else 0.0
    values = values - values.mean()  # small numbers keep the sums exact enough
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    slack = 1e-9 * (squares[-1] + price) + 1e-12
    cost, runs, starts = np.zeros(n + 1), np.zeros(n + 1, np.int64), [[] for _ in range(n + 1)]
    cost[0], open_starts = -price, np.array([0])
    for end in range(1, n + 1):
        error = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        total = cost[open_starts] + np.maximum(error, 0)
        near = open_starts[total <= total.min() + slack]
        fewest = near[runs[near] == runs[near].min()]
        best = min((starts[s] + [int(s)] for s in fewest)) if len(fewest) > 1 else starts[fewest[0]] + [int(fewest[0])]
        cost[end], runs[end], starts[end] = total.min() + price, len(best), best
        open_starts = np.append(open_starts[total <= cost[end] + slack], end)
    return starts[n]


def yield_levels(daily: DataFrame, weight: float = 3.0) -> DataFrame:
    """The runs of days on which each system's yield per kW kept one level, and the steps between them.

    A system's series has one reading a day, so it fits into one task however often its pages were fetched.
    """
    series = dedupe_by_key(daily.select("pk", "sid", "date", "efficiency_kwh_per_kw"), ["sid", "date"]).where(
        "efficiency_kwh_per_kw is not null").select("sid", "date", F.col("efficiency_kwh_per_kw").cast("double").alias("value"))

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        values = table.column("value").to_numpy()
        starts = best_splitting(values, weight)
        ends = [*starts[1:], len(values)]
        levels = [float(values[s:e].mean()) for s, e in zip(starts, ends, strict=True)]
        dates = table.column("date")
        return pa.table({
            "sid": table.column("sid").take(starts), "first_day": dates.take(starts),
            "last_day": dates.take([e - 1 for e in ends]), "readings": [e - s for s, e in zip(starts, ends, strict=True)],
            "level": levels, "step": pa.array([None, *np.diff(levels).tolist()], pa.float64())})

    return series.groupBy("sid").applyInArrow(
        split, "sid bigint, first_day date, last_day date, readings bigint, level double, step double")


def complete_series(daily: DataFrame, rounds: int = 4, caution: float = 2.0) -> DataFrame:
    """Every system's daily generation from its first reading to its last, with estimates for missing days.

    An estimate is the system's usual output times how good the day was for the systems
    that have a reading. Both are fitted in turns, `rounds` times. A day starts from 1, as if
    `caution` average systems had shown an ordinary day, so that few readings don't sway it.
    """
    readings = cut_lineage(dedupe_by_key(daily.select("pk", "sid", "date", "generated_kwh"), ["sid", "date"]).where(
        "generated_kwh is not null").select("sid", "date", "generated_kwh"))
    known = readings.select("sid", "date", F.greatest(F.col("generated_kwh").cast("double"), F.lit(0.0)).alias("value"))
    usual = known.groupBy("sid").agg(F.avg("value").alias("usual"))
    for _ in range(rounds):
        usual = cut_lineage(usual)
        typical = usual.agg(F.avg("usual")).first()[0] or 0.0
        days = known.join(usual, "sid").groupBy("date").agg(F.sum("value").alias("value"), F.sum("usual").alias("usual"))
        day = (F.col("value") + caution * typical) / (F.col("usual") + caution * typical) if typical else F.lit(1.0)
        days = cut_lineage(days.select("date", day.alias("day")))
        usual = known.join(days, "date").groupBy("sid").agg(
            F.when(F.sum("day") > 0, F.sum("value") / F.sum("day")).otherwise(0.0).alias("usual"))
    every = readings.groupBy("sid").agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        "sid", F.explode(F.sequence("first", "last")).alias("date"))
    estimate = (F.col("usual") * F.coalesce("day", F.lit(1.0))).cast("decimal(18,6)")
    return every.join(readings, ["sid", "date"], "left").join(usual, "sid").join(days, "date", "left").select(
        "sid", "date", F.coalesce("generated_kwh", estimate).cast("decimal(18,6)").alias("generated_kwh"),
        F.col("generated_kwh").isNull().alias("estimated"))
