"""Joins by time: the version in force at a date, and how many runs of days touch a period.

Neither forms pairs of rows. Versions are merged with the rows in date order and carried
forward. Touching runs are counted from running sums over blocks of days, so that the work
depends on the number of runs and days, not on how many of them overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, versions: DataFrame, by: str, at: str, days: int = 64) -> DataFrame:
    """`rows` with `version`: of its key's versions the latest dated on or before the row's date, or NULL.

    `versions` has the key `by`, the date `at` and a struct `version`; of several on one date the
    greatest counts. A key's rows are split into stretches of `days` days. Each starts with
    the version that is in force at its beginning, so one key with many rows is not one task.
    """
    stretch = F.floor(F.unix_date(F.col(at)) / days).alias("_stretch")
    known = versions.where(F.col(by).isNotNull()).groupBy(by, at).agg(F.max("version").alias("version")).select(
        by, stretch, at, "version")
    last = known.groupBy(by, "_stretch").agg(F.max_by("version", at).alias("version"))
    before = Window.partitionBy(by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select(by, stretch).distinct().join(last, [by, "_stretch"], "full").select(
        by, "_stretch", F.last("version", ignorenulls=True).over(before).alias("version")).where("version is not null")
    events = rows.select(by, stretch, at, F.struct(*rows.columns).alias("_row")).unionByName(
        known.unionByName(starts, allowMissingColumns=True), allowMissingColumns=True)
    order = Window.partitionBy(by, "_stretch").orderBy(F.asc_nulls_first(at), F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    return events.withColumn("version", F.last("version", ignorenulls=True).over(order)).where("_row is not null").select(
        "_row.*", "version")


def count_touching(runs: DataFrame, periods: DataFrame, group: str, key: str) -> DataFrame:
    """Each distinct (group, first_day, last_day) of `periods` with `touching`: the keys of its group that have a run in it.

    `runs` has group, key, first_day and last_day; runs of one key don't overlap. A key counts
    once, by the first of its runs that reaches the period: the one before ends earlier. So the
    count is that of runs which begin by the period's end and whose forerunner ends before it,
    less those that end before it themselves.
    """
    bounds = runs.agg(F.min("first_day").alias("least"), F.max("last_day").alias("most")).first()
    if bounds.least is None:
        return periods.select(group, "first_day", "last_day", F.lit(0).cast("bigint").alias("touching")).distinct()
    levels = ((bounds.most - bounds.least).days + 2).bit_length()

    def number(day: Column) -> Column:
        """Days since the first one, from 1; days outside count as the nearest one."""
        return F.greatest(F.lit(0), F.least(F.datediff(day, F.lit(bounds.least)) + 1, F.lit((1 << levels) - 1)))

    forerunner = F.lag("last_day").over(Window.partitionBy(group, key).orderBy("first_day"))
    ends = runs.where(F.col(group).isNotNull()).withColumn("before", forerunner).select(
        group, F.col("first_day").alias("y"), F.explode(F.array(
            F.struct(F.when(F.col("before").isNull(), 0).otherwise(number(F.col("before"))).alias("x"), F.lit(1).alias("n")),
            F.struct(number(F.col("last_day")).alias("x"), F.lit(-1).alias("n")))).alias("e"))
    ends = ends.groupBy(group, F.col("e.x").alias("x"), "y").agg(F.sum("e.n").alias("n")).where("n != 0")
    # Numbers below x are the blocks of 2^level numbers that its binary digits name.
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    points = ends.select(group, "x", "y", "n", level).groupBy(
        group, "level", F.expr("shiftright(x, level)").alias("block"), "y").agg(F.sum("n").alias("n"))
    asked = periods.where(F.col(group).isNotNull()).select(group, "first_day", "last_day").distinct()
    wanted = asked.select("*", number(F.col("first_day")).alias("x"), level).where(
        "shiftright(x, level) % 2 = 1").select(
        group, "level", (F.expr("shiftright(x, level)") - 1).alias("block"), F.col("last_day").alias("y"), "first_day")
    upto = Window.partitionBy(group, "level", "block").orderBy("y").rangeBetween(Window.unboundedPreceding, 0)
    sums = points.unionByName(wanted, allowMissingColumns=True).withColumn("sum", F.sum("n").over(upto)).where(
        "first_day is not null")
    found = sums.groupBy(group, "first_day", F.col("y").alias("last_day")).agg(F.sum("sum").alias("touching"))
    return asked.join(found, [group, "first_day", "last_day"], "left").select(
        group, "first_day", "last_day", F.coalesce("touching", F.lit(0)).alias("touching"))
