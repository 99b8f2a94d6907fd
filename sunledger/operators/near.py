"""Systems compared with those that lie near them on the globe."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
DAYS = 256  # days that are compared together: few large groups cost less than many small ones
MISSING = np.iinfo("int64").max


def neighbour_middles(values: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """(sid, date, value, neighbours, low_middle, high_middle) of every value with another within `radius_km` that day.

    `values` has one whole number per (sid, date), `places` one row per sid. The two middle
    values of the others are equal if their number is odd.

    Places are points on a sphere of radius 1, dealt to cubes that know neither a date line
    nor poles. A value goes to the cube it lies in and to those that it can reach. Neighbours
    are compared as arrays inside a task, so no row is ever made for a pair.
    """
    reach = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)
    side = max(4 * reach, 1e-6)
    edge = reach * (1 + 1e-9) + 1e-12
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = places.where("latitude is not null and longitude is not null").select(
        "sid", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    home = F.lit(True)
    for axis in ("x", "y", "z"):
        cubes = [F.floor((F.col(axis) + shift) / side).cast("int") for shift in (-edge, edge)]
        placed = placed.withColumn(f"c{axis}", F.explode(F.sequence(*cubes)))
        home &= F.col(f"c{axis}") == F.floor(F.col(axis) / side)
    dated = values.select("sid", F.unix_date("date").alias("day"), "value")
    near = dated.join(placed.withColumn("home", home), "sid").groupBy(
        "cx", "cy", "cz", F.floor(F.col("day") / DAYS)).applyInPandas(
        _middles(reach), "sid bigint, day int, value bigint, neighbours bigint, low_middle bigint, high_middle bigint")
    return near.select("sid", F.date_from_unix_date("day").alias("date"), "value", "neighbours", "low_middle", "high_middle")


def _middles(reach: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        system, sids = pd.factorize(rows["sid"])
        day, days = pd.factorize(rows["day"])
        table = np.full((len(sids), len(days)), MISSING)
        table[system, day] = rows["value"]
        first = np.unique(system, return_index=True)[1]
        points, home = rows[["x", "y", "z"]].to_numpy()[first], rows["home"].to_numpy()[first]
        found = []
        for i in np.flatnonzero(home):
            near = ((points - points[i]) ** 2).sum(axis=1) <= reach * reach
            near[i] = False
            own = np.flatnonzero(table[i] != MISSING)
            others = np.sort(table[np.ix_(np.flatnonzero(near), own)], axis=0)
            count = (others != MISSING).sum(axis=0)
            some = np.flatnonzero(count)
            if len(some):
                n = count[some]
                found.append((np.full(len(some), i), own[some], n, others[(n - 1) // 2, some], others[n // 2, some]))
        i, d, n, low, high = np.concatenate(found, axis=1) if found else np.empty((5, 0), "int64")
        return pd.DataFrame({"sid": sids[i], "day": days[d], "value": table[i, d], "neighbours": n,
                             "low_middle": low, "high_middle": high})
    return compare
