"""Checks of loaded data, versions, CSV by country and yield estimates, against rows written by hand or brute force."""

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

import pytest
from sunledger.operators.merge import append_versions
from sunledger.plans.monitoring import compare_periods, underperforming_days
from sunledger.plans.yields import estimate_yields


def test_periods_against_their_days(spark):
    days = [(1, dt.date(2025, 12, 29) + dt.timedelta(i), Decimal(2)) for i in range(7)]  # ISO week 1 of 2026
    days += [(2, dt.date(2026, 2, i + 1), Decimal(1)) for i in range(28)] + [(3, dt.date(2026, 2, 1), None)]
    daily = spark.createDataFrame(days, "sid long, date date, generated_kwh decimal(18,6)")
    kind = "sid long, year int, {} int, url string, generated_kwh decimal(18,6)"
    weekly = spark.createDataFrame([(1, 2026, 1, "u", Decimal("14.1")), (2, 2026, 5, None, Decimal(1)),
                                    (1, 2026, 60, "u", Decimal(1))], kind.format("week"))
    monthly = spark.createDataFrame([(2, 2026, 2, "m", Decimal(30)), (3, 2026, 2, "m", Decimal(3)),
                                     (2, 2026, 13, "m", None)], kind.format("month"))
    rows = {(r.grain, r.sid, r.period): (r.url, r.days, r.daily_kwh, r.disagrees)
            for r in compare_periods(daily, weekly, monthly).collect()}
    assert rows == {("w", 1, 1): ("u", 7, 14, False), ("w", 2, 5): (None, 1, 1, None), ("w", 1, 60): ("u", 0, None, None),
                    ("m", 2, 2): ("m", 28, 28, True), ("m", 3, 2): ("m", 0, None, None), ("m", 2, 13): ("m", 0, None, None)}


@pytest.mark.parametrize("radius", [100.0, 3000.0])
def test_low_days_against_every_pair(spark, radius):
    draw = random.Random(5)
    places = [(draw.uniform(-1, 1) + 60, draw.uniform(-2, 2)) for _ in range(25)]
    places += [(draw.uniform(-1, 1), 180 + draw.uniform(-1, 1)) for _ in range(15)]
    places += [(draw.uniform(89, 90), draw.uniform(-180, 180)) for _ in range(15)] + [(None, 0.0), (0.0, None)]
    places = [(a, b - 360 if b is not None and b > 180 else b) for a, b in places]
    systems = [(i, i, a, b) for i, (a, b) in enumerate(places)]
    day = dt.date(2026, 5, 1)
    values = {i: Decimal(draw.randrange(9_000_000)) / 1_000_000 for i in range(len(places)) if i % 5}

    def apart(p, q):
        (a, b), (c, d) = ([math.radians(x) for x in p], [math.radians(x) for x in q])
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    expected = {}
    for i, own in values.items():
        near = [v for j, v in values.items() if j != i and None not in places[i] + places[j]
                and apart(places[i], places[j]) <= radius]
        if near:
            middle = statistics.median(near)
            expected[i] = (len(near), middle, own < middle / 2)
    daily = spark.createDataFrame([(i, day, values.get(i)) for i in range(len(places))],
                                  "sid long, date date, efficiency_kwh_per_kw decimal(18,6)")
    found = underperforming_days(daily, spark.createDataFrame(
        systems, "pk long, sid long, latitude double, longitude double"), radius)
    assert {r.sid: (r.neighbours, r.neighbour_median, r.low) for r in found.collect()} == expected


def test_systems_in_one_place_make_no_rows_for_pairs(spark):
    count, days = 200, [dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 9, 1)]
    systems = spark.createDataFrame([(i, i, 50.0, 8.0) for i in range(count)], "pk long, sid long, latitude double, longitude double")
    daily = spark.createDataFrame([(i, d, Decimal(i)) for i in range(count) for d in days],
                                  "sid long, date date, efficiency_kwh_per_kw decimal(18,6)")

    def most_rows(plan):
        own = plan.metrics().get("numOutputRows")
        below = plan.children()
        return max([own.get().value() if own.isDefined() else 0, *[most_rows(below.apply(i)) for i in range(below.size())]])

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = underperforming_days(daily, systems)
        rows = {(r.sid, r.date): (r.neighbours, r.neighbour_median, r.low) for r in found.collect()}
        most = most_rows(found._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert rows == {(i, d): (count - 1, 100 if i < 100 else 99, i < 50) for i in range(count) for d in days}
    assert 0 < most <= 8 * count * len(days)


def test_versions_stand_beside_each_other(spark):
    kind = "pk long, sid long, note string"
    stored = spark.createDataFrame([(1, 7, "a"), (2, 7, "a"), (5, 7, None)], kind)
    batch = spark.createDataFrame([(7, "a"), (7, "A"), (7, "A"), (7, None), (8, None)], "sid long, note string")
    out = append_versions(stored, batch)
    assert sorted((r.pk, r.sid, r.note or "", r.created) for r in out.collect()) == [
        (1, 7, "a", False), (2, 7, "a", False), (5, 7, "", False), (6, 7, "A", True), (7, 8, "", True)]
    assert append_versions(out.drop("created"), batch).where("created").isEmpty()


@pytest.mark.parametrize("rule", ["tilt", "orientation", "chance"])
def test_estimates_follow_the_specifications(spark, rule):
    draw = random.Random(3)
    sides = ["North", "East", "South", "West", None]
    systems, daily = [], []
    for i in range(520):
        tilt, side = draw.choice([None, *map(float, range(0, 90, 10))]), draw.choice(sides)
        systems.append((i, i, tilt, side, draw.uniform(-60, 60), draw.uniform(-180, 180), None,
                        draw.choice([None, 3000.0, 8000.0])))
        value = {"tilt": 4 - abs((tilt or 0) - 30) / 20, "orientation": 1 + sides.index(side), "chance": draw.uniform(0, 5)}
        daily.append((i, i, dt.date(2026, 1, 1), Decimal(str(round(value[rule], 6)))))
    out = estimate_yields(
        spark.createDataFrame(systems, "pk long, sid long, tilt double, orientation string, latitude double, "
                                       "longitude double, shading string, size double"),
        spark.createDataFrame(daily, "pk long, sid long, date date, efficiency_kwh_per_kw decimal(18,6)")).collect()
    mean = statistics.mean(r.actual_yield for r in out)
    error = sum(abs(r.actual_yield - r.predicted_yield) for r in out)
    assert len(out) == 520
    assert error <= (1.05 if rule == "chance" else 0.5) * sum(abs(r.actual_yield - mean) for r in out)
