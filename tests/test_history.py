"""Systems over time and beside each other, against plain searches through small made-up histories."""

import datetime as dt
import itertools
import math
import random
import statistics
from decimal import Decimal

import numpy as np
import pytest

from sunledger.operators.intervals import as_of
from sunledger.operators.spelling import suggest_names
from sunledger.plans.history import best_splitting, complete_series, daily_with_specs, find_outages, yield_levels

DAILY = "pk long, sid long, date date, generated_kwh decimal(18,6), efficiency_kwh_per_kw decimal(18,6)"
START = dt.date(2025, 12, 20)


def day(n):
    return START + dt.timedelta(n)


def test_version_in_force_against_a_search(spark):
    rng = random.Random(1)
    versions = [(rng.choice([1, 1, 1, 2, None]), day(rng.randrange(300)), (i,)) for i in range(60)]
    rows = [(i, rng.choice([1, 1, 2, 3, None]), day(rng.randrange(-20, 400))) for i in range(400)]
    got = as_of(spark.createDataFrame(rows, "id int, sid long, date date"),
                spark.createDataFrame(versions, "sid long, date date, version struct<number:int>"), "sid", "date", days=30)
    expected = {i: max(((d, v) for s, d, v in versions if s == sid and sid and d <= date), default=(None, None))[1]
                for i, sid, date in rows}
    assert {r.id: r.version and tuple(r.version) for r in got.collect()} == expected


def test_daily_records_keep_the_specifications_of_their_day(spark):
    def page(size, fields=13):
        values = ["10", "250W", size, "Sun", "North", "1", "Inv", "2kW", "x", "01/01/20", "No", "20 Degrees", ""][:fields]
        return "<table>" + "".join(f'<tr><td>l</td><td><input value="{v}"></td></tr>' for v in values) + "</table>"
    url = "https://pv.example/display.jsp?sid=5"
    at = dt.datetime(2026, 1, 10, 23, 59, 59)
    pages = spark.createDataFrame([
        (1, url, dt.datetime(2026, 1, 5), 200, page("2kW")), (2, url, at, 200, page("4kW")),
        (3, url, at, 200, page("5kW")), (4, url, dt.datetime(2026, 1, 12), 500, page("9kW")),
        (5, url, dt.datetime(2026, 1, 13), 200, page("9kW", 12)), (6, url, dt.datetime(2026, 1, 20), 200, page("-"))],
        "fetch_id long, url string, fetched_at timestamp_ntz, status int, html string")
    dates = [4, 5, 9, 10, 15, 20]
    daily = spark.createDataFrame([(i, 5, dt.date(2026, 1, d), Decimal(10), None) for i, d in enumerate(dates)]
                                  + [(9, 6, dt.date(2026, 1, 9), None, None)], DAILY)
    rows = {r.pk: (r.specs_fetch_id, r.size, r.kwh_per_kw) for r in daily_with_specs(daily, pages).collect()}
    assert rows == {0: (None, None, None), 1: (1, 2000.0, 5.0), 2: (1, 2000.0, 5.0), 3: (3, 5000.0, 2.0), 4: (3, 5000.0, 2.0),
                    5: (6, None, None), 9: (None, None, None)}


def test_outages_against_every_pair(spark):
    rng = random.Random(2)
    systems = [(i, i, rng.choice([1, 1, 2, None]), f"s{i}") for i in range(25)] + [(99, 3, 2, "moved")]
    rows, pk = {}, 0
    for sid in range(28):
        for n in range(rng.randrange(5), rng.choice([8, 40, 400])):
            if rng.random() < 0.7:
                rows[sid, n] = rng.choice([None, Decimal(0), Decimal(-1), Decimal(2), Decimal(3)])
    daily = [(pk, sid, day(n), v, None) for pk, ((sid, n), v) in enumerate(rows.items(), 10)]
    daily += [(1, sid, day(n), Decimal(7), None) for sid, n in list(rows)[::9]]  # older records of the same days
    country = {sid: c for _, sid, c, _ in systems}
    out, watched = {}, {}
    for sid in {s for s, _ in rows}:
        days = [n for s, n in rows if s == sid]
        watched[sid] = set(range(min(days), max(days) + 1))
        out[sid] = {n for n in watched[sid] if not (rows.get((sid, n)) or 0) > 0}
    expected = set()
    for sid, off in out.items():
        for first in off:
            if first - 1 not in off:
                last = next(n for n in itertools.count(first) if n + 1 not in off)
                span, c = set(range(first, last + 1)), country.get(sid)
                others = [s for s in out if s != sid and c is not None and country.get(s) == c]
                counts = [sum(bool(span & of[s]) for s in others) if c is not None else None for of in (watched, out)]
                expected.add((sid, day(first), day(last), last - first + 1, c, *counts))
    got = find_outages(spark.createDataFrame(daily, DAILY), spark.createDataFrame(
        systems, "pk long, sid long, country_sid long, name string"))
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 100
    assert find_outages(got.sparkSession.createDataFrame([], DAILY), spark.createDataFrame(
        systems, "pk long, sid long, country_sid long, name string")).collect() == []


def test_splitting_equals_trying_every_one():
    rng = random.Random(3)
    for n in [1, 2, 3, 8, 9, 10] * 6:
        values = np.array([rng.choice([1.0, 1.1, 3.0, 3.2]) for _ in range(n)])
        price = 3 * np.mean(np.diff(values) ** 2) / 2 * math.log(n) if n > 1 else 0
        best = min((round(sum(((v := values[s:e]) - v.mean()) @ (v - v.mean()) + price
                              for s, e in zip((0, *cuts), (*cuts, n))), 9), len(cuts), (0, *cuts))
                   for k in range(n) for cuts in itertools.combinations(range(1, n), k))
        assert tuple(best_splitting(values)) == best[2]


def test_levels_find_planted_steps(spark):
    rng = random.Random(4)
    rows = [(n, 1, day(n), None, Decimal(str(round((4 if n < 120 else 2.5 if n < 200 else 3.5) + rng.gauss(0, 0.2), 3))))
            for n in range(300)] + [(n, 2, day(n), None, Decimal(3)) for n in range(50)] + [(7, 3, day(1), None, None)]
    found = [tuple(r)[:4] for r in yield_levels(spark.createDataFrame(rows, DAILY)).orderBy("sid", "first_day").collect()]
    assert found == [(1, day(0), day(119), 120), (1, day(120), day(199), 80), (1, day(200), day(299), 100),
                     (2, day(0), day(49), 50)]


@pytest.mark.parametrize("noise", [0.0, 1.0])
def test_missing_days_are_estimated(spark, noise):
    """Half the error of a plain mean where days matter, hardly more than its error where they don't."""
    rng = random.Random(5)
    factor = [rng.uniform(0.2, 2) if not noise else 1.0 for _ in range(40)]
    truth = {(s, n): (1 + s % 7) * factor[n] * (rng.uniform(0.1, 2) if noise else 1) for s in range(110) for n in range(40)}
    kept = {k: v for k, v in truth.items() if rng.random() < 0.9}
    rows = [(i, s, day(n), Decimal(f"{v:.6f}"), None) for i, ((s, n), v) in enumerate(kept.items())]
    got = {(r.sid, (r.date - START).days): r for r in complete_series(spark.createDataFrame(rows, DAILY)).collect()}
    spans = {s: [n for t, n in kept if t == s] for s in range(110)}
    assert set(got) == {(s, n) for s, days in spans.items() for n in range(min(days), max(days) + 1)}
    assert all(r.estimated == (k not in kept) and r.generated_kwh >= 0 for k, r in got.items())
    means = {s: statistics.mean(v for (t, _), v in kept.items() if t == s) for s in spans}
    missing = [k for k in got if k not in kept]
    own = sum(abs(float(got[k].generated_kwh) - truth[k]) for k in missing)
    assert own <= (1.1 if noise else 0.5) * sum(abs(means[k[0]] - truth[k]) for k in missing)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_against_every_pair(spark):
    rng = random.Random(7)
    def name(longest=8):
        return "".join(rng.choices("abé ", k=rng.randint(0, longest)))
    stored = [(i, rng.choice([None, "  " + name().upper(), name(), name(), name(12)])) for i in range(150)] + [(999, "x" * 3000)]
    asked = [(i, rng.choice(["system", "system", "country", "other"]), rng.choice([None, name(), name(12), name() + " "]))
             for i in range(150)] + [(500, "system", "x" * 2999 + "Y")]
    table = spark.createDataFrame(stored, "sid long, name string")
    got = suggest_names(spark.createDataFrame(asked, "request_id long, target string, name string"),
                        {"system": table, "country": table.where("sid < 40")})
    expected = set()
    for i, target, wanted in asked:
        near = sorted((d, sid, n) for sid, n in stored if n is not None and wanted is not None
                      and (target == "system" or target == "country" and sid < 40)
                      and abs(len(n.strip()) - len(wanted.strip())) < 3
                      and (d := edits(wanted.strip().lower(), n.strip().lower())) <= 2)
        first = [x for x in near if x[0] == near[0][0]]
        status = "missing" if not near else "ok" if len(first) == 1 else "ambiguous"
        expected.add((i, target, wanted, status, len(near), near[0][0] if near else None,
                      *((first[0][2], first[0][1]) if status == "ok" else (None, None))))
    assert {tuple(r) for r in got.collect()} == expected
    assert {r[3] for r in expected} == {"ok", "ambiguous", "missing"}
