"""Hourly fetch counts: the same for any split into batches and across a restart; every late fetch is reported."""

import datetime as dt
import random
from collections import Counter

import pytest

from sunledger import schemas as S
from sunledger.session import scratch_path
from sunledger.streaming.fetch_health import FetchHealth, late_fetches
from sunledger.streaming.pages_stream import read_pages_stream


@pytest.mark.parametrize("sizes", [[600], [1, 250, 49, 300]])
def test_counts_don_t_depend_on_batches(spark, sizes):
    rng = random.Random(1)
    rows = [(i * 9000, "u", dt.datetime(2026, 3, 1) + dt.timedelta(minutes=9 * i - rng.choice([0] * 9 + [61, 60, 500])),
             rng.choice([200, 200, 404]), "") for i in range(600)]
    newest, late, hours = None, set(), {}
    for number, _, at, status, _ in rows:
        is_late = newest is not None and at < newest - dt.timedelta(hours=1)
        late |= {number} if is_late else set()
        hours.setdefault(at.replace(minute=0), Counter()).update(fetches=1, failed=status != 200, late=is_late)
        newest = max(at, newest or at)
    pages, health = scratch_path(spark, "pages"), FetchHealth(spark, scratch_path(spark, "health"))
    checkpoint, done = scratch_path(spark, "checkpoint"), 0
    for size in sizes:  # the stream stops after each batch and starts again
        spark.createDataFrame(rows[done:done + size], S.PAGES).coalesce(1).write.mode("append").parquet(pages)
        done += size
        health.run(read_pages_stream(spark, pages), checkpoint).awaitTermination()
    expected = {(h, c["fetches"], c["failed"], c["late"]) for h, c in hours.items()}
    assert {tuple(r) for r in health.hours().collect()} == expected
    assert sorted(r.fetch_id for r in health.late_fetches().collect()) == sorted(late) and late
    # A batch that comes again after a stop changes nothing.
    health.process(spark.createDataFrame(rows[done - sizes[-1]:], S.PAGES), len(sizes) - 1)
    assert {tuple(r) for r in health.hours().collect()} == expected
    assert sorted(r.fetch_id for r in health.late_fetches().collect()) == sorted(late)


def test_late_fetches_of_a_page_log(spark):
    at = [dt.datetime(2026, 3, 1, h) for h in (5, 9, 7, 8, 3)]
    folder = scratch_path(spark, "pages")
    spark.createDataFrame([(i, f"u{i}", t, 404, None) for i, t in enumerate(at)], S.PAGES).write.parquet(
        f"{folder}/pv_pages.parquet")
    assert {tuple(r) for r in late_fetches(spark, folder).collect()} == {(2, "u2", at[2], at[1]), (4, "u4", at[4], at[1])}
