"""The streaming daily load ends where a one-shot load ends, also across a restart."""

import os
import tempfile
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from sunledger import schemas as S
from sunledger.plans.pipeline import PageLoad, merge_facts
from sunledger.sources.store import TableStore
from sunledger.sources.tables import read_source
from sunledger.streaming.pages_stream import REJECT, DailyPageStream, read_pages_stream

COLS = ["sid", "date", "generated_kwh", "efficiency_kwh_per_kw", "exported_kwh", "peak_power", "peak_time",
        "conditions"]


def split_pages(spark, folder, parts):
    """Write the page log as `parts` files in fetch_id order, to arrive one file per batch."""
    out = tempfile.mkdtemp(prefix="sunledger-pages-")
    pages = read_source(spark, folder, "pv_pages")
    bounds = pages.approxQuantile("fetch_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    for i in range(parts):
        chunk = pages.filter((F.col("fetch_id") > edges[i]) & (F.col("fetch_id") <= edges[i + 1]))
        chunk.coalesce(1).write.parquet(os.path.join(out, f"part{i:03d}"))
    files = []
    for i in range(parts):
        d = os.path.join(out, f"part{i:03d}")
        files += [os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")]
    flat = tempfile.mkdtemp(prefix="sunledger-arrivals-")
    for i, f in enumerate(sorted(files)):
        os.link(f, os.path.join(flat, f"{i:05d}.parquet"))
    return flat


def test_stream_equals_one_shot_load_with_restart(spark, small_dir):
    arrivals = split_pages(spark, small_dir, 4)
    store = TableStore(spark, tempfile.mkdtemp(prefix="sunledger-store-"), seed=small_dir)
    checkpoint = tempfile.mkdtemp(prefix="sunledger-stream-ckpt-")
    base = store.scan_table("daily")

    # First run stops after two files; the second run resumes from the checkpoint.
    first = DailyPageStream(spark, store).run(read_pages_stream(spark, arrivals, 1), checkpoint, base,
                                              available_now=False)
    while len(first.recentProgress) < 2:
        first.awaitTermination(1)
    first.stop()
    # Made up for the test: fetches of the first batch that a cut-off attempt had written before.
    fetches = spark.read.parquet(f"{store.root}/stream_state/fetches").where("fetch_id % 2 = 0")
    fetches.write.mode("append").partitionBy("leaves", "part").parquet(f"{store.root}/stream_state/fetches")
    # Another base has no effect on a restarted stream, which keeps the one it began with.
    second = DailyPageStream(spark, store).run(read_pages_stream(spark, arrivals, 1), checkpoint, base.limit(0))
    second.awaitTermination()
    assert second.exception() is None

    streamed = Counter(tuple(r) for r in TableStore(spark, store.root).scan_table("daily").select(*COLS).collect())
    pages = read_source(spark, small_dir, "pv_pages")
    merged, rejected = merge_facts("daily", read_source(spark, small_dir, "pv_daily"),
                                   read_source(spark, small_dir, "pv_system"), PageLoad(pages))
    assert streamed == Counter(tuple(r) for r in merged.select(*COLS).collect())
    stored = TableStore(spark, store.root).scan_table("daily")
    assert stored.select("pk").distinct().count() == stored.count()

    # Every rejected row is in quarantine, and only once.
    found = Counter(tuple(r) for r in store.quarantined("daily").select(*REJECT).collect())
    assert set(found.values()) <= {1}
    assert {tuple(r) for r in rejected.select(*REJECT).collect()} <= set(found)


def page(fetch_id, system, number, rows, following=None, day=1):
    """A made-up page of a system's daily list: (day of May 2021, Wh) rows and perhaps a Next link."""
    def url(sid, p):
        return f"list.jsp?id={sid}&sid={sid}" + (f"&p={p}" if p else "")
    cells = "".join(f"<tr><td>{d:02d}/05/21</td><td>{n}kWh</td>" + "<td>-</td>" * 7 + "</tr>" for d, n in rows)
    link = "" if following is None else f"<a href='{url(*following)[len('list.jsp'):]}'>Next</a>"
    html = f"<table id='tb'><tr><td>-</td></tr><tr><td>-</td></tr>{cells}</table>{link}"
    return fetch_id, f"https://pv.example/{url(system, number)}", datetime(2021, 6, 10 + day), 200, html


def test_batches_rebuild_only_what_they_touch(spark):
    """System 3's list goes on in system 2's, a fault that ties the two together."""
    batches = [
        [page(1, 1, 0, [(1, 10)]), page(2, 2, 0, [(1, 20)]), page(3, 3, 0, [(1, 30)], (2, 5)), page(4, 9, 0, [(1, 1)])],
        [page(5, 2, 5, [(2, 21)])],                                      # completes system 3's list
        [page(6, 1, 0, [(1, 11)], (1, 1), day=2)],                       # system 1's list now lacks a page
        [page(7, 1, 1, [(2, 12)]), page(8, 2, 0, [(1, 99)], day=1)],     # and has it again; same time, later fetch
        [page(9, 2, 0, [(1, 5)], day=-5)],                               # an older fetch that arrives late
    ]
    schema = "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, html string"
    systems = spark.createDataFrame([(n, n, 1) for n in (1, 2, 3)], "pk bigint, sid bigint, country_sid bigint")
    store = TableStore(spark, tempfile.mkdtemp(prefix="sunledger-store-"))
    empty = spark.createDataFrame([], S.TABLES["daily"])
    store.publish({"system": systems, "daily": empty})
    stream = DailyPageStream(spark, store, parts=8)
    stream.base, stream.top_pk = stream._first_base(empty), 0

    def state():
        return {(r.sid, r.date.day): float(r.generated_kwh) for r in store.scan_table("daily").collect()}

    expected = [{(1, 1): 10, (2, 1): 20}, {(1, 1): 10, (2, 1): 20, (3, 1): 30, (3, 2): 21},
                {(2, 1): 20, (3, 1): 30, (3, 2): 21}, {(1, 1): 11, (1, 2): 12, (2, 1): 99, (3, 1): 30, (3, 2): 21}]
    folders = []
    for n, rows in enumerate(batches):
        stream.process(spark.createDataFrame(rows, schema), n)
        assert state() == expected[min(n, 3)], n
        folders.append(set(store.manifest()["daily"]))
    assert store.quarantined("daily").select("sid", "reason").collect() == [(9, "no_parent")]
    # The third batch touches system 1 alone, so the folders of other parts stay in place.
    assert folders[1] & folders[2]
