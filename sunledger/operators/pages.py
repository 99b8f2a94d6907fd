"""The fetch log reduced to the current copy of each page."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.urls import ENDPOINT_KINDS, page_kind


def successful_fetches(pages: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Fetches with status 200, of some page kinds if `kinds` is given."""
    ok = pages.filter(F.col("status") == 200)
    if kinds is not None:
        endpoints = [ep for ep, k in ENDPOINT_KINDS if k in kinds]
        if "other" not in kinds and endpoints:
            ok = ok.filter(reduce(or_, [F.col("url").contains(ep) for ep in endpoints]))
        ok = ok.filter(page_kind(F.col("url")).isin(kinds))
    return ok


def latest_fetches(fetches: DataFrame, payload: list[str]) -> DataFrame:
    """One row per url with the `payload` of its latest fetch: greatest fetched_at, then greatest fetch_id."""
    best = fetches.groupBy("url").agg(
        F.max_by(F.struct(*payload), F.struct("fetched_at", "fetch_id")).alias("_best")
    )
    cols = [F.col("url")] + [F.col(f"_best.{c}").alias(c) for c in payload]
    return best.select(*cols, page_kind(F.col("url")).alias("kind"))


def latest_pages(pages: DataFrame, kinds: list[str] | None = None, with_html: bool = True,
                 derived: dict | None = None) -> DataFrame:
    """Latest successful fetch of every url: greatest fetched_at, then greatest fetch_id.

    Non-200 fetches never count. `derived` maps output names to column
    expressions over a fetch (url, html, ...); they are evaluated on every fetch
    before the shuffle, so only their (small) values travel with the winner when
    `with_html=False`. `kinds` limits the result to some page kinds; the
    limit is applied before the shuffle (kind depends only on the url), and a cheap
    substring test on the endpoint reaches the Parquet scan as a pushed filter.

    The reduction is a `max_by` aggregate keyed on url. Its partial (map-side)
    step collapses repeated fetches of one url inside every input partition, so a
    url fetched thousands of times (a re-crawled system) sends at most one row per
    map task through the shuffle instead of all of them to one reducer.
    """
    ok = successful_fetches(pages, kinds)
    derived = derived or {}
    if derived:
        ok = ok.select("*", *[expr.alias(name) for name, expr in derived.items()])
    return latest_fetches(ok, ["fetch_id", "fetched_at"] + (["html"] if with_html else []) + list(derived))
