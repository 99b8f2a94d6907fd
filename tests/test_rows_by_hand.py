"""Filters, lookups, requests and page extraction on small made-up rows, with every expected row written out."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from sunledger import schemas as S
from sunledger.operators import extract as X
from sunledger.operators.lookup import filter_compare, filter_equal, lookup_by_pk, resolve_names
from sunledger.operators.normalize import build_yearly
from sunledger.operators.relations import attach_parent
from sunledger.plans.pipeline import PageLoad, ingest_all, preview_load
from sunledger.sources.store import TableStore

AT = dt.datetime(2026, 1, 2)


def tuples(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def fetched(spark, kind, *pages):
    return spark.createDataFrame([(url, html, kind, AT) for url, html in pages],
                                 "url string, html string, kind string, fetched_at timestamp_ntz")


def test_filters(spark):
    table = spark.createDataFrame([(1, 5, "a"), (2, 5, None), (3, None, "a"), (4, 7, "b")], "pk int, n int, t string")
    assert tuples(filter_equal(table, n=5, t=None), "pk") == [(2,)]
    assert tuples(filter_equal(table, t="a"), "pk") == [(1,), (3,)]
    assert filter_equal(table).count() == 4
    assert tuples(filter_compare(table, "n", ge=5, lt=7), "pk") == [(1,), (2,)]
    assert tuples(filter_compare(table, "n", ne=5), "pk") == [(4,)]
    assert tuples(filter_compare(table, "n", eq=None), "pk") == [(3,)]
    assert tuples(filter_compare(table, "n", ne=None, gt=5), "pk") == [(4,)]
    assert tuples(filter_compare(table, "pk", le=2), "pk") == [(1,), (2,)]
    for wrong in (lambda: filter_equal(table, x=1), lambda: filter_compare(table, "n", near=1),
                  lambda: filter_compare(table, "n", lt=None)):
        with pytest.raises(ValueError):
            wrong()


def test_lookups(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "pk int, t string")
    keys = spark.createDataFrame([(2,), (2,), (None,), (9,)], "pk int")
    assert tuples(lookup_by_pk(table, keys), "t") == [("b",), ("c",)]
    countries = spark.createDataFrame([(3, "Chile"), (4, "Peru"), (5, "Peru"), (6, None)], "sid long, name string")
    systems = spark.createDataFrame([(70, 7, "Roof"), (None, 8, "Barn")], "sid long, id long, name string")
    asked = [(1, "country", "Chile"), (2, "country", "Peru"), (3, "country", "chile"), (4, "country", None),
             (5, "system", "Roof"), (6, "system", "Barn"), (7, "system", "Chile"), (8, "town", "Chile")]
    got = resolve_names(spark.createDataFrame(asked, "request_id int, target string, name string"),
                        {"country": countries, "system": systems})
    assert tuples(got, "request_id", "status", "sid", "matches") == [
        (1, "ok", 3, 1), (2, "ambiguous", None, 2), (3, "missing", None, 0), (4, "missing", None, 0), (5, "ok", 70, 1),
        (6, "ok", 8, 1), (7, "missing", None, 0), (8, "missing", None, 0)]


def test_parents(spark):
    children = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "pk int, sid int")
    parents = spark.createDataFrame([(10, "a"), (12, "b"), (None, "c")], "key int, name string")
    assert tuples(attach_parent(children, parents, "sid", "key", {"name": "parent"})) == [
        (1, 10, "a"), (2, 11, None), (3, None, None)]


def ranking(*rows):
    return "<table>" + "".join(f'<tr class="{c}"><td>1</td><td><a href="{href}">{name}</a></td><td>x</td><td>{country}</td></tr>'
                               for c, href, name, country in rows) + "</table>"


def test_countries_and_listed_systems(spark):
    site = "https://pv.example/ladder.jsp?f=1&country="
    listed = ranking(("e2", "list.jsp?id=4&amp;sid=40", " Caf&eacute; ", " CHILE "), ("o2", "list.jsp?sid=41", "B", "Chile"),
                     ("e2", "list.jsp?id=5", "no key", "Chile"), ("x", "list.jsp?id=6&sid=60", "other row", "Chile"),
                     ("o2", "list.jsp?sid=42&amp;id=7", "C", "Peru"))
    pages = fetched(spark, "ranking", (site + "3", listed), (site + "3&p=1", ranking(("e2", "", "", "Second page"))),
                    (site + "8", ranking(("o2", "", "", ""))), (site + "9", "<table></table>"))
    assert tuples(X.extract_countries(pages)) == [(3, "CHILE"), (8, "country_8")]
    chains = spark.createDataFrame([(site + "3", "ranking", True, 1, 3), (site + "8", "ranking", False, 1, 8)],
                                   "url string, kind string, complete boolean, page_no int, country_sid long")
    names = spark.createDataFrame([(3, "Chile"), (8, "")], "sid long, name string")
    assert tuples(X.extract_systems(pages, chains, names), "country_sid", "sid", "id", "name") == [
        (3, 40, 4, "Café"), (3, 41, None, "B")]


def test_specifications_and_locations(spark):
    def form(n):
        return "<table>" + "".join(f"<tr><td>label</td><td><input value='v{i}'></td></tr>" for i in range(n)) + "</table>"
    specs = fetched(spark, "specs", ("https://pv.example/display.jsp?sid=1", form(13)),
                    ("https://pv.example/display.jsp?sid=2", form(12)), ("https://pv.example/display.jsp?sid=3", "<table>" + form(13)))
    rows = tuples(X.extract_system_specs(specs), "sid", *X.SPEC_FIELDS)
    assert rows[0] == (1, *(f"v{i}" for i in range(13))) and [r[0] for r in rows] == [1, 3]
    script = "<script>var mymap = L.map('m', {center: [%s], zoom: 9});</script>"
    maps = fetched(spark, "map", ("u?sid=1", "<script>center: [9, 9]</script>" + script % "-12.5, 130"),
                   ("u?sid=2", script % ""), ("u?sid=3", "no map"), ("u?sid=4", script % ".5 , +7."))
    assert tuples(X.extract_system_locations(maps), "sid", "latitude", "longitude") == [(1, -12.5, 130.0), (4, 0.5, 7.0)]


def test_yearly_labels(spark):
    labels = [("2025", "y", True), ("25", "y", True), ("Total", "y", True), ("2024", "m", True), ("2023", "y", False)]
    rows = [("u", 1, p, "1.5MWh", "2.5kWh/kW", "-", "", "", "", "", "", g, c, AT, 1, i) for i, (p, g, c) in enumerate(labels)]
    table = spark.createDataFrame(rows, "url string, sid long, " + ", ".join(f"{c} string" for c in X.PERIOD_CELLS)
                                  + ", grain string, complete boolean, fetched_at timestamp_ntz, page_no int, row_pos int")
    assert tuples(build_yearly(table), "sid", "year", "generated_kwh", "exported_kwh") == [(1, 2025, Decimal(1500), None)]


def test_preview_names_each_change_and_nothing_after_the_load(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="sunledger-store-"), seed=small_dir)
    system = store.scan_table("system").where("sid = 777").first()
    page = "<script>var mymap = L.map('m', {center: [1.25, -2.5], zoom: 9});</script>"
    pages = spark.createDataFrame([(1, "https://pv.example/listmap.jsp?sid=777", AT, 200, page)], S.PAGES)

    def preview():
        return tuples(preview_load(store, PageLoad(pages, materialize=True)))

    def text(x):
        return None if x is None else str(x)
    assert preview() == [("system", system.pk, 777, "latitude", text(system.latitude), "1.25"),
                         ("system", system.pk, 777, "longitude", text(system.longitude), "-2.5")]
    ingest_all(store, PageLoad(pages, materialize=True)).collect()
    assert preview() == []
