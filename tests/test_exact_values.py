"""Values that must survive extraction, merging and writing unchanged, against rows written by hand."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sunledger.functions.html import decode_entities
from sunledger.operators.extract import PERIOD_CELLS
from sunledger.operators.merge import get_or_create, patch_columns
from sunledger.operators.normalize import build_weekly
from sunledger.operators.relations import attach_children
from sunledger.plans.forecast import system_history
from sunledger.schemas import SYSTEM
from sunledger.sources.store import conform


def test_references_are_decoded_once_and_all(spark):
    cases = {"Per&uacute;": "Perú", "C&ocirc;te d&#39;Ivoire": "Côte d'Ivoire", "&Eacute;ire": "Éire",
             "&#38;lt; &raquo;": "&lt; »", "&amp;lt;": "&lt;", "&#0000000000233;&#x000000000E9;": "éé",
             "&nosuch; & a&b;": "&nosuch; & a&b;", "&#99999999999999999999;": "&#99999999999999999999;",
             "&frac12;&lt": "½&lt", "": "", "plain": "plain"}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", decode_entities(F.col("t")).alias("d"))
    assert {r.t: r.d for r in df.collect()} == cases


def test_a_fraction_of_a_panel_fails_the_write(spark):
    schema = type(SYSTEM)([SYSTEM["number_of_panels"]])
    good, bad = (spark.createDataFrame([(n,)], "number_of_panels double") for n in (12.0, 12.7))
    assert conform(good, schema).first().number_of_panels == 12
    with pytest.raises(Exception, match="does not fit"):
        conform(bad, schema).collect()


def test_get_or_create_with_null_keys_and_whole_rows(spark):
    stored = spark.createDataFrame([(1, None, "a")], "pk long, sid long, name string")
    wanted = spark.createDataFrame([(None, "a"), (5, "b"), (5, "b")], "sid long, name string")
    first = get_or_create(stored, wanted, ["sid", "name"], [])
    assert sorted((r.pk, r.sid, r.name, r.created) for r in first.collect()) == [(1, None, "a", False), (2, 5, "b", True)]
    again = get_or_create(first.drop("created"), wanted, ["sid", "name"], [])
    assert not any(r.created for r in again.collect())


def test_rejected_records_keep_their_values(spark):
    target = spark.createDataFrame([(1, 10, 3, "kept")], "pk long, sid long, country_sid long, name string")
    specs = spark.createDataFrame([(11, "lost")], "sid long, name string")
    _, rejected = patch_columns(target, {"specs": (specs, ["name"])}, key="sid", required=["country_sid"])
    assert [(r.sid, r.name, r.reason) for r in rejected.collect()] == [(11, "lost", "no_parent")]


def test_children_and_histories_by_hand(spark):
    parents = spark.createDataFrame([(1, "a"), (2, "b")], "key long, name string")
    children = spark.createDataFrame([(1, 9, "y"), (1, 3, "x"), (None, 4, "z")], "key long, pk long, text string")
    rows = attach_children(parents, children, "key", "key", ["pk", "text"], "items", ["pk"]).collect()
    assert {r.name: [tuple(i) for i in r["items"]] for r in rows} == {"a": [(3, "x"), (9, "y")], "b": []}
    systems = spark.createDataFrame([(1, 7, "roof")], "pk long, sid long, name string")
    systems = conform(systems, SYSTEM)
    yearly = spark.createDataFrame([(2, 7, 2026, 5.5), (1, 7, 2025, None)], "pk long, sid long, year int, low_kwh double")
    row = system_history(systems, {"yearly": yearly}).first()
    assert row.name == "roof" and [(y.year, y.low_kwh) for y in row.yearly] == [(2025, None), (2026, 5.5)]


def test_records_are_typed_in_methods_that_the_jvm_compiles(spark):
    """The JVM only interprets methods of more than 8,000 bytes."""
    cells = F.split(F.concat(F.col("id").cast("string"), F.lit("|1kWh")), "[|]")
    rows = spark.range(3).select(cells.alias("cells")).select(
        F.lit(True).alias("complete"), F.lit("w").alias("grain"), F.lit(1).alias("sid"), F.lit("u").alias("url"),
        F.lit(0).alias("page_no"), F.lit(0).alias("row_pos"), F.lit(0).alias("fetched_at"),
        *[F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(PERIOD_CELLS)])
    plan = build_weekly(rows)._jdf.queryExecution().executedPlan()
    stages = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package").codegenStringSeq(plan)
    assert max([stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())], default=0) <= 8000
