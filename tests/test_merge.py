"""Merge laws: idempotence, stable keys, absent versus NULL, and get-or-create."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunledger.operators import merge as M

SYSTEM_COLS = "pk bigint, sid bigint, country_sid bigint, id bigint, name string, latitude double"


def test_upsert_is_idempotent_and_keeps_pks(spark):
    target = spark.createDataFrame(
        [(1, 10, dt.date(2026, 1, 1), 5.0), (2, 10, dt.date(2026, 1, 1), 6.0), (3, 11, dt.date(2026, 1, 2), 7.0)],
        "pk bigint, sid bigint, date date, v double",
    )
    at = dt.datetime(2026, 6, 1)
    batch = spark.createDataFrame(
        [(10, dt.date(2026, 1, 1), 1.0, at, 0, 1), (10, dt.date(2026, 1, 1), 2.0, at, 1, 0),
         (12, dt.date(2026, 1, 3), None, at, 0, 0), (9, dt.date(2026, 1, 3), 4.0, at, 0, 0)],
        "sid bigint, date date, v double, fetched_at timestamp_ntz, page_no int, row_pos int",
    )
    first = M.upsert_by_key(target, batch, ["sid", "date"], ["v"])
    rows = {r.pk: (r.sid, r.v, r.action) for r in first.collect()}
    assert rows[1] == (10, 2.0, "updated") and rows[2] == (10, 2.0, "updated")
    assert rows[3] == (11, 7.0, "kept")
    assert rows[4] == (9, 4.0, "created") and rows[5] == (12, None, "created")
    second = M.upsert_by_key(first.drop("action"), batch, ["sid", "date"], ["v"])
    again = {r.pk: (r.sid, r.v) for r in second.collect()}
    assert again == {k: v[:2] for k, v in rows.items()}
    assert second.filter(F.col("action") == "created").count() == 0


def test_new_keys_do_not_depend_on_partitioning(spark):
    keys = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("sid")).distinct()
    one = {r.sid: r.pk for r in M.assign_new_pks(keys.repartition(1), ["sid"], 100).collect()}
    many = {r.sid: r.pk for r in M.assign_new_pks(keys.repartition(13), ["sid"], 100).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(101, 101 + len(one)))
    assert [one[s] for s in sorted(one)] == sorted(one.values())


def test_patch_absent_keeps_present_null_overwrites(spark):
    target = spark.createDataFrame([(1, 7, 0, 70, "Roof", 1.5), (2, 8, 0, 80, "Barn", 2.5)], SYSTEM_COLS)
    at = dt.datetime(2026, 6, 1)
    listing = spark.createDataFrame(
        [(7, 3, None, "Roof A", at), (9, 3, 90, "New", at), (10, None, None, "Orphan", at)],
        "sid bigint, country_sid bigint, id bigint, name string, fetched_at timestamp_ntz",
    )
    location = spark.createDataFrame([(8, None, at)], "sid bigint, latitude double, fetched_at timestamp_ntz")
    result, rejected = M.patch_columns(
        target, {"listing": (listing, ["country_sid", "name", "id"]), "location": (location, ["latitude"])},
        optional={"listing": ["id"]}, required=["country_sid"],
    )
    rows = {r.sid: r for r in result.collect()}
    assert (rows[7].country_sid, rows[7].id, rows[7].name, rows[7].latitude, rows[7].action) == (3, 70, "Roof A", 1.5, "updated")
    assert (rows[8].latitude, rows[8].name, rows[8].action) == (None, "Barn", "updated")
    assert (rows[9].pk, rows[9].id, rows[9].action) == (3, 90, "created")
    assert 10 not in rows
    assert [(r.sid, r.reason) for r in rejected.collect()] == [(10, "no_parent")]


def test_get_or_create(spark):
    target = spark.createDataFrame([(1, 5, "a")], "pk bigint, sid bigint, name string")
    wanted = spark.createDataFrame([(5, "b"), (6, "c"), (6, "c")], "sid bigint, name string")
    rows = {r.sid: (r.pk, r.name, r.created) for r in M.get_or_create(target, wanted, ["sid"], ["name"]).collect()}
    assert rows == {5: (1, "a", False), 6: (2, "c", True)}
    doubled = target.unionByName(target)
    with pytest.raises(ValueError):
        M.get_or_create(doubled, wanted, ["sid"], ["name"])


def test_surrogate_keys_and_dedupe(spark):
    existing = spark.createDataFrame([(4, 1), (2, 1), (3, 5)], "pk bigint, sid bigint")
    found = spark.createDataFrame([(5,), (9,), (7,), (9,), (None,)], "sid bigint")
    got = {r.sid: (r.pk, r.is_new) for r in M.assign_surrogate_keys(existing, found).collect()}
    assert got == {1: (2, False), 5: (3, False), 7: (5, True), 9: (6, True)}
    facts = spark.createDataFrame([(1, None, 1.0), (2, None, 2.0), (3, 4, 3.0)], "pk bigint, sid bigint, v double")
    deduped = {(r.sid, r.pk, r.duplicates) for r in M.dedupe_by_key(facts, ["sid"]).collect()}
    assert deduped == {(None, 2, 1), (4, 3, 0)}


def test_validate_rows_reasons_in_order(spark):
    from sunledger.operators.lookup import validate_rows

    # Made-up batch rows: a NULL key, a NULL date, an unknown system and a real key 0.
    batch = spark.createDataFrame(
        [(1, None, None), (2, 5, None), (3, 9, dt.date(2026, 1, 1)), (4, 0, dt.date(2026, 1, 1))],
        "row_pos int, sid bigint, date date",
    )
    parent = spark.createDataFrame([(0,), (5,), (None,)], "sid bigint")
    got = {r.row_pos: (r.reason, r.accepted) for r in validate_rows(batch, parent, ["date"]).collect()}
    assert got == {1: ("missing_sid", False), 2: ("missing_required", False), 3: ("no_parent", False),
                   4: (None, True)}
