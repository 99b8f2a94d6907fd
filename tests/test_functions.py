"""Edge cases of the column expressions, on small rows built here (values are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sunledger.functions import calendar as C
from sunledger.functions import html as H
from sunledger.functions import units as U
from sunledger.functions.urls import has_param, int_param, page_kind


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,kwh,legacy", [
    ("1,234.5kWh", Decimal("1234.5"), Decimal("1234.5")),
    ("1.5MWh", Decimal("1500"), Decimal("1500")),
    ("850Wh", Decimal("0.85"), Decimal("8.5")),
    ("1,060,634Wh", Decimal("1060.634"), Decimal("10606.34")),
    (" 316.613kWh\t", Decimal("316.613"), Decimal("316.613")),
    ("-", None, None),
    ("5kwh", None, None),
    ("1GWh", None, None),
    ("", None, None),
    (None, None, None),
])
def test_energy(spark, text, kwh, legacy):
    assert one(spark, text, U.energy_kwh) == kwh
    assert one(spark, text, lambda c: U.energy_kwh(c, legacy=True)) == legacy


@pytest.mark.parametrize("text,value,legacy", [
    ("4.2KWH/KW", Decimal("4.2"), Decimal("4.2")),
    ("900Wh/kW", Decimal("0.9"), Decimal("9")),
    ("3,295Wh/kW", Decimal("3.295"), Decimal("32.95")),
    ("2kWh", None, None),
])
def test_efficiency(spark, text, value, legacy):
    assert one(spark, text, U.efficiency_kwh_per_kw) == value
    assert one(spark, text, lambda c: U.efficiency_kwh_per_kw(c, legacy=True)) == legacy


@pytest.mark.parametrize("text,watts", [
    ("250W", 250.0), ("5kW", 5000.0), ("1.5MW", 1500000.0), ("13.23kW", 13230.0),
    ("2mW", 2000000.0), ("1,200 W", 1200.0), ("5 kWh", None), ("-", None), (None, None),
])
def test_power(spark, text, watts):
    assert one(spark, text, U.power_watts) == watts


@pytest.mark.parametrize("text,value", [("22.5 Degrees", 22.5), ("46 Degrees", 46.0), ("flat", None)])
def test_tilt(spark, text, value):
    assert one(spark, text, U.leading_number) == value


@pytest.mark.parametrize("label,date", [
    ("5/3/23", dt.date(2023, 3, 5)), ("05/03/23", dt.date(2023, 3, 5)),
    ("01/01/69", dt.date(1969, 1, 1)), ("31/12/68", dt.date(2068, 12, 31)),
    ("31/02/23", None), ("05/03/2023", None), ("Total", None), (None, None),
])
def test_day_date(spark, label, date):
    assert one(spark, label, C.day_date) == date


@pytest.mark.parametrize("label,time", [
    ("1:05PM", "13:05:00"), ("1:5PM", "13:05:00"), ("12:00AM", "00:00:00"), ("12:30pm", "12:30:00"),
    ("1:05 PM", None), ("13:05PM", None), ("-", None),
])
def test_peak_time(spark, label, time):
    assert one(spark, label, C.peak_time) == time


@pytest.mark.parametrize("label,key", [
    ("2023-05", (2023, 5)), ("2020-01", (2020, 2)), ("2019-52", (2020, 1)),
    ("2020-52", (2020, 53)), ("2021-00", (2020, 53)), ("2024-00", (2024, 1)),
    ("2024-53", (2025, 1)), ("2024-54", None), ("24-05", None), ("2025-52", (2026, 1)),
    ("2026-00", (2026, 1)),
])
def test_week(spark, label, key):
    def both(c):
        m = C.week_monday(c)
        return F.when(m.isNotNull(), F.struct(C.iso_year(m), C.iso_week(m)))
    got = one(spark, label, both)
    assert (tuple(got) if got is not None else None) == key


@pytest.mark.parametrize("label,key", [
    ("Jan 23", (2023, 1)), ("Jan 99", (2099, 1)), ("nov 26", (2026, 11)),
    ("Jan 2023", None), ("Total", None), ("Foo 23", None),
])
def test_month(spark, label, key):
    def both(c):
        y, m = C.month_label(c)
        return F.when(y.isNotNull(), F.struct(y, m))
    got = one(spark, label, both)
    assert (tuple(got) if got is not None else None) == key


def test_entities_decode_amp_last(spark):
    assert one(spark, "a&amp;lt;b &lt;c&gt; &#233;&#x263A; &raquo;", H.decode_entities) == "a&lt;b <c> é☺ »"


def test_cell_texts_first_text_node(spark):
    # A made-up row with a nested tag, a <br>, an empty cell and padding.
    row = '<tr><td><a href="#">05/03/23</a></td><td>1,234Wh<br>x</td><td></td><td>  Fine\t</td></tr>'
    assert one(spark, row, H.cell_texts) == ["05/03/23", "1,234Wh", None, "Fine"]


def test_next_anchor_is_case_sensitive(spark):
    page = '<a href="?p=9">next</a><p><a href="?id=1&amp;p=2">Next &raquo;</a></p>'
    href = one(spark, page, lambda c: H.href_of(H.first_anchor_with_text(c, "Next")))
    assert href == "?id=1&p=2"


def test_url_helpers(spark):
    url = "https://pv.example/aggregate.jsp?id=3&sid=7&t=w&p=2"
    assert one(spark, url, page_kind) == "period"
    assert one(spark, url, lambda c: int_param(c, "id")) == 3
    assert one(spark, "https://pv.example/list.jsp?sid=7", lambda c: int_param(c, "id")) is None
    assert one(spark, url, lambda c: has_param(c, "p")) is True
    assert one(spark, "https://pv.example/x.jsp?pp=1", lambda c: has_param(c, "p")) is False


def test_any_number_of_tags_in_a_cell(spark):
    row = "<tr><td>" + "<i>" * 100_000 + "deep</td><td>next</td></tr>"
    assert one(spark, row, lambda c: H.cell_text(H.cells_of(c), 1)) == "deep"
    assert one(spark, row, H.cell_texts) == ["deep", "next"]


@pytest.mark.parametrize("tag,value", [
    ('<a href="?a=1">', "?a=1"), ("<a href='?a=1'>", "?a=1"), ("<a href=?a=1>", "?a=1"), ('<a href="">', ""),
    ('<a href="?a=1>', '"?a=1'), ('<a href=">', '"'), ("<a name=x>", None), (None, None),
])
def test_attribute_in_any_quoting_style(spark, tag, value):
    assert one(spark, tag, lambda c: H.attr_value(c, H.HREF_ATTR)) == value
