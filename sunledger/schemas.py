"""Declared schemas of the stored tables and of the fetched page log."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEC = DecimalType(18, 6)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


PAGES = _schema(
    ("fetch_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("html", StringType()),
)

COUNTRY = _schema(("pk", LongType()), ("sid", LongType()), ("name", StringType()))

SYSTEM = _schema(
    ("pk", LongType()),
    ("sid", LongType()),
    ("country_sid", LongType()),
    ("id", LongType()),
    ("name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("number_of_panels", IntegerType()),
    ("panel_max_power", DoubleType()),
    ("size", DoubleType()),
    ("panel_brand", StringType()),
    ("orientation", StringType()),
    ("number_of_inverters", IntegerType()),
    ("inverter_brand", StringType()),
    ("inverter_size", DoubleType()),
    ("post_code", StringType()),
    ("installation_date", StringType()),
    ("shading", StringType()),
    ("tilt", DoubleType()),
    ("comments", StringType()),
)

DAILY_MEASURES = [
    ("generated_kwh", DEC),
    ("efficiency_kwh_per_kw", DEC),
    ("exported_kwh", DEC),
    ("peak_power", StringType()),
    ("peak_time", StringType()),
    ("conditions", StringType()),
]

PERIOD_MEASURES = [
    ("generated_kwh", DEC),
    ("efficiency_kwh_per_kw", DEC),
    ("exported_kwh", DEC),
    ("fit_credit", StringType()),
    ("low_kwh", DEC),
    ("high_kwh", DEC),
    ("average_kwh", DEC),
]

DAILY = _schema(("pk", LongType()), ("sid", LongType()), ("date", DateType()), *DAILY_MEASURES)
WEEKLY = _schema(("pk", LongType()), ("sid", LongType()), ("year", IntegerType()),
                 ("week", IntegerType()), *PERIOD_MEASURES)
MONTHLY = _schema(("pk", LongType()), ("sid", LongType()), ("year", IntegerType()),
                  ("month", IntegerType()), *PERIOD_MEASURES)
YEARLY = _schema(("pk", LongType()), ("sid", LongType()), ("year", IntegerType()), *PERIOD_MEASURES)

COUNTRY_LINES = _schema(("line_no", LongType()), ("line", StringType()))
NAME_REQUESTS = _schema(("request_id", LongType()), ("target", StringType()), ("name", StringType()))

# Stored tables by name: schema, merge key and the columns F5 requires.
TABLES: dict[str, StructType] = {
    "country": COUNTRY,
    "system": SYSTEM,
    "daily": DAILY,
    "weekly": WEEKLY,
    "monthly": MONTHLY,
    "yearly": YEARLY,
}

MERGE_KEYS: dict[str, list[str]] = {
    "country": ["sid"],
    "system": ["sid"],
    "daily": ["sid", "date"],
    "weekly": ["sid", "year", "week"],
    "monthly": ["sid", "year", "month"],
    "yearly": ["sid", "year"],
}

REQUIRED: dict[str, list[str]] = {
    "country": ["sid", "name"],
    "system": ["sid", "country_sid"],
    "daily": ["sid", "date"],
    "weekly": ["sid", "year", "week"],
    "monthly": ["sid", "year", "month"],
    "yearly": ["sid", "year"],
}

# Input tables of a page-log folder, stored under a 'pv_' prefix.
SOURCES: dict[str, StructType] = {
    "pv_pages": PAGES,
    "pv_country": COUNTRY,
    "pv_system": SYSTEM,
    "pv_daily": DAILY,
    "pv_weekly": WEEKLY,
    "pv_monthly": MONTHLY,
    "pv_yearly": YEARLY,
    "pv_country_lines": COUNTRY_LINES,
    "pv_name_requests": NAME_REQUESTS,
}

REQUEST = _schema(
    ("url", StringType()),
    ("kind", StringType()),
    ("country_sid", LongType()),
    ("sid", LongType()),
    ("id", LongType()),
    ("grain", StringType()),
)

CHAIN_FLAG = BooleanType()


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
