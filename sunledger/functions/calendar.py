"""Calendar labels of the generation pages, parsed to dates, ISO weeks and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_LABEL = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
# A day label of the years 1969 to 1999.
EARLY_DAY = r"/(?:69|[7-9]\d)$"
TIME_LABEL = r"^(1[0-2]|0?[1-9]):([0-5]?\d)([AaPp][Mm])$"
WEEK_LABEL = r"^(\d{4})-(\d{1,2})$"
MONTH_LABEL = r"^([A-Za-z]{3}) (\d{2})$"
YEAR_LABEL = r"^\d{4}$"

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def day_date(label: Column) -> Column:
    """'d/m/yy' to DATE; years 69-99 are 19yy and 00-68 are 20yy. NULL when unreadable."""
    century = F.when(label.rlike(EARLY_DAY), F.lit("19")).otherwise(F.lit("20"))
    text = F.concat(century, F.regexp_replace(label, DAY_LABEL, "$3-$2-$1"))
    return F.when(label.rlike(DAY_LABEL), text.try_cast("date"))


def peak_time(label: Column) -> Column:
    """'h:mmAM' (12-hour clock, no space, any case) to 'HH:mm:ss'; NULL otherwise."""
    ok = label.rlike(TIME_LABEL)
    hour = F.regexp_extract(label, TIME_LABEL, 1).try_cast("int")
    minute = F.regexp_extract(label, TIME_LABEL, 2)
    pm = F.upper(F.regexp_extract(label, TIME_LABEL, 3)) == F.lit("PM")
    hour24 = F.pmod(hour, F.lit(12)) + F.when(pm, 12).otherwise(0)
    return F.when(ok, F.concat(F.lpad(hour24.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute, 2, "0"), F.lit(":00")))


def week_monday(label: Column) -> Column:
    """Monday of a 'YYYY-WW' label read as a Monday-first week of the year (week 0-53).

    Week 0 holds 1 January; week 1 starts on the year's first Monday.
    """
    ok = label.rlike(WEEK_LABEL)
    year = F.regexp_extract(label, WEEK_LABEL, 1).try_cast("int")
    week = F.regexp_extract(label, WEEK_LABEL, 2).try_cast("int")
    jan1 = F.try_to_date(F.format_string("%04d-01-01", year), "yyyy-MM-dd")
    wd = F.weekday(jan1)
    offset = F.when(week == 0, -wd).otherwise(F.pmod(7 - wd, F.lit(7)) + 7 * (week - 1))
    return F.when(ok & (week <= 53), F.date_add(jan1, offset))


def iso_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def month_label(label: Column) -> tuple[Column, Column]:
    """'Mon yy' to (2000 + yy, month number); both NULL when unreadable."""
    ok = label.rlike(MONTH_LABEL)
    name = F.lower(F.regexp_extract(label, MONTH_LABEL, 1))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name).cast("int")
    year = F.regexp_extract(label, MONTH_LABEL, 2).try_cast("int") + 2000
    good = ok & (month > 0)
    return F.when(good, year), F.when(good, month)


def year_label(label: Column) -> Column:
    return F.when(label.rlike(YEAR_LABEL), label.try_cast("int"))
