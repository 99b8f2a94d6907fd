"""Quantity parsing: energy to kWh, yield to kWh/kW and power to watts.

All arithmetic is exact DECIMAL arithmetic inside the JVM; a text that is not a
quantity in a known unit becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.functions.html import let

KWH = "decimal(18,6)"
_WIDE = "decimal(38,16)"

# A quantity: optional white space, a number with optional thousands commas,
# decimals and leading minus, optional white space, a unit, optional white space.
QUANTITY = r"(?U)^\s*(-?\d[\d,]*(?:\.\d+)?)\s*([A-Za-z/]+)\s*$"
# Power ratings carry no sign.
POWER = r"(?U)^\s*(\d[\d,]*(?:\.\d+)?)\s*([A-Za-z]+)\s*$"


def _number(text: Column, pattern: str) -> Column:
    return F.replace(F.regexp_extract(text, pattern, 1), F.lit(","), F.lit("")).try_cast(_WIDE)


def _unit(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 2)


def _scaled(number: Column, unit: Column, factors: dict[str, str]) -> Column:
    out = None
    for u, factor in factors.items():
        value = number * F.lit(factor).cast("decimal(10,4)") if factor != "1" else number
        out = F.when(unit == F.lit(u), value) if out is None else out.when(unit == F.lit(u), value)
    return out.otherwise(F.lit(None)).try_cast(KWH)


def energy_kwh(text: Column, legacy: bool = False) -> Column:
    """Energy text to kWh. Units are case-sensitive: Wh, kWh, MWh.

    `legacy=True` divides Wh by 100, as earlier loads did, to compare with values they stored.
    """
    wh = "0.01" if legacy else "0.001"
    return _scaled(_number(text, QUANTITY), _unit(text, QUANTITY),
                   {"kWh": "1", "Wh": wh, "MWh": "1000"})


def efficiency_kwh_per_kw(text: Column, legacy: bool = False) -> Column:
    """Yield text to kWh per kW. Units are compared case-insensitively.

    The text is bound to a variable, so that Spark compiles the columns of a record as
    many short methods. As one method, they are too long for the JVM's compiler.
    """
    wh = "0.01" if legacy else "0.001"
    return let(text, lambda t: _scaled(_number(t, QUANTITY), F.lower(_unit(t, QUANTITY)),
                                       {"kwh/kw": "1", "wh/kw": wh, "mwh/kw": "1000"}))


def power_watts(text: Column) -> Column:
    """Power rating text to watts as DOUBLE: W, kW or MW in any case."""
    number = _number(text, POWER)
    unit = F.lower(_unit(text, POWER))
    watts = (
        F.when(unit == "w", number)
        .when(unit == "kw", number * F.lit(1000))
        .when(unit == "mw", number * F.lit(1000000))
    )
    return watts.try_cast("double")


def leading_number(text: Column) -> Column:
    """Leading decimal number of a text such as '22.5 Degrees', as DOUBLE."""
    pattern = r"^([-+]?\d+(?:\.\d+)?)"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1)).try_cast("double")


def whole_number(text: Column) -> Column:
    """An optionally signed run of digits as INT, else NULL."""
    return F.when(text.rlike(r"^[-+]?\d+$"), text).try_cast("int")
