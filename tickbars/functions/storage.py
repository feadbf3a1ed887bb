"""Storage types of the bar table: NUMERIC(10,4) prices and NUMERIC(15,4) volume."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 4
PRICE_PRECISION = 10
VOLUME_PRECISION = 15
MAX_SYMBOL_LENGTH = 50


def _limit(precision: int) -> Decimal:
    return Decimal(10) ** (precision - SCALE) - Decimal(1).scaleb(-SCALE)


def to_decimal(value: Column, precision: int) -> Column:
    """Round a DOUBLE to 4 places, half away from zero, as DECIMAL(precision, 4).

    Rounding works on the shortest decimal text of the double, so 150.12345
    becomes 150.1235 and not the binary neighbour's rounding. Values whose
    rounded magnitude does not fit, and NaN or infinity, give null.
    """
    exact = value.cast("string").try_cast("decimal(38,24)")
    rounded = F.round(exact, SCALE)
    fits = F.abs(rounded) <= F.lit(_limit(precision))
    return F.when(fits, rounded.cast(f"decimal({precision},{SCALE})"))


def price(value: Column) -> Column:
    return to_decimal(value, PRICE_PRECISION)


def volume(value: Column) -> Column:
    return to_decimal(value, VOLUME_PRECISION)
