"""Number and time coercion for trade fields that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: sign, digits with an optional fraction, optional exponent.
_DECIMAL_NUMBER = r"^[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$"
_BLANK = r"^[ \t\r\n]*$"
_NAN = r"^[ \t\r\n]*NaN[ \t\r\n]*$"

# Largest accepted magnitude of an epoch-millisecond time: the greatest whole
# number of milliseconds whose nanoseconds still fit in a 64-bit integer.
MAX_EPOCH_MS = 9223372036854


def number_core(text: Column) -> Column:
    """The number inside ``text`` without surrounding white space, or null."""
    core = F.regexp_extract(text, _DECIMAL_NUMBER, 1)
    return F.when(core != F.lit(""), core)


def is_missing_number(text: Column) -> Column:
    """Null, blank or the literal ``NaN``: a missing value, not an error."""
    return text.isNull() | text.rlike(_BLANK) | text.rlike(_NAN)


def exact_number(core: Column) -> Column:
    """A number core as an exact DECIMAL(38,18), or null when it does not fit."""
    return core.try_cast("decimal(38,18)")


def epoch_ms_from_exact(exact: Column) -> Column:
    """Integral milliseconds of magnitude at most ``MAX_EPOCH_MS``, else null."""
    ok = (exact == F.floor(exact)) & (F.abs(exact) <= F.lit(MAX_EPOCH_MS))
    return F.when(F.coalesce(ok, F.lit(False)), exact.cast("bigint"))


def nan_to_null(value: Column) -> Column:
    """NaN counts as missing."""
    return F.nanvl(value, F.lit(None).cast("double"))


def exact_sum(value: Column) -> Column:
    """Sum of DOUBLE values, exact and independent of the order of addition.

    Each value is taken at its shortest decimal text (as a trade writes it)
    and summed as DECIMAL(38,18); the result is converted back to DOUBLE.
    A floating-point sum depends on how partial sums meet after a shuffle, so
    a bar volume on a rounding boundary could otherwise store differently
    from run to run. Where a value or the sum has no such decimal (1e20 and
    more), the plain sum is returned, which no storage type takes either.
    Null when there are no values.
    """
    exact = value.try_cast("decimal(38,18)")
    all_exact = F.count(exact) == F.count(value)
    return F.coalesce(F.when(all_exact, F.try_sum(exact).cast("double")), F.sum(value))
