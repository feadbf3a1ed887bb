"""Keep expensive per-row expressions computed once.

Catalyst pushes filters below projections by substituting each referenced
column with the expression that defines it. For a column defined by JSON
parsing and regular expressions, a later ``WHERE reason IS NULL`` would then
re-run the whole decoding inside the filter, often several times. Rows that
leave ``computed_once`` come out of a generator, whose output columns a
filter cannot be pushed beneath, so the decoding runs exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, evaluated before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
