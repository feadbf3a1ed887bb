"""Watchlist filtering: keep trades of actively watched symbols, matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The watchlist is a curated list of a few hundred symbols. It is broadcast only
# after counting it against this bound; a larger list is joined by shuffle.
BROADCAST_ROW_LIMIT = 100_000


def active_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct symbols with at least one active row (text compared exactly)."""
    return (watchlist.where(F.col("active") & F.col("symbol").isNotNull())
            .select("symbol").distinct())


def bounded_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast when a count proves it holds at most ``limit`` rows."""
    return F.broadcast(small) if small.count() <= limit else small


def keep_watched(trades: DataFrame, watchlist: DataFrame, symbol_col: str = "s") -> DataFrame:
    """Trades whose symbol is watched; repeated watchlist rows do not repeat trades."""
    symbols = bounded_broadcast(active_symbols(watchlist)).withColumnRenamed("symbol", "_watched")
    return trades.join(symbols, F.col(symbol_col) == F.col("_watched"), "left_semi")
