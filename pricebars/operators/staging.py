"""Staging layer: cleansing filter and per-bar derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.functions import prices


def usable() -> Column:
    """A bar with a symbol, a date and a close above zero.

    A NULL close fails ``close > 0``; NULL open, high or low pass.
    """
    return F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.coalesce(F.col("close") > 0, F.lit(False))


def clean(bars: DataFrame) -> DataFrame:
    """Keep usable bars.  The predicate reaches the Parquet scan as pushed filters."""
    return bars.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull() & (F.col("close") > 0))


def stage(bars: DataFrame) -> DataFrame:
    """Staged bars: raw columns reordered plus range, change and direction."""
    c = F.col
    return clean(bars).select(
        "symbol", "date", "open", "high", "low", "close", "volume",
        prices.daily_range(c("high"), c("low")).cast(schema.DIFF).alias("daily_range"),
        prices.daily_change(c("close"), c("open")).cast(schema.DIFF).alias("daily_change"),
        prices.price_direction(c("close"), c("open")).alias("price_direction"),
    )


# Reference SQL (DuckDB dialect, input tables as views by name) for the staged bars.
STAGED_BARS_SQL = """
SELECT symbol, date, open, high, low, close, volume,
       CAST(high - low AS DECIMAL(13,4)) AS daily_range,
       CAST(close - open AS DECIMAL(13,4)) AS daily_change,
       CASE WHEN close > open THEN 'UP' WHEN close < open THEN 'DOWN' ELSE 'FLAT' END AS price_direction
FROM daily_bars
WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0
"""
