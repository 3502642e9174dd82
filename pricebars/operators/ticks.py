"""Trades: removal of re-delivered copies, quarantine, daily bars.

Copies of a trade share its trade_id and every column.  Removing them is a
``distinct`` over the columns in use, trade_id among them: a key with no hot
values, so the symbol that holds a tenth of all trades is spread over every
task, and Spark needs no sort for it.  The bars are then a ``groupBy(symbol, date)`` whose map-side partial
aggregation reduces each task's trades to one row per (symbol, date) before
the second, small shuffle; a hot symbol costs one partial row per task and
day, never one task for all its trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.functions import prices

TRADE_COLUMNS = schema.names(schema.TICKS)


def distinct_trades(ticks: DataFrame) -> DataFrame:
    """One row per trade_id (copies are identical, so any copy will do)."""
    return ticks.select(*TRADE_COLUMNS).distinct()


def with_price(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("price").isNotNull())


def without_price(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("price").isNull())


def trade_date(ts: str = "ts"):
    """UTC calendar date of a trade time."""
    return prices.utc_date(F.col(ts))


def bars_of_trades(trades: DataFrame) -> DataFrame:
    """Daily bars of distinct priced trades, ordered by (ts, trade_id) inside a day."""
    order = F.struct("ts", "trade_id")
    rows = trades.select("symbol", trade_date().alias("date"), "ts", "trade_id", "price", "qty")
    out = rows.groupBy("symbol", "date").agg(
        F.min_by("price", order).alias("open"),
        F.max_by("price", order).alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("qty").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return schema.conform(
        out.withColumns({c: prices.to_price(F.col(c)) for c in ("open", "close", "high", "low")}),
        schema.TICK_BARS,
    )


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Bars of all ticks: copies once, NULL prices ignored."""
    return bars_of_trades(with_price(ticks).select("trade_id", "symbol", "ts", "price", "qty").distinct())


def approx_symbols_per_day(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per UTC trade date, and exact row counts.

    HyperLogLog++ sketches are merged map-side, so the shuffle carries one
    sketch per task and date whatever the number of symbols; a relative
    standard deviation of 1% keeps estimates well inside 5%.
    """
    return ticks.groupBy(trade_date().alias("date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols"),
        F.count(F.lit(1)).alias("trades"),
    )


# Reference SQL (DuckDB dialect) for the cleaned trades and their daily bars.
CLEAN_TRADES_SQL = """
SELECT trade_id, any_value(symbol) AS symbol, any_value(ts) AS ts, any_value(price) AS price,
       any_value(qty) AS qty, any_value(venue) AS venue, any_value(received_at) AS received_at
FROM ticks
GROUP BY trade_id
HAVING any_value(price) IS NOT NULL
"""

TICK_BARS_SQL = """
WITH trades AS (SELECT DISTINCT trade_id, symbol, ts, price, qty FROM ticks WHERE price IS NOT NULL)
SELECT symbol, DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS date,
       CAST(arg_min(price, {'t': ts, 'i': trade_id}) AS DECIMAL(12,4)) AS open,
       CAST(arg_max(price, {'t': ts, 'i': trade_id}) AS DECIMAL(12,4)) AS close,
       CAST(max(price) AS DECIMAL(12,4)) AS high, CAST(min(price) AS DECIMAL(12,4)) AS low,
       CAST(sum(qty) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trade_count
FROM trades
GROUP BY 1, 2
"""
