"""Roll-ups of event-like tables to daily OHLCV bars.

A bar is ``groupBy(symbol, date)`` with open/close taken as the price of the
first/last row in a declared order, high/low as max/min and a volume sum.
Partial aggregation runs map-side, so a hot symbol is reduced to one row per
(symbol, date) and task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.functions import prices


def roll_up(rows: DataFrame, order: Column, volume: Column) -> DataFrame:
    """Bars from rows carrying ``symbol``, ``date`` and a decimal ``price``.

    ``order`` ranks rows inside a day; ``volume`` is the aggregate volume.
    """
    return rows.groupBy("symbol", "date").agg(
        F.min_by("price", order).alias("open"),
        F.max_by("price", order).alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        volume.alias("volume"),
    )


def bars_from_events(events: DataFrame) -> DataFrame:
    """Bars per event type: value as price, one unit of volume per event.

    Rows with a NULL type, time or value, or a value that is not finite or
    does not fit decimal(12,4) after rounding, are ignored.
    """
    rows = events.select(
        F.col("event_type").alias("symbol"),
        F.to_date("ts").alias("date"),
        "ts",
        "event_id",
        "value",
        prices.to_price(F.col("value")).alias("price"),
    ).filter(F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("price").isNotNull())
    order = F.struct("ts", "event_id", "value")
    return schema.conform(roll_up(rows, order, F.count(F.lit(1))), schema.RAW_BARS)


LINE_ORDER = ("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice")


def bars_from_lines(lines: DataFrame, symbol: Column) -> DataFrame:
    """Bars of order lines: extended price as price, shipped quantity as volume.

    ``symbol`` is an expression over the lines' columns; lines whose symbol,
    ship date or price is NULL (or whose price does not fit) are ignored.
    """
    rows = lines.select(
        symbol.alias("symbol"),
        F.to_date("l_shipdate").alias("date"),
        prices.to_price(F.col("l_extendedprice")).alias("price"),
        F.col("l_quantity").try_cast("decimal(24,4)").alias("qty"),
        *LINE_ORDER,
    ).filter(F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("price").isNotNull())
    volume = F.coalesce(F.round(F.sum("qty"), 0), F.lit(0))
    return schema.conform(roll_up(rows, F.struct(*LINE_ORDER), volume), schema.RAW_BARS)


def bars_by_supplier(lineitem: DataFrame) -> DataFrame:
    """Supplier bars: the supplier key as a plain decimal symbol."""
    return bars_from_lines(lineitem, F.col("l_suppkey").cast("string"))


def bars_by_brand(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Brand bars: lines joined to their part.

    The part side is a dimension; Spark's adaptive planner broadcasts it only
    when its measured size is under the broadcast threshold and otherwise
    keeps a shuffle join.
    """
    brands = part.select(F.col("p_partkey").alias("l_partkey"), "p_brand").filter(
        F.col("p_brand").isNotNull() & F.col("l_partkey").isNotNull()
    )
    lines = lineitem.select("l_partkey", *[c for c in LINE_ORDER if c != "l_partkey"], "l_quantity", "l_shipdate")
    return bars_from_lines(lines.join(brands, "l_partkey"), F.col("p_brand"))


# Reference SQL (DuckDB dialect) for the three roll-ups of shared tables.
_LINE_BARS = """
SELECT {symbol} AS symbol, CAST(l_shipdate AS DATE) AS date,
       arg_min(price, {{'k': l_orderkey, 'n': l_linenumber, 'p': l_partkey, 's': l_suppkey, 'e': l_extendedprice}})
         AS open,
       arg_max(price, {{'k': l_orderkey, 'n': l_linenumber, 'p': l_partkey, 's': l_suppkey, 'e': l_extendedprice}})
         AS close,
       max(price) AS high, min(price) AS low,
       CAST(coalesce(round(sum(CAST(l_quantity AS DECIMAL(24,4))), 0), 0) AS BIGINT) AS volume
FROM (SELECT *, TRY_CAST(l_extendedprice AS DECIMAL(12,4)) AS price FROM {source})
WHERE {symbol} IS NOT NULL AND l_shipdate IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""

SUPPLIER_BARS_SQL = _LINE_BARS.format(symbol="CAST(l_suppkey AS VARCHAR)", source="lineitem")

BRAND_BARS_SQL = _LINE_BARS.format(
    symbol="p_brand", source="lineitem JOIN part ON p_partkey = l_partkey"
)

EVENT_TYPE_BARS_SQL = """
SELECT event_type AS symbol, CAST(ts AS DATE) AS date,
       arg_min(price, {'t': ts, 'i': event_id, 'v': value}) AS open,
       arg_max(price, {'t': ts, 'i': event_id, 'v': value}) AS close,
       max(price) AS high, min(price) AS low, CAST(count(*) AS BIGINT) AS volume
FROM (SELECT *, CASE WHEN isfinite(value) THEN TRY_CAST(value AS DECIMAL(12,4)) END AS price FROM events)
WHERE event_type IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""
