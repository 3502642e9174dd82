"""Declared column layouts of every layer, in stored column order.

Each layer is a list of ``(column, spark type)`` pairs.  They are used to
build ``StructType`` readers, to cast results into their declared types and
to check a built layer against its contract.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = "decimal(12,4)"
DIFF = "decimal(13,4)"
DEC2 = "decimal(18,2)"

RAW_BARS = [
    ("symbol", "string"),
    ("date", "date"),
    ("open", PRICE),
    ("close", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("volume", "bigint"),
]

TICK_BARS = RAW_BARS + [("trade_count", "bigint")]

FEED = [(c, "string") for c in ("symbol", "date", "open", "high", "low", "close", "volume")]

REVISIONS = RAW_BARS + [("revised_at", "timestamp")]

TICKS = [
    ("trade_id", "bigint"),
    ("symbol", "string"),
    ("ts", "timestamp"),
    ("price", "double"),
    ("qty", "bigint"),
    ("venue", "string"),
    ("received_at", "timestamp"),
]

# Trades that were higher or lower than all before them on their day.
DAY_RECORDS = [("symbol", "string"), ("date", "date"), ("direction", "string"), ("ts", "timestamp"), ("trade_id", "bigint"), ("price", "double")]

BREAKOUTS = [
    ("symbol", "string"),
    ("date", "date"),
    ("direction", "string"),
    ("trade_id", "bigint"),
    ("ts", "timestamp"),
    ("price", "double"),
    ("level", PRICE),
]

STAGED = [
    ("symbol", "string"),
    ("date", "date"),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", "bigint"),
    ("daily_range", DIFF),
    ("daily_change", DIFF),
    ("price_direction", "string"),
]

INDICATORS = STAGED + [
    ("price_change", DIFF),
    ("pct_change", DEC2),
    ("sma_7", DEC2),
    ("sma_14", DEC2),
    ("sma_30", DEC2),
    ("volume_sma_14", "double"),
    ("volatility_14", DEC2),
    ("high_14", PRICE),
    ("low_14", PRICE),
    ("rsi_14", DEC2),
    ("price_vs_sma_14", "string"),
    ("volume_signal", "string"),
    ("indicators_valid", "boolean"),
]

FACT = (
    [("stock_price_key", "string")]
    + INDICATORS[:20]
    + [
        ("rsi_signal", "string"),
        ("price_vs_sma_14", "string"),
        ("volume_signal", "string"),
        ("price_position_pct", DEC2),
        ("indicators_valid", "boolean"),
        ("loaded_at", "timestamp"),
    ]
)

FACT_VALID = [
    ("stock_price_key", "string"),
    ("symbol", "string"),
    ("date", "date"),
    ("close", PRICE),
    ("sma_14", DEC2),
    ("rsi_14", DEC2),
    ("rsi_signal", "string"),
    ("indicators_valid", "boolean"),
    ("loaded_at", "timestamp"),
]

STOCK_SUMMARY = [
    ("symbol", "string"),
    ("first_date", "date"),
    ("last_date", "date"),
    ("trading_days", "bigint"),
    ("latest_close", PRICE),
    ("latest_rsi", DEC2),
    ("latest_sma_14", DEC2),
    ("latest_rsi_signal", "string"),
    ("period_low", DEC2),
    ("period_high", DEC2),
    ("avg_close", DEC2),
    ("price_stddev", "double"),
    ("avg_volume", "double"),
    ("max_volume", "bigint"),
    ("min_volume", "bigint"),
    ("avg_daily_return", DEC2),
    ("daily_return_stddev", "double"),
    ("up_days", "bigint"),
    ("down_days", "bigint"),
    ("flat_days", "bigint"),
    ("up_day_pct", "double"),
    ("avg_rsi", DEC2),
    ("overbought_days", "bigint"),
    ("oversold_days", "bigint"),
    ("avg_volatility", DEC2),
    ("refreshed_at", "timestamp"),
]

DAILY_MARKET = [
    ("date", "date"),
    ("symbol_count", "bigint"),
    ("avg_close", DEC2),
    ("avg_pct_change", DEC2),
    ("total_volume", "bigint"),
    ("avg_volume", "double"),
    ("stocks_up", "bigint"),
    ("stocks_down", "bigint"),
    ("stocks_flat", "bigint"),
    ("avg_rsi", DEC2),
    ("overbought_count", "bigint"),
    ("oversold_count", "bigint"),
    ("high_volume_count", "bigint"),
    ("low_volume_count", "bigint"),
    ("avg_volatility", DEC2),
    ("market_breadth", "double"),
    ("loaded_at", "timestamp"),
]

HISTORY_META = [
    ("scd_id", "string"),
    ("updated_at", "timestamp"),
    ("valid_from", "timestamp"),
    ("valid_to", "timestamp"),
]

SUMMARY_SNAPSHOT = [
    (c, t)
    for c, t in STOCK_SUMMARY
    if c
    in {
        "symbol", "first_date", "last_date", "trading_days", "latest_close", "latest_rsi",
        "latest_sma_14", "latest_rsi_signal", "period_low", "period_high", "avg_close",
        "avg_volume", "avg_daily_return", "up_day_pct", "avg_rsi", "avg_volatility",
        "refreshed_at",
    }
]

DAILY_SNAPSHOT = [
    ("symbol", "string"),
    ("date", "date"),
    ("close", PRICE),
    ("rsi_14", DEC2),
    ("sma_7", DEC2),
    ("sma_14", DEC2),
    ("sma_30", DEC2),
    ("rsi_signal", "string"),
    ("price_vs_sma_14", "string"),
    ("volatility_14", DEC2),
    ("volume_signal", "string"),
    ("loaded_at", "timestamp"),
]

# Layer name -> declared columns, as the data checks and schema check name them.
LAYERS = {
    "stg_stock_price": STAGED,
    "int_stock_indicators": INDICATORS,
    "fct_stock_price": FACT,
    "agg_stock_summary": STOCK_SUMMARY,
    "agg_daily_market": DAILY_MARKET,
}


_SIMPLE = {
    "string": T.StringType(),
    "date": T.DateType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def data_type(name: str) -> T.DataType:
    """Spark type for one of the type names used in the layouts."""
    if name in _SIMPLE:
        return _SIMPLE[name]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if not m:
        raise ValueError(f"unknown type name {name!r}")
    return T.DecimalType(int(m.group(1)), int(m.group(2)))


def struct_type(columns: list[tuple[str, str]]) -> T.StructType:
    """StructType for a declared layout (all columns nullable)."""
    return T.StructType([T.StructField(c, data_type(t), True) for c, t in columns])


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in columns])


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [c for c, _ in columns]
