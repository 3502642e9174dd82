"""Fact layer: indicator rows plus surrogate key, RSI signal, range position
and the load time of the run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.functions import prices

UTC = dt.timezone.utc
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1, tzinfo=UTC)


def as_utc(run_ts: dt.datetime | str) -> dt.datetime:
    """A run time as an aware datetime; naive values and text are UTC."""
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=UTC)
    return run_ts


def run_timestamp(run_ts: dt.datetime | str):
    """Literal timestamp column for a run time (the same instant in any
    session time zone)."""
    return F.lit(as_utc(run_ts))


def fact_prices(indicators: DataFrame, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """27-column fact table; ``loaded_at`` comes from ``run_ts``, never the clock."""
    c = F.col
    out = indicators.withColumns(
        {
            "stock_price_key": prices.surrogate_key(c("symbol"), c("date")),
            "rsi_signal": prices.rsi_signal(c("rsi_14")),
            "price_position_pct": prices.price_position(c("close"), c("high_14"), c("low_14")),
            "loaded_at": run_timestamp(run_ts),
        }
    )
    return schema.conform(out, schema.FACT)


def valid_only(fact: DataFrame) -> DataFrame:
    """Fact rows with at least 14 bars of history (flag decided before)."""
    return fact.filter(F.col("indicators_valid"))
