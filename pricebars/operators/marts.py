"""Analytics marts: the per-symbol summary and the market-wide daily table.

Both are single ``groupBy`` plans with map-side partial aggregation.  When
they are fed straight from the indicator window (already hash-partitioned by
symbol) the summary needs no further shuffle, and the market table's first
level (date, symbol) needs none either: only per-date partial rows cross the
network.

Every figure is worked out from measures that combine: those of a symbol over
its months, and those of a date by addition, so that rows can also be taken
back.  Streams store the measures and touch only what a batch changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.functions import prices
from pricebars.operators.fact import DEFAULT_RUN_TS, run_timestamp, valid_only


def latest(column: str, order: str = "date") -> Column:
    """Value of ``column`` on the greatest ``order`` of the group.

    ``max(struct(order, column))``: on repeated latest dates the greatest
    non-NULL value wins (structs order NULL first), column by column.  No
    self-join or correlated lookup is needed.
    """
    return F.max(F.struct(F.col(order), F.col(column)))[column]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def latest_values(valid: DataFrame) -> DataFrame:
    """Latest close, RSI, 14-bar mean and RSI signal per symbol."""
    return valid.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        latest("close").alias("latest_close"),
        latest("rsi_14").alias("latest_rsi"),
        latest("sma_14").alias("latest_sma_14"),
        latest("rsi_signal").alias("latest_rsi_signal"),
    )


def _summary_measures() -> dict[str, tuple[Column, Callable[[str], Column]]]:
    """Measures of fact rows, each with the function that combines its values."""
    c = F.col
    measures = {
        "first_date": (F.min("date"), F.min),
        "last_date": (F.max("date"), F.max),
        "trading_days": (F.count(F.lit(1)), F.sum),
        "low": (F.min("low"), F.min),
        "high": (F.max("high"), F.max),
        "max_volume": (F.max("volume"), F.max),
        "min_volume": (F.min("volume"), F.min),
        "up_days": (_count_if(c("price_direction") == "UP"), F.sum),
        "down_days": (_count_if(c("price_direction") == "DOWN"), F.sum),
        "flat_days": (_count_if(c("price_direction") == "FLAT"), F.sum),
        "overbought_days": (_count_if(c("rsi_signal") == "OVERBOUGHT"), F.sum),
        "oversold_days": (_count_if(c("rsi_signal") == "OVERSOLD"), F.sum),
    }
    for column in ("close", "rsi_14", "sma_14", "rsi_signal"):
        measures[f"latest_{column}"] = (F.max(F.struct("date", column)), F.max)
    for column in ("close", "volume", "pct_change", "rsi_14", "volatility_14"):
        measures[f"n_{column}"] = (F.count(column), F.sum)
        measures[f"sum_{column}"] = (F.sum(column), F.sum)
    for column, digits in (("close", 4), ("pct_change", 2)):
        units = prices.in_units(c(column), digits)
        measures[f"units_{column}"] = (F.sum(units), F.sum)
        measures[f"squares_{column}"] = (F.sum(prices.square(units)), F.sum)
    return measures


def summary_measures(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Measures of the valid fact rows, one row for each value of ``keys``."""
    return valid_only(fact).groupBy(*keys).agg(*[rows.alias(name) for name, (rows, _) in _summary_measures().items()])


def combined_measures(measures: DataFrame) -> DataFrame:
    """Measures of whole symbols from those of their parts."""
    return measures.groupBy("symbol").agg(*[combine(name).alias(name) for name, (_, combine) in _summary_measures().items()])


def summary_figures(measures: DataFrame, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """The per-symbol summary from the measures of each symbol."""
    c = F.col
    mean = lambda column: prices.exact_mean(c(f"sum_{column}"), c(f"n_{column}"), 2)
    stddev = lambda column, digits: prices.stddev(c(f"n_{column}"), c(f"units_{column}"), c(f"squares_{column}"), digits)
    out = measures.withColumns(
        {
            "latest_sma": c("latest_sma_14.sma_14"),
            "latest_rsi": c("latest_rsi_14.rsi_14"),
            "period_low": F.round("low", 2),
            "period_high": F.round("high", 2),
            "avg_close": mean("close"),
            "price_stddev": stddev("close", 4),
            "avg_volume": prices.whole_mean(c("sum_volume"), c("n_volume")),
            "avg_daily_return": mean("pct_change"),
            "daily_return_stddev": stddev("pct_change", 2),
            "up_day_pct": prices.percent(c("up_days"), c("trading_days")),
            "avg_rsi": mean("rsi_14"),
            "avg_volatility": mean("volatility_14"),
            "refreshed_at": run_timestamp(run_ts),
        }
    ).withColumns({"latest_close": c("latest_close.close"), "latest_rsi_signal": c("latest_rsi_signal.rsi_signal"), "latest_sma_14": c("latest_sma")})
    return schema.conform(out, schema.STOCK_SUMMARY)


def stock_summary(fact: DataFrame, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Per-symbol summary over the valid fact rows (symbols with < 14 bars
    have none and are absent)."""
    return summary_figures(summary_measures(fact, "symbol"), run_ts)


#: Measures of a date, all of which add up.
MARKET_MEASURES = [
    ("date", "date"),
    ("symbol_count", "bigint"),
    ("n", "bigint"),
    *[(f"{kind}_{column}", t if kind == "sum" else "bigint") for column, t in (
        ("close", "decimal(28,4)"), ("pct_change", "decimal(28,2)"), ("volume", "bigint"), ("rsi_14", "decimal(28,2)"), ("volatility_14", "decimal(28,2)"),
    ) for kind in ("sum", "n")],
    *[(count, "bigint") for count in ("up", "down", "flat", "overbought", "oversold", "high_volume", "low_volume")],
]


def market_measures(fact: DataFrame) -> DataFrame:
    """Measures of every date over all fact rows.

    Two explicit levels: (date, symbol) pre-aggregates so ``symbol_count`` is
    an exact distinct count without a second full shuffle, then date.
    """
    c = F.col
    count = lambda column, value: _count_if(c(column) == value)
    rows = {"n": F.count(F.lit(1))}
    for column in ("close", "pct_change", "volume", "rsi_14", "volatility_14"):
        rows |= {f"sum_{column}": F.sum(column), f"n_{column}": F.count(column)}
    rows |= {
        "up": count("price_direction", "UP"), "down": count("price_direction", "DOWN"), "flat": count("price_direction", "FLAT"),
        "overbought": count("rsi_signal", "OVERBOUGHT"), "oversold": count("rsi_signal", "OVERSOLD"),
        "high_volume": count("volume_signal", "HIGH_VOLUME"), "low_volume": count("volume_signal", "LOW_VOLUME"),
    }
    per_symbol = fact.groupBy("date", "symbol").agg(*[value.alias(name) for name, value in rows.items()])
    per_date = per_symbol.groupBy("date").agg(F.count(F.lit(1)).alias("symbol_count"), *[F.sum(name).alias(name) for name in rows])
    return schema.conform(per_date, MARKET_MEASURES)


def changed_measures(measures: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``measures`` of dates without those of removed and with those of added
    rows.  Dates that no row is left of disappear.  A symbol has one row a date."""
    names = [name for name, _ in MARKET_MEASURES if name != "date"]
    taken = removed.select("date", *[(-F.col(name)).alias(name) for name in names])
    total = measures.unionByName(taken).unionByName(added).groupBy("date").agg(*[F.sum(name).alias(name) for name in names])
    return schema.conform(total.filter("n > 0"), MARKET_MEASURES)


def market_figures(measures: DataFrame, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """The market table, newest date first, from the measures of each date.

    A sum over rows that are all NULL is NULL in a batch and zero after rows
    were taken back; the count tells them apart.
    """
    c = F.col
    mean = lambda column: F.when(c(f"n_{column}") > 0, prices.exact_mean(c(f"sum_{column}"), c(f"n_{column}"), 2))
    out = measures.select(
        "date", "symbol_count",
        mean("close").alias("avg_close"),
        mean("pct_change").alias("avg_pct_change"),
        F.when(c("n_volume") > 0, c("sum_volume")).alias("total_volume"),
        F.when(c("n_volume") > 0, prices.whole_mean(c("sum_volume"), c("n_volume"))).alias("avg_volume"),
        c("up").alias("stocks_up"), c("down").alias("stocks_down"), c("flat").alias("stocks_flat"),
        mean("rsi_14").alias("avg_rsi"),
        c("overbought").alias("overbought_count"), c("oversold").alias("oversold_count"),
        c("high_volume").alias("high_volume_count"), c("low_volume").alias("low_volume_count"),
        mean("volatility_14").alias("avg_volatility"),
        prices.percent(c("up") - c("down"), F.nullif(c("n"), F.lit(0))).alias("market_breadth"),
        run_timestamp(run_ts).alias("loaded_at"),
    )
    return schema.conform(out, schema.DAILY_MARKET).orderBy(F.desc("date"))


def daily_market(fact: DataFrame, run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Market-wide figures per date over all fact rows, newest date first."""
    return market_figures(market_measures(fact), run_ts)
