"""Per-symbol rolling indicators over staged bars.

Every expression shares one window specification: partition by symbol,
order by date with a fixed tie order for repeated (symbol, date) rows.  Spark
therefore plans a single shuffle on symbol and a single sort; the lagged
change and the frames over it become two chained Window operators on the
same sorted partitions.  Frames are row counts, so calendar gaps are ignored
and a symbol's first rows see shorter frames.

A symbol's work grows with its number of bars (one per trading day), not
with the number of trades behind them, so the busiest symbol costs the same
as any other.

Every row adds up its whole frames.  Sums of prices are therefore taken over
whole numbers of their last digit, which add much faster than wide decimals
and are as exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.functions import prices
from pricebars.operators import staging

#: Bars in the longest trailing frame.
LONGEST = 30
# Order inside a symbol: date, then a fixed order for repeated dates.
ORDER = ("date", "close", "volume", "open", "high", "low")


def by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])


def trailing(n: int) -> Window:
    """The row plus up to n-1 previous rows of the same symbol."""
    return by_symbol().rowsBetween(-(n - 1), Window.currentRow)


def _mean(units: str, n: int) -> Column:
    w = trailing(n)
    return prices.exact_mean(prices.from_units(F.sum(units).over(w), 4), F.count(units).over(w), 2)


def with_changes(staged: DataFrame) -> DataFrame:
    """Add previous close and price change against the previous stored row."""
    w = by_symbol()
    prev = F.lag("close").over(w)
    return staged.withColumns(
        {"prev_close": prev, "price_change": (F.col("close") - prev).cast(schema.DIFF)}
    )


def with_indicators(staged: DataFrame) -> DataFrame:
    """Indicator table: the 10 staged columns plus 13 indicator columns."""
    c = F.col
    w14 = trailing(14)
    changes = with_changes(staged).withColumns(
        {
            "change_units": F.coalesce(prices.in_units(c("price_change"), 4), F.lit(0).cast("bigint")),
            "units": prices.in_units(c("close"), 4),
        }
    ).withColumns(
        {
            "gain": F.greatest(c("change_units"), F.lit(0).cast("bigint")),
            "loss": F.greatest(-c("change_units"), F.lit(0).cast("bigint")),
            **prices.square_parts(c("units")),
        }
    )
    frame_sum = lambda column: F.sum(column).over(w14)
    rolled = changes.withColumns(
        {
            "pct_change": prices.pct_change(c("price_change"), c("prev_close")),
            "sma_7": _mean("units", 7).cast(schema.DEC2),
            "sma_14": _mean("units", 14).cast(schema.DEC2),
            "sma_30": _mean("units", LONGEST).cast(schema.DEC2),
            "volume_sma_14": prices.whole_mean(F.sum("volume").over(w14), F.count("volume").over(w14)),
            "n_units": F.count("units").over(w14),
            "sum_units": F.sum("units").over(w14),
            "sum_squares": prices.sum_of_squares(frame_sum),
            "high_14": F.max("high").over(w14),
            "low_14": F.min("low").over(w14),
            "rsi_14": prices.rsi(prices.from_units(frame_sum("gain"), 4), prices.from_units(frame_sum("loss"), 4)),
            "row_num": F.row_number().over(by_symbol()),
        }
    )
    out = rolled.withColumns(
        {
            "volatility_14": prices.stddev(c("n_units"), c("sum_units"), c("sum_squares"), 4),
            "price_vs_sma_14": prices.price_vs_sma(c("close"), c("sma_14")),
            "volume_signal": prices.volume_signal(c("volume"), c("volume_sma_14")),
            "indicators_valid": c("row_num") >= 14,
        }
    )
    return schema.conform(out, schema.INDICATORS)


def affected(bars: DataFrame, changed: DataFrame | None, reach: int = LONGEST - 1) -> DataFrame:
    """The bars that indicators must be worked out from after ``changed`` keys
    (symbol, date) got a new or another bar; None stands for the keys of all ``bars``.

    ``moved`` marks those whose own indicators can differ: the changed ones and
    the next ``reach`` of their symbol, as no frame is longer.  The others are
    what the frames of these look back on.  Windows over the result therefore
    give ``moved`` rows the same values as windows over whole histories.  Rows
    that share a (symbol, date) are moved together.
    """
    c = F.col
    if changed is None:
        return bars.withColumn("moved", c("symbol").isNotNull() & c("date").isNotNull())
    dates = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = bars.join(changed.select("symbol", "date").distinct().withColumn("changed", F.lit(True)), ["symbol", "date"], "left")
    # Places count the bars that staging keeps, as only these have indicators.
    rows = rows.withColumn("place", F.count_if(staging.usable()).over(dates))
    last = F.last(F.when(c("changed"), c("place")), ignorenulls=True).over(dates)
    rows = rows.withColumn("moved", F.coalesce(c("place") - last <= reach, F.lit(False)))
    rows = rows.withColumn("moved", F.max("moved").over(Window.partitionBy("symbol", "date")))
    following = F.min(F.when(c("moved"), c("place"))).over(by_symbol().rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return rows.withColumn("following", following).filter(c("following") - c("place") <= reach).select(*bars.columns, "moved")


def row_numbers(staged: DataFrame) -> DataFrame:
    """Position of each bar in its symbol's history and the validity flag."""
    rn = F.row_number().over(by_symbol())
    return staged.select(
        "symbol", "date", rn.cast("bigint").alias("row_num"), (rn >= 14).alias("indicators_valid")
    )


# Reference SQL (DuckDB dialect) for the bar positions and the trailing 14-bar
# range, over the staged bars; repeated dates are ordered as in ``ORDER``.
_STAGED = "(SELECT * FROM daily_bars WHERE symbol IS NOT NULL AND date IS NOT NULL AND close > 0)"
_SYMBOL_ORDER = (
    "PARTITION BY symbol ORDER BY date ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST, "
    "open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST"
)

ROW_NUMBERS_SQL = f"""
SELECT symbol, date, row_num, row_num >= 14 AS indicators_valid
FROM (SELECT symbol, date, CAST(row_number() OVER ({_SYMBOL_ORDER}) AS BIGINT) AS row_num FROM {_STAGED})
"""

TRAILING_RANGE_SQL = f"""
SELECT symbol, date,
       max(high) OVER ({_SYMBOL_ORDER} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS high_14,
       min(low) OVER ({_SYMBOL_ORDER} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS low_14
FROM {_STAGED}
"""
