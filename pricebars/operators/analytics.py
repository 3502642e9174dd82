"""Analyses on top of bars, indicators and trades.

Each works per symbol on daily rows, or on counts of them, so the busiest
symbol costs no more than any other; trades only meet one row per symbol and
date.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricebars.functions import prices
from pricebars.operators import ticks
from pricebars.operators.indicators import by_symbol

DEC2 = "decimal(18,2)"
SIGNALS = ("rsi_signal", "price_vs_sma_14", "volume_signal")
HORIZONS = (7, 14, 30)


def exponential_average(staged: DataFrame, span: int = 12, piece: int = 64) -> DataFrame:
    """Exponential moving average of close over all earlier bars of a symbol.

    Every value needs the one before it, which no window frame expresses.  But
    inside a piece of ``piece`` bars the average is a weighted sum, which running
    sums give once each close is scaled by its place; and what came before enters
    through the sums of whole pieces, which fade by the same factor for every
    bar.  Pieces far enough back fade below the precision of a double.
    """
    share = 2 / (span + 1)
    fade, name, c = 1 - share, f"ema_{span}", F.col
    rows = staged.select("symbol", "date", "close", (F.row_number().over(by_symbol()) - 1).cast("long").alias("at"))
    rows = rows.withColumns({"piece": F.floor(c("at") / piece), "place": c("at") % piece})
    # The first bar counts in full.
    value = c("close").cast("double") * F.when(c("at") == 0, 1.0).otherwise(share)
    so_far = Window.partitionBy("symbol", "piece").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("inside", F.sum(value * F.pow(F.lit(fade), -c("place"))).over(so_far) * F.pow(F.lit(fade), c("place")))
    pieces = Window.partitionBy("symbol").orderBy("piece")
    whole = F.when(c("place") == piece - 1, c("inside"))
    felt = math.ceil(math.log(1e-18) / math.log(fade) / piece)
    carried = sum(F.coalesce(F.sum(whole).over(pieces.rangeBetween(-back, -back)), F.lit(0.0)) * fade ** (piece * (back - 1)) for back in range(1, felt + 1))
    rows = rows.withColumns({"carried": carried, "low": F.min("close").over(_so_far()), "high": F.max("close").over(_so_far())})
    # Rounding must not lead outside the closes so far.
    average = c("inside") + c("carried") * F.pow(F.lit(fade), c("place") + 1)
    return rows.select("symbol", "date", "close", F.least(c("high").cast("double"), F.greatest(c("low").cast("double"), average)).alias(name))


def _so_far() -> WindowSpec:
    """The row of a symbol and all before it, by place."""
    return Window.partitionBy("symbol").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def reconcile(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Stored bars against bars built from trades, one row per symbol and date.

    Stored values are compared only where the key is stored once.
    """
    c = F.col
    once = lambda name: F.when(F.count(F.lit(1)) == 1, F.max(name))
    left = stored.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("n"), once("close").alias("stored_close"), once("volume").alias("stored_volume"))
    right = built.select("symbol", "date", c("close").alias("trades_close"), c("volume").alias("trades_volume"), F.lit(True).alias("traded"))
    status = (F.when(c("n").isNull(), "only_trades").when(c("n") > 1, "repeated").when(c("traded").isNull(), "only_stored").otherwise("both"))
    off = (c("stored_close") - c("trades_close")) * 100 / F.nullif(c("trades_close"), F.lit(0).cast("decimal(12,4)"))
    return left.join(right, ["symbol", "date"], "full_outer").select(
        "symbol", "date", status.alias("status"), F.coalesce("n", F.lit(0)).cast("long").alias("stored_rows"), "stored_close", "trades_close",
        F.round(off, 2).cast(DEC2).alias("close_diff_pct"), "stored_volume", "trades_volume", (c("stored_volume") - c("trades_volume")).alias("volume_diff"))


def known_before(days: DataFrame, bars: DataFrame) -> DataFrame:
    """For each (symbol, date) of ``days`` and ``bars`` the column ``bar`` of the
    symbol's last earlier row of ``bars``; NULL if there is none."""
    before = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return days.join(bars, ["symbol", "date"], "full_outer").select("symbol", "date", F.last("bar", ignorenulls=True).over(before).alias("bar"))


def with_last_indicators(trades: DataFrame, indicators: DataFrame) -> DataFrame:
    """Trades with the indicator values of their symbol's last earlier bar.

    The bar is looked up once for each symbol and trading date, not for each
    trade.
    """
    dated = trades.withColumn("date", ticks.trade_date())
    bar = F.struct(F.col("date").alias("bar_date"), F.col("close").alias("prev_close"), "sma_14", "volatility_14", "rsi_14", "indicators_valid")
    days = known_before(dated.select("symbol", "date").distinct(), indicators.select("symbol", "date", bar.alias("bar")))
    return dated.join(days, ["symbol", "date"], "left").select("trade_id", "symbol", "ts", "price", "qty", "bar.*")


def signal_outcomes(valid: DataFrame) -> DataFrame:
    """How closes moved over the bars after each signal value.

    Rows are first added up by the three signals together, a few dozen
    groups, and only those are spread over signals and horizons.
    """
    close = F.col("close").cast("double")
    moved = valid.select(*SIGNALS, *(((F.lead("close", h).over(by_symbol()).cast("double") - close) / close * 100).alias(f"r{h}") for h in HORIZONS))
    sums = [f(F.col(f"r{h}")).alias(f"{name}{h}") for h in HORIZONS for name, f in (("n", F.count), ("sum", F.sum), ("up", lambda r: F.count_if(r > 0)))]
    cells = [F.struct(F.lit(s).alias("signal"), F.col(s).alias("signal_value"), F.lit(h).alias("horizon"), *(F.col(f"{n}{h}").alias(n) for n in ("n", "sum", "up")))
             for s in SIGNALS for h in HORIZONS]
    spread = moved.groupBy(*SIGNALS).agg(*sums).select(F.explode(F.array(*cells)).alias("c")).select("c.*").filter("n > 0")
    bars = F.sum("n")
    return spread.groupBy("signal", "signal_value", "horizon").agg(bars.alias("bars"), (F.sum("sum") / bars).alias("avg_return"), (F.sum("up") * 100 / bars).alias("rise_pct"))


def risk(fact: DataFrame, market: DataFrame) -> DataFrame:
    """Per symbol, the deepest fall from an earlier high, and beta: how its
    daily returns move with the mean return of all symbols."""
    c = F.col
    peak = F.max("close").over(by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = fact.select("symbol", "date", c("pct_change").cast("double").alias("own"), F.round((peak - c("close")) * 100 / peak, 2).cast(DEC2).alias("fall"))
    rows = rows.join(market.select("date", c("avg_pct_change").cast("double").alias("avg")), "date", "left")
    rows = rows.withColumn("avg", F.when(c("own").isNotNull(), c("avg")))
    deepest = F.min(F.struct((-c("fall")).alias("fall"), "date"))
    beta = F.when(F.min("avg") < F.max("avg"), F.covar_pop("own", "avg") / F.var_pop("avg"))
    return rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.max("fall").alias("max_drawdown_pct"), deepest["date"].alias("trough_date"), beta.alias("beta"))


def rsi_positions(valid: DataFrame) -> DataFrame:
    """Positions bought on an oversold and sold on the next overbought row.

    While a position is open further oversold rows change nothing, and without
    one neither do overbought rows.  So only rows where the signal turns count:
    they alternate, and each purchase ends at the turn after it.
    """
    c, rows = F.col, Window.partitionBy("symbol").orderBy("at")
    placed = valid.select("symbol", "date", "close", "rsi_signal", F.row_number().over(by_symbol()).cast("long").alias("at"))
    placed = placed.withColumn("last", F.count(F.lit(1)).over(Window.partitionBy("symbol"))).filter(c("rsi_signal").isin("OVERSOLD", "OVERBOUGHT"))
    turns = placed.withColumn("before", F.lag("rsi_signal").over(rows)).filter(~c("before").eqNullSafe(c("rsi_signal")))
    sold = F.lead(F.struct("date", "close", "at")).over(rows)
    bought = turns.withColumn("sold", sold).filter("rsi_signal = 'OVERSOLD'")
    return bought.select(
        "symbol", F.row_number().over(rows).cast("long").alias("position"), c("date").alias("entry_date"), c("close").alias("entry_close"),
        c("sold.date").alias("exit_date"), c("sold.close").alias("exit_close"), (F.coalesce("sold.at", "last") - c("at")).alias("bars_held"),
        prices.pct_change(c("sold.close") - c("close"), c("close")).alias("return_pct"))


def turned_signals(before: DataFrame, after: DataFrame, revised: DataFrame) -> DataFrame:
    """Signals of ``before`` that have another value, or no row, in ``after``.

    Both are fact rows; of those that share a symbol and date the last counts.
    ``own_revision`` tells whether ``revised`` has the very key, or only other
    days of the symbol.
    """
    c, key = F.col, ["symbol", "date"]

    def last(fact: DataFrame, name: str) -> DataFrame:
        placed = fact.select(*key, F.struct(*SIGNALS).alias("signals"), F.row_number().over(by_symbol()).alias("at"))
        return placed.groupBy(*key).agg(F.max_by("signals", "at").alias(name))

    both = last(before, "old").join(last(after, "new"), key, "left").join(revised.select(*key).distinct().withColumn("own", F.lit(True)), key, "left")
    each = F.array(*[F.struct(F.lit(s).alias("signal"), c("old")[s].alias("old_value"), c("new")[s].alias("new_value")) for s in SIGNALS])
    rows = both.select(*key, F.explode(each).alias("s"), F.coalesce("own", F.lit(False)).alias("own_revision"))
    return rows.select(*key, "s.*", "own_revision").filter("old_value is not null and not old_value <=> new_value")
