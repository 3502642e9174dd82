"""Closing-price forecast per symbol, the job that follows the daily load.

A least-squares trend of close against bar position over each symbol's last
``window`` staged bars, projected onto the next ``horizon`` weekdays.  The fit
is plain SQL aggregation (``regr_slope`` / ``regr_intercept``) in one
``groupBy(symbol)``, so it runs on the executors with map-side partial
aggregation; the bar position comes from a window over the symbol's bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST = [
    ("symbol", "string"),
    ("last_date", "date"),
    ("horizon", "int"),
    ("forecast_date", "date"),
    ("forecast_close", "double"),
    ("trend_per_bar", "double"),
    ("residual_stddev", "double"),
    ("fit_bars", "bigint"),
]


def trend_forecast(staged: DataFrame, window: int = 30, horizon: int = 5) -> DataFrame:
    """Forecast rows (symbol, horizon 1..n) from a linear trend of close."""
    c = F.col
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("y"))
    recent = (
        staged.select("symbol", "date", c("close").cast("double").alias("y"))
        .withColumn("back", F.row_number().over(latest_first))
        .filter(c("back") <= window)
        .withColumn("x", -c("back").cast("double"))
    )
    fit = recent.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("fit_bars"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean_y"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    # A single bar has no trend: the forecast is that close.
    slope = F.coalesce(c("slope"), F.lit(0.0))
    intercept = F.coalesce(c("intercept"), c("mean_y"))
    sse = c("syy") - F.when(c("sxx") > 0, c("sxy") * c("sxy") / c("sxx")).otherwise(F.lit(0.0))
    resid = F.when(c("fit_bars") > 2, F.sqrt(F.greatest(sse, F.lit(0.0)) / (c("fit_bars") - 2)))
    days = F.filter(
        F.sequence(F.date_add(c("last_date"), 1), F.date_add(c("last_date"), 2 * horizon + 4)),
        lambda d: F.weekday(d) < 5,
    )
    out = fit.select(
        "symbol", "last_date", "fit_bars", slope.alias("trend"), intercept.alias("level"),
        resid.alias("residual_stddev"),
        F.posexplode(F.slice(days, 1, horizon)).alias("pos", "forecast_date"),
    )
    return out.select(
        "symbol",
        "last_date",
        (c("pos") + 1).cast("int").alias("horizon"),
        "forecast_date",
        F.round(c("level") + c("trend") * (c("pos") + 0.0), 4).alias("forecast_close"),
        c("trend").alias("trend_per_bar"),
        "residual_stddev",
        "fit_bars",
    )


ACCURACY = [
    ("symbol", "string"),
    ("fit_last_date", "date"),
    ("fit_bars", "bigint"),
    ("test_bars", "bigint"),
    ("mae", "double"),
    ("rmse", "double"),
    ("mape_pct", "double"),
    ("naive_mae", "double"),
    ("skill", "double"),
]


def forecast_accuracy(staged: DataFrame, window: int = 30, horizon: int = 5) -> DataFrame:
    """Held-out error of ``trend_forecast`` per symbol.

    Each symbol's last ``horizon`` bars are held out; the forecast is fitted
    on the bars before them and its h-th value is compared with the h-th held
    out close.  ``naive_mae`` is the error of repeating the last fitted close,
    and ``skill`` is ``1 - mae / naive_mae`` (NULL when the naive error is 0).
    Symbols with ``horizon`` bars or fewer have nothing to fit and are absent.
    """
    c = F.col
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("close"))
    ranked = staged.select("symbol", "date", "close").withColumn("back", F.row_number().over(latest_first))
    fitted = trend_forecast(ranked.filter(c("back") > horizon).drop("back"), window, horizon)
    last_fit_close = F.max(F.when(c("back") == horizon + 1, c("close"))).over(Window.partitionBy("symbol"))
    held_out = (
        ranked.withColumn("last_fit_close", last_fit_close.cast("double"))
        .filter(c("back") <= horizon)
        .select(
            "symbol",
            (F.lit(horizon + 1) - c("back")).cast("int").alias("horizon"),
            c("close").cast("double").alias("actual"),
            "last_fit_close",
        )
    )
    err = c("forecast_close") - c("actual")
    scored = fitted.join(held_out, ["symbol", "horizon"])
    out = scored.groupBy("symbol").agg(
        F.max("last_date").alias("fit_last_date"),
        F.max("fit_bars").alias("fit_bars"),
        F.count(F.lit(1)).alias("test_bars"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(c("actual") != 0, F.abs(err) / F.abs(c("actual")) * 100)).alias("mape_pct"),
        F.avg(F.abs(c("last_fit_close") - c("actual"))).alias("naive_mae"),
    )
    return out.select(
        *[n for n, _ in ACCURACY if n != "skill"],
        F.when(c("naive_mae") > 0, 1 - c("mae") / c("naive_mae")).alias("skill"),
    )
