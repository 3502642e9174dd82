"""Named jobs over a folder of stored tables.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
input tables (``<base>/<table>.parquet``) and returns the job's result as a
DataFrame.  Jobs that replace tables (loads, model tables, histories) write
them as versions under the session's warehouse (``pricebars.storage``), in a
namespace per input family, and return what they committed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.check_history import CheckHistory
from pricebars.functions import prices
from pricebars.histories import StoredHistory
from pricebars.operators import analytics, correlation
from pricebars.operators import fact as fact_ops
from pricebars.operators import forecast, history, ingest, marts, quality, revisions, staging, ticks
from pricebars.operators import indicators as ind_ops
from pricebars.plans import models, pipeline
from pricebars.sources import bars, tables

UTC = dt.timezone.utc
RUN_TS = fact_ops.DEFAULT_RUN_TS
FEED_RUN_DATE = dt.date(2025, 12, 31)


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_raw_bars(spark, base)


def _staged(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage(_raw(spark, base))


def _indicators(spark: SparkSession, base: str) -> DataFrame:
    return ind_ops.with_indicators(_staged(spark, base))


def _fact(spark: SparkSession, base: str) -> DataFrame:
    return fact_ops.fact_prices(_indicators(spark, base), RUN_TS)


def _wh(spark: SparkSession, namespace: str) -> pipeline.Warehouse:
    return pipeline.Warehouse.of(spark, namespace)


def _dedup_bars(spark: SparkSession, base: str) -> DataFrame:
    return ingest.without_repeated_keys(_raw(spark, base))


# --- bars from shared tables -------------------------------------------------

def bars_event_type(spark: SparkSession, base: str) -> DataFrame:
    return bars.bars_from_events(tables.read_table(spark, base, "events"))


def bars_brand(spark: SparkSession, base: str) -> DataFrame:
    return bars.bars_by_brand(tables.read_table(spark, base, "lineitem"), tables.read_table(spark, base, "part"))


def bars_supplier(spark: SparkSession, base: str) -> DataFrame:
    return bars.bars_by_supplier(tables.read_table(spark, base, "lineitem"))


def summary_supplier(spark: SparkSession, base: str) -> DataFrame:
    """Symbol summary over supplier bars, replaced as one table."""
    summary = models.build(bars_supplier(spark, base), RUN_TS).summary
    return _wh(spark, "supplier").table(pipeline.SUMMARY).replace_and_read(summary)


def market_brand(spark: SparkSession, base: str) -> DataFrame:
    """Market figures over brand bars, replaced as one table."""
    market = models.build(bars_brand(spark, base), RUN_TS).market
    return _wh(spark, "brand").table(pipeline.MARKET).replace_and_read(market).orderBy(F.desc("date"))


# --- load of the extract and the raw table -----------------------------------

def load_raw_bars(spark: SparkSession, base: str) -> DataFrame:
    return pipeline.load_feed(_wh(spark, "feed"), tables.read_feed(spark, base))


def ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, "feed")
    pipeline.load_feed(wh, tables.read_feed(spark, base))
    return wh.table(pipeline.REJECTS).read()


def load_report(spark: SparkSession, base: str) -> DataFrame:
    return ingest.load_counts(ingest.judged(tables.read_feed(spark, base)))


def raw_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Checks the table as stored (no schema imposed on read)."""
    return ingest.raw_schema_check(tables.read_table(spark, base, "daily_bars"))


def dup_keys(spark: SparkSession, base: str) -> DataFrame:
    return ingest.duplicate_keys(_raw(spark, base))


def weekday_filter(spark: SparkSession, base: str) -> DataFrame:
    return ingest.weekdays_only(_raw(spark, base))


def lookback_filter(spark: SparkSession, base: str) -> DataFrame:
    return ingest.lookback(_raw(spark, base), FEED_RUN_DATE, 180)


def _backfill(spark: SparkSession, base: str, wh: pipeline.Warehouse) -> DataFrame:
    split = ingest.backfill_split(tables.read_table(spark, base, "daily_bars"))
    split = wh.table("stock_price_split").replace_and_read(split)
    good = split.filter(F.col("reason").isNull()).drop("reason")
    ingest.enforce_raw_schema(good)
    wh.table("stock_price_refused").replace(
        schema.conform(split.filter(F.col("reason").isNotNull()), ingest.REFUSED)
    )
    return pipeline.replace_raw(wh, good)


def backfill_raw_bars(spark: SparkSession, base: str) -> DataFrame:
    """First load of the stored history: refused rows set aside with a reason."""
    return _backfill(spark, base, _wh(spark, "backfill"))


def upsert_bar_revisions(spark: SparkSession, base: str) -> DataFrame:
    merged = revisions.upsert(_raw(spark, base), tables.read_revisions(spark, base))
    return pipeline.replace_raw(_wh(spark, "revisions"), merged)


def indicators_after_revisions(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, "revisions")
    raw = pipeline.replace_raw(wh, revisions.upsert(_raw(spark, base), tables.read_revisions(spark, base)))
    return wh.table(pipeline.INDICATORS).replace_and_read(ind_ops.with_indicators(staging.stage(raw)))


# --- model layers ------------------------------------------------------------

def stg_prices(spark: SparkSession, base: str) -> DataFrame:
    return _staged(spark, base)


def win_lag(spark: SparkSession, base: str) -> DataFrame:
    return _indicators(spark, base).select("symbol", "date", "close", "price_change", "pct_change")


def win_sma(spark: SparkSession, base: str) -> DataFrame:
    return _indicators(spark, base).select("symbol", "date", "sma_7", "sma_14", "sma_30", "volume_sma_14")


def win_volatility(spark: SparkSession, base: str) -> DataFrame:
    return _indicators(spark, base).select("symbol", "date", "volatility_14")


def win_range(spark: SparkSession, base: str) -> DataFrame:
    return _indicators(spark, base).select("symbol", "date", "high_14", "low_14")


def win_rownum(spark: SparkSession, base: str) -> DataFrame:
    return ind_ops.row_numbers(_staged(spark, base))


def rsi(spark: SparkSession, base: str) -> DataFrame:
    return _indicators(spark, base).select("symbol", "date", "rsi_14")


def signals(spark: SparkSession, base: str) -> DataFrame:
    return _indicators(spark, base).select(
        "symbol", "date", "price_vs_sma_14", "volume_signal",
        prices.rsi_signal(F.col("rsi_14")).alias("rsi_signal"),
    )


def price_position(spark: SparkSession, base: str) -> DataFrame:
    return _indicators(spark, base).select(
        "symbol", "date",
        prices.price_position(F.col("close"), F.col("high_14"), F.col("low_14")).alias("price_position_pct"),
    )


def surrogate_key(spark: SparkSession, base: str) -> DataFrame:
    return _staged(spark, base).select(
        "symbol", "date", prices.surrogate_key(F.col("symbol"), F.col("date")).alias("stock_price_key")
    )


def indicators(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, "main").table(pipeline.INDICATORS).replace_and_read(_indicators(spark, base))


def fct_prices(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, "main").table(pipeline.FACT).replace_and_read(_fact(spark, base))


def fct_valid(spark: SparkSession, base: str) -> DataFrame:
    return schema.conform(fact_ops.valid_only(_fact(spark, base)), schema.FACT_VALID)


def latest_values(spark: SparkSession, base: str) -> DataFrame:
    return marts.latest_values(fact_ops.valid_only(_fact(spark, base)))


def agg_stock_summary(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, "main").table(pipeline.SUMMARY).replace_and_read(marts.stock_summary(_fact(spark, base), RUN_TS))


def agg_daily_market(spark: SparkSession, base: str) -> DataFrame:
    out = _wh(spark, "main").table(pipeline.MARKET).replace_and_read(marts.daily_market(_fact(spark, base), RUN_TS))
    return out.orderBy(F.desc("date"))


def build_models(spark: SparkSession, base: str) -> DataFrame:
    """Model run over the stored bars; returns the committed market table."""
    m = pipeline.build_models(_wh(spark, "main"), _raw(spark, base), RUN_TS)
    return m.market.orderBy(F.desc("date"))


# --- data checks ---------------------------------------------------------------

def _built(spark: SparkSession, base: str) -> models.Models:
    """Layers over all stored bars, written once so every check reads tables."""
    return pipeline.build_models(_wh(spark, "checks"), _raw(spark, base), RUN_TS)


def dq_report(spark: SparkSession, base: str) -> DataFrame:
    built = _built(spark, base)
    return quality.run_checks(built.layers(), seen=built.seen)


def dq_history(spark: SparkSession, base: str) -> DataFrame:
    """Every check on the stored bars, and again after each day of revisions."""
    wh, revs = _wh(spark, "check_history"), tables.read_revisions(spark, base)
    checks = CheckHistory(spark, f"{wh.root}/{wh.namespace}/{uuid.uuid4().hex}")
    checks.start(_raw(spark, base))
    for run, day in enumerate(pipeline.distinct_days(revs, "revised_at"), 1):
        checks.advance(run, revs.filter(prices.utc_date(F.col("revised_at")) == F.lit(day)), day)
    return checks.rows()


def _report_of(spark: SparkSession, base: str, kind: str) -> DataFrame:
    built = _built(spark, base)
    return quality.run_checks(built.layers(), quality.checks_of(kind), built.seen)


def _direct_report(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """For checks that read a layer or two once each, which need no stored tables."""
    return quality.run_checks(models.build(_raw(spark, base), RUN_TS).layers(), quality.checks_of(kind))


def dq_not_null(spark: SparkSession, base: str) -> DataFrame:
    return _report_of(spark, base, quality.NOT_NULL)


def dq_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    return _report_of(spark, base, quality.UNIQUE)


def dq_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    return _direct_report(spark, base, quality.ACCEPTED)


def dq_expressions(spark: SparkSession, base: str) -> DataFrame:
    return _direct_report(spark, base, quality.EXPRESSION)


def dq_high_low(spark: SparkSession, base: str) -> DataFrame:
    return quality.failing_rows(_staged(spark, base), quality.high_below_low(), ["symbol", "date", "high", "low"])


def dq_close_range(spark: SparkSession, base: str) -> DataFrame:
    return quality.failing_rows(
        _staged(spark, base), quality.close_outside_range(), ["symbol", "date", "high", "low", "close"]
    )


def dq_rsi_range(spark: SparkSession, base: str) -> DataFrame:
    return quality.failing_rows(_fact(spark, base), quality.rsi_out_of_range(), ["symbol", "date", "rsi_14"])


def layer_schema_check(spark: SparkSession, base: str) -> DataFrame:
    """Declared columns of every layer against those it is stored with after a
    model run over all bars.  The job stops at the first layer that differs."""
    layers = _built(spark, base).layers()
    quality.require_layer_schemas(layers)
    return quality.layer_schema_report(spark, layers)


def snapshot_gate(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, "gate")
    m = pipeline.build_models(wh, _raw(spark, base), RUN_TS)
    return pipeline.gate_and_snapshot(wh, m, RUN_TS)


def test_gate_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Model run on the contract-conform raw table, every check, then the gate.

    The raw table is the backfill of the stored bars (rows breaking the raw
    contract set aside).  Returns the check report with the gate's decision
    on every row; both histories advance only when no check fails.
    """
    wh = _wh(spark, "gated")
    m = pipeline.build_models(wh, _backfill(spark, base, wh), RUN_TS)
    taken = pipeline.gate_and_snapshot(wh, m, RUN_TS).first()["snapshot_taken"]
    return wh.table(pipeline.CHECKS).read().withColumn("snapshot_taken", F.lit(taken))


def daily_refresh_run(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled run on the extract of 2025-12-31: load, models, checks, snapshots."""
    run_ts = dt.datetime(2026, 1, 1, tzinfo=UTC)
    return pipeline.daily_refresh(_wh(spark, "daily"), tables.read_feed(spark, base), run_ts)


# --- change histories ------------------------------------------------------------

SNAP1_TS = dt.datetime(2025, 7, 1, tzinfo=UTC)
SNAP2_TS = dt.datetime(2026, 1, 1, tzinfo=UTC)
DAILY2_TS = dt.datetime(2026, 1, 10, tzinfo=UTC)
AS_OF = dt.datetime(2025, 12, 1, tzinfo=UTC)
REPLAY0_TS = dt.datetime(2026, 1, 2, tzinfo=UTC)


def _summary_source(raw: DataFrame, run_ts) -> DataFrame:
    fct = fact_ops.fact_prices(ind_ops.with_indicators(staging.stage(raw)), run_ts)
    return history.summary_source(marts.stock_summary(fct, run_ts))


def _daily_source(raw: DataFrame, run_ts) -> DataFrame:
    fct = fact_ops.fact_prices(ind_ops.with_indicators(staging.stage(raw)), run_ts)
    return history.daily_source(fact_ops.valid_only(fct))


def _snap_summary_history(spark: SparkSession, base: str, wh: pipeline.Warehouse) -> StoredHistory:
    clean = _dedup_bars(spark, base)
    stored = wh.history(pipeline.SNAP_SUMMARY)
    stored.reset()
    first = clean.filter(F.col("date") <= F.lit(dt.date(2025, 6, 30)))
    pipeline.advance_history(wh, pipeline.SNAP_SUMMARY, _summary_source(first, SNAP1_TS), SNAP1_TS)
    pipeline.advance_history(wh, pipeline.SNAP_SUMMARY, _summary_source(clean, SNAP2_TS), SNAP2_TS)
    return stored


def snap_summary(spark: SparkSession, base: str) -> DataFrame:
    return _snap_summary_history(spark, base, _wh(spark, "snap_summary")).rows()


def summary_as_of(spark: SparkSession, base: str) -> DataFrame:
    return _snap_summary_history(spark, base, _wh(spark, "summary_as_of")).as_of(AS_OF).select(
        "symbol", "trading_days", "latest_close", "latest_rsi", "latest_rsi_signal",
        "period_low", "period_high", "avg_close", "valid_from",
    )


def snap_daily(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, "snap_daily")
    clean = _dedup_bars(spark, base)
    stored = wh.history(pipeline.SNAP_DAILY)
    stored.reset()
    pipeline.advance_history(wh, pipeline.SNAP_DAILY, _daily_source(clean, SNAP2_TS), SNAP2_TS)
    revised = revisions.upsert(clean, tables.read_revisions(spark, base))
    pipeline.advance_history(wh, pipeline.SNAP_DAILY, _daily_source(revised, DAILY2_TS), DAILY2_TS)
    return stored.rows()


def history_replay(spark: SparkSession, base: str) -> DataFrame:
    """Run 0, then one summary snapshot per revision publication day."""
    wh = _wh(spark, "history_replay")
    clean = _dedup_bars(spark, base)
    revs = tables.read_revisions(spark, base)
    return pipeline.replay_revision_days(wh, clean, revs, REPLAY0_TS, _summary_source, fresh=True)


# --- trades ---------------------------------------------------------------------

def trades_clean(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, "ticks")
    landed = tables.read_ticks(spark, base)
    wh.table("trades_quarantine").replace(ticks.distinct_trades(ticks.without_price(landed)))
    return wh.table("trades").replace_and_read(ticks.distinct_trades(ticks.with_price(landed)))


def bars_from_ticks(spark: SparkSession, base: str) -> DataFrame:
    return ticks.daily_bars(tables.read_ticks(spark, base))


def _tick_raw(spark: SparkSession, base: str) -> DataFrame:
    return schema.conform(bars_from_ticks(spark, base), schema.RAW_BARS)


def indicators_from_ticks(spark: SparkSession, base: str) -> DataFrame:
    return ind_ops.with_indicators(staging.stage(_tick_raw(spark, base)))


def market_from_ticks(spark: SparkSession, base: str) -> DataFrame:
    fct = fact_ops.fact_prices(indicators_from_ticks(spark, base), RUN_TS)
    return marts.daily_market(fct, RUN_TS)


def summary_from_ticks(spark: SparkSession, base: str) -> DataFrame:
    fct = fact_ops.fact_prices(indicators_from_ticks(spark, base), RUN_TS)
    return marts.stock_summary(fct, RUN_TS)


def approx_daily_symbol_count(spark: SparkSession, base: str) -> DataFrame:
    return ticks.approx_symbols_per_day(tables.read_ticks(spark, base))


def price_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Trend forecast of the next closes per symbol from the stored bars."""
    return forecast.trend_forecast(staging.stage(_raw(spark, base)))


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Held-out error of the trend forecast per symbol: fitted without each
    symbol's last five bars, scored against their closes."""
    return forecast.forecast_accuracy(staging.stage(_raw(spark, base)))


# --- analyses -------------------------------------------------------------------

def ema_12(spark: SparkSession, base: str) -> DataFrame:
    """12-bar exponential moving average of the staged closes."""
    return analytics.exponential_average(_staged(spark, base), 12)


def reconcile_bars(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars against those built from trades."""
    return analytics.reconcile(_raw(spark, base), bars_from_ticks(spark, base))


def trades_with_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Every trade with what the indicators said before its trading day."""
    trades = _wh(spark, "trade_context").table("trades").replace_and_read(ticks.distinct_trades(tables.read_ticks(spark, base)))
    raw = schema.conform(ticks.bars_of_trades(ticks.with_price(trades)), schema.RAW_BARS)
    return analytics.with_last_indicators(trades, ind_ops.with_indicators(staging.stage(raw)))


def signal_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Moves of the close after each value of the trading signals."""
    return analytics.signal_outcomes(fact_ops.valid_only(_fact(spark, base)))


def stock_risk(spark: SparkSession, base: str) -> DataFrame:
    """Deepest fall and market sensitivity per symbol."""
    fct = _wh(spark, "risk").table(pipeline.FACT).replace_and_read(_fact(spark, base))
    return analytics.risk(fct, marts.daily_market(fct, RUN_TS))


def rsi_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Positions that trading on the RSI signal would have taken."""
    return analytics.rsi_positions(fact_ops.valid_only(_fact(spark, base)))


def signals_revised(spark: SparkSession, base: str) -> DataFrame:
    """Signals that bar revisions turned; only revised symbols are worked out."""
    revs = tables.read_revisions(spark, base)
    bars = _raw(spark, base).join(revs.select("symbol").distinct(), "symbol", "left_semi")
    facts = lambda raw: fact_ops.fact_prices(ind_ops.with_indicators(staging.stage(raw)), RUN_TS)
    return analytics.turned_signals(facts(bars), facts(revisions.upsert(bars, revs)), revs)


def correlated_symbols(spark: SparkSession, base: str) -> DataFrame:
    """The ten symbols whose daily returns move most like each one's."""
    symbols = _raw(spark, base).select("symbol").distinct().count()
    return correlation.correlated_peers(_fact(spark, base), groups=max(1, -(-symbols // correlation.GROUP_SYMBOLS)))
