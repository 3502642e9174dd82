"""Checks after each run against checks of whole tables.  All bars are made up."""

from __future__ import annotations

import datetime as dt
import random
import time
from decimal import Decimal

from comparison import assert_same_rows
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.check_history import CHECK, CheckHistory
from pricebars.operators import indicators, marts, quality, revisions, staging
from pricebars.plans import models

START = dt.date(2025, 1, 1)


def faulty_bars(chance: random.Random) -> list[tuple]:
    rows = []
    for symbol in ("AAA", "BBB", "CCC"):
        for day in range(0, 150, 2):
            close = Decimal(chance.randrange(1000, 2000)) / 100
            high, low = (close + 1, close - 1) if chance.random() > 0.05 else (close - 1, close + 1)
            rows.append((symbol, START + dt.timedelta(days=day), close if chance.random() > 0.1 else None, close if chance.random() > 0.03 else Decimal(0), high, low, 100 + day))
    return rows + [(s, d, o, c + 1, h, lo, v) for s, d, o, c, h, lo, v in chance.sample(rows, 12)] + [(None, START, None, Decimal(1), None, None, None), ("AAA", None, None, None, None, None, 5)]


def test_each_run_equals_a_check_of_everything(spark, tmp_path):
    chance = random.Random(3)
    rows = faulty_bars(chance)
    bars = spark.createDataFrame(rows, schema.struct_type(schema.RAW_BARS))
    moment = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    # An old bar of one symbol becomes unusable, another gets a new bar at the end.
    days = [[("AAA", START + dt.timedelta(days=62), None, Decimal(-1), None, None, 7), ("BBB", START + dt.timedelta(days=64), None, Decimal(9), Decimal(3), Decimal(4), 7)],
            [("CCC", START + dt.timedelta(days=151), Decimal(9), Decimal(9), Decimal(9), Decimal(9), 7)]]
    checks, folders = CheckHistory(spark, str(tmp_path)), []
    checks.start(bars)
    wanted, now = [bars], bars
    for run, changed in enumerate(days, 1):
        folders.append((checks.bars.folders(), checks.indicators.folders(), checks.indicator_faults.folders()))
        revised = spark.createDataFrame([(*r, moment + dt.timedelta(days=run)) for r in changed], schema.struct_type(schema.REVISIONS))
        checks.advance(run, revised, moment.date())
        now = revisions.upsert(now, revised)
        wanted.append(now)
        assert_same_rows(checks.indicators.read().collect(), indicators.with_indicators(staging.stage(now)).collect())
    checks.advance(2, revised, moment.date())  # repeated: adds nothing
    got: dict = {}
    for r in checks.rows().collect():
        got.setdefault(r.run, {})[tuple(r[c] for c in CHECK)] = (r.failing_rows, r.passed, r.change)
    assert sorted(got) == [0, 1, 2]
    before = None
    for run, table in enumerate(wanted):
        report = {tuple(r[c] for c in CHECK): (r.failing_rows, r.passed) for r in quality.run_checks(models.build(table).layers()).collect()}
        assert {k: v[:2] for k, v in got[run].items()} == report and len(report) == 47
        assert all(v[2] == (None if before is None else v[0] - before[k][0]) for k, v in got[run].items())
        before = report
    # The last run changed the end of May only: earlier months keep their files and counts.
    last = (checks.bars.folders(), checks.indicators.folders(), checks.indicator_faults.folders())
    for old, new in zip(folders[-1], last, strict=True):
        assert all(new.get(m) == old.get(m) for m in ("2025-01", "2025-02", "2025-03", "2025-04"))
    assert folders[-1][1]["2025-05"] != last[1].get("2025-06", last[1]["2025-05"])


def test_other_than_accepted_values_count_once_over_months(spark):
    rows = [bar for bar in faulty_bars(random.Random(4)) if bar[0] and bar[1]]
    layer = staging.stage(spark.createDataFrame(rows, schema.struct_type(schema.RAW_BARS))).replace(["UP", "FLAT"], ["SIDEWAYS", "LOST"], "price_direction")
    report = quality.report_of(spark, [quality.faults(layer, "stg_stock_price", F.month("date").cast("string"))])
    assert report.filter("table_name = 'stg_stock_price' and column_name = 'price_direction'").first().failing_rows == 2


def test_wrong_values_and_missing_ones_are_counted_in_one_pass(spark, tmp_path):
    bars = spark.createDataFrame([bar for bar in faulty_bars(random.Random(6)) if bar[0] and bar[1]], schema.struct_type(schema.RAW_BARS))
    odd = F.when(F.dayofmonth("date") < 9, F.concat(F.lit("ODD "), "symbol")).when(F.dayofmonth("date") > 20, F.col("volume_signal"))
    models.build(bars).fact.withColumns({"volume_signal": odd, "open": F.when(F.dayofmonth("date") > 5, F.col("open"))}).write.parquet(f"{tmp_path}/fact")
    fact = spark.read.parquet(f"{tmp_path}/fact")
    month = F.month("date").cast("string")
    found = {
        "fct_stock_price": quality.faults(fact, "fct_stock_price", month, "int_stock_indicators"),
        "agg_daily_market": quality.faults(marts.daily_market(fact), "agg_daily_market", month),
        "agg_stock_summary": quality.faults(marts.stock_summary(fact.unionByName(fact)).withColumn("first_date", F.lit(None).cast("date")), "agg_stock_summary", F.lit("all")),
    }
    scans = {table: rows._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") for table, rows in found.items()}
    # The keys of single bars are told apart in a pass of their own.
    assert scans == {"fct_stock_price": 2, "agg_daily_market": 1, "agg_stock_summary": 2}
    got = {tuple(r[c] for c in CHECK): r.failing_rows for r in quality.report_of(spark, list(found.values())).collect()}
    layers = {"int_stock_indicators": fact, "fct_stock_price": fact, "agg_daily_market": marts.daily_market(fact)}
    wanted = {tuple(r[c] for c in CHECK): r.failing_rows for r in quality.run_checks(layers, [ch for ch in quality.DECLARED if ch.table in layers]).collect()}
    assert {k: got[k] for k in wanted} == wanted
    assert wanted["accepted_values", "fct_stock_price", "volume_signal"] == 3 and wanted["not_null", "fct_stock_price", "open"] > 0 < wanted["unique", "fct_stock_price", "stock_price_key"]
    assert got["not_null", "agg_stock_summary", "first_date"] == 3


def test_repeated_keys_of_small_tables_are_found(spark):
    dates = [START, START, START, START + dt.timedelta(days=1), None, None]
    market = spark.createDataFrame([(d, 1) for d in dates], "date date, symbol_count long").withColumn("loaded_at", F.lit(None).cast("timestamp"))
    report = quality.report_of(spark, [quality.faults(market, "agg_daily_market", F.coalesce(F.month("date").cast("string"), F.lit("none")))])
    failing = {(r.check_name, r.column_name): r.failing_rows for r in report.filter("table_name = 'agg_daily_market'").collect()}
    assert failing == {("unique", "date"): 1, ("not_null", "date"): 2, ("not_null", "symbol_count"): 0, ("not_null", "loaded_at"): 6}


def test_checks_of_an_empty_table(spark, tmp_path):
    checks = CheckHistory(spark, str(tmp_path))
    checks.start(spark.createDataFrame([], schema.struct_type(schema.RAW_BARS)))
    assert [(r.failing_rows, r.passed, r.change) for r in checks.rows().collect()] == [(0, True, None)] * 47


def test_bars_are_checked_while_indicators_are_worked_out(spark, tmp_path, monkeypatch):
    checks, worked_out = CheckHistory(spark, str(tmp_path)), indicators.with_indicators

    def after_the_bars(staged):
        until = time.monotonic() + 60
        while checks.bar_faults.current_version() is None:
            assert time.monotonic() < until, "the check of the bars waits for their indicators"
            time.sleep(0.1)
        return worked_out(staged)

    monkeypatch.setattr(indicators, "with_indicators", after_the_bars)
    checks.start(spark.createDataFrame(faulty_bars(random.Random(5)), schema.struct_type(schema.RAW_BARS)))
    assert checks.rows().count() == 47
