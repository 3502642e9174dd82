"""Indicators, marts and analyses against plain fractions in Python.

All bars and trades are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.operators import analytics, fact, marts, staging, ticks
from pricebars.operators import indicators as ind_ops
from pricebars.plans import models

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 1, 1, tzinfo=UTC)


def rounded(x: Fraction | None, digits: int = 2) -> Decimal | None:
    if x is None:
        return None
    whole = (abs(x) * 10**digits + Fraction(1, 2)) // 1
    return Decimal(int(whole) * (1 if x >= 0 else -1)).scaleb(-digits)


def made_up_bars() -> list[tuple]:
    chance = random.Random(5)
    rows, price = [], {"AAA": 1000, "BBB": 52000, "FLAT": 300}
    for day in range(60):
        for symbol in price:
            if symbol == "BBB" and 20 <= day < 31:  # a gap in trading
                continue
            if symbol != "FLAT":
                price[symbol] = max(50, price[symbol] + chance.randrange(-price[symbol] // 20, price[symbol] // 20 + 1))
            close = Decimal(price[symbol]) / 100
            open_ = None if day == 7 else close if symbol == "FLAT" else close + Decimal(chance.randrange(-99, 100)) / 1000
            wide = Decimal(0) if symbol == "FLAT" else Decimal("0.5")
            rows.append((symbol, dt.date(2025, 1, 1) + dt.timedelta(day), open_, close, close + wide, close - wide, chance.choice([100, 900, 5000])))
    date, again = rows[90][1], rows[90]
    return rows + [again, (again[0], date, again[2], again[3] + 1, again[4], again[5], 77)]  # one date three times


@pytest.fixture(scope="module")
def built(spark):
    return models.build(spark.createDataFrame(made_up_bars(), schema.struct_type(schema.RAW_BARS)), RUN)


@pytest.fixture(scope="module")
def histories() -> dict[str, list[dict]]:
    """Every row of each symbol in order, with its values worked out."""
    out: dict[str, list[dict]] = {}
    order = lambda r: [(x is not None, x or 0) for x in (r[3], r[6], r[2], r[4], r[5])]
    for row in sorted(made_up_bars(), key=lambda r: (r[0], r[1], order(r))):
        out.setdefault(row[0], []).append(dict(zip(("symbol", "date", "open", "close", "high", "low", "volume"), row, strict=True)))
    for rows in out.values():
        closes = [Fraction(r["close"]) for r in rows]
        moves = [None, *(b - a for a, b in zip(closes, closes[1:], strict=False))]
        for i, r in enumerate(rows):
            last = lambda n, xs, i=i: xs[max(0, i - n + 1) : i + 1]
            mean = lambda xs: sum(xs, Fraction(0)) / len(xs)
            up, down = (sum((max(0, s * m) for m in last(14, moves) if m is not None), Fraction(0)) for s in (1, -1))
            high, low = max(x["high"] for x in last(14, rows)), min(x["low"] for x in last(14, rows))
            volume = rounded(mean([Fraction(x["volume"]) for x in last(14, rows)]), 0)
            r |= {f"sma_{n}": rounded(mean(last(n, closes))) for n in (7, 14, 30)}
            r |= {
                "price_change": None if i == 0 else rounded(moves[i], 4), "pct_change": None if i == 0 else rounded(moves[i] * 100 / closes[i - 1]),
                "volume_sma_14": float(volume), "high_14": high, "low_14": low, "row_num": i + 1, "indicators_valid": i >= 13,
                "rsi_14": Decimal(100) if down == 0 else rounded(100 * up / (up + down)),
                "price_vs_sma_14": "ABOVE_SMA" if r["close"] > r["sma_14"] else "BELOW_SMA" if r["close"] < r["sma_14"] else "AT_SMA",
                "volume_signal": "HIGH_VOLUME" if r["volume"] > volume * Decimal("1.5") else "LOW_VOLUME" if r["volume"] < volume / 2 else "NORMAL_VOLUME",
                "price_position_pct": Decimal(50) if high == low else rounded((closes[i] - Fraction(low)) * 100 / Fraction(high - low)),
                "price_direction": "FLAT" if r["open"] is None or r["open"] == r["close"] else "UP" if r["close"] > r["open"] else "DOWN",
            }
            r["rsi_signal"] = "OVERBOUGHT" if r["rsi_14"] >= 70 else "OVERSOLD" if r["rsi_14"] <= 30 else "NEUTRAL"
            spread = last(14, closes)
            var = sum((x - mean(spread)) ** 2 for x in spread) / (len(spread) - 1) if i else None
            r["volatility_14"] = None if var is None else (Decimal(var.numerator) / Decimal(var.denominator)).sqrt().quantize(Decimal("0.01"), ROUND_HALF_UP)
    return out


def exact_stddev(values: list[Fraction]) -> Decimal | None:
    """Rounded half up to 2 decimals by trying whole cents against the exact variance."""
    if len(values) < 2:
        return None
    mean = sum(values, Fraction(0)) / len(values)
    var = sum((x - mean) ** 2 for x in values) / (len(values) - 1)
    cents = math.isqrt(int(var * 40_000)) // 2
    while Fraction(2 * cents + 1, 200) ** 2 <= var:
        cents += 1
    return Decimal(cents).scaleb(-2)


def test_standard_deviations_round_ties_up(spark):
    chance = random.Random(8)
    series = {"TIE": ["1.000", "1.035", "1.070"], "ONE": ["5"], "FLAT": ["7.5"] * 20, "BIG": ["99999999.9999", "0.0001", "99999999.9999"]}
    for i in range(150):  # 0, d and 2d deviate by exactly d, here half a cent off
        step, start = Decimal(chance.randrange(1, 400) * 10 + 5).scaleb(-3), Decimal(chance.randrange(1, 900_000)).scaleb(-4)
        series[f"T{i}"] = [start + k * step for k in chance.sample(range(3), 3)]
        series[f"R{i}"] = [Decimal(chance.randrange(1, 99_999)).scaleb(-4) for _ in range(chance.randrange(2, 40))]
    day = lambda i: dt.date(2025, 1, 1) + dt.timedelta(i)
    rows = [(s, day(i), *([Decimal(x)] * 4), 1) for s, closes in series.items() for i, x in enumerate(closes)]
    staged = staging.stage(spark.createDataFrame(rows, schema.struct_type(schema.RAW_BARS)))
    built = ind_ops.with_indicators(staged)
    got = {(r.symbol, r.date): r for r in built.collect()}
    assert got["TIE", day(2)].volatility_14 == Decimal("0.04")
    for s, closes in series.items():
        for i in range(len(closes)):
            assert got[s, day(i)].volatility_14 == exact_stddev([Fraction(Decimal(x)) for x in closes[max(0, i - 13) : i + 1]])
    valid = fact.fact_prices(built.withColumn("indicators_valid", F.lit(True)), RUN)
    for r in marts.stock_summary(valid, RUN).collect():
        closes, returns = series[r.symbol], [got[r.symbol, day(i)].pct_change for i in range(1, len(series[r.symbol]))]
        want = exact_stddev([Fraction(Decimal(x)) for x in closes]), exact_stddev([Fraction(x) for x in returns])
        assert (r.price_stddev, r.daily_return_stddev) == tuple(None if x is None else float(x) for x in want)


def test_frames_add_whole_numbers(spark):
    staged = staging.stage(spark.createDataFrame([], schema.struct_type(schema.RAW_BARS)))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ind_ops.with_indicators(staged).explain(True)
    # The plan marks a bigint column by an L behind its number.
    added = set(re.findall(r"sum\((\w+#\d+L?)\)", out.getvalue()))
    assert added and all(column.endswith("L") for column in added)


def test_fact_rows(built, histories):
    names = [c for c in histories["AAA"][0] if c in built.fact.columns]
    assert len(names) == 23
    shown = lambda rows: Counter(tuple(r[c] for c in names) for r in rows)
    got, want = shown(built.fact.collect()), shown(r for rows in histories.values() for r in rows)
    assert (got - want, want - got) == (Counter(), Counter())


def test_marts(built, histories):
    valid = {s: [r for r in rows if r["indicators_valid"]] for s, rows in histories.items()}
    for r in built.summary.collect():
        rows = valid[r.symbol]
        ups = sum(x["price_direction"] == "UP" for x in rows)
        assert (r.trading_days, r.up_days, r.up_day_pct) == (len(rows), ups, float(rounded(Fraction(100 * ups, len(rows)))))
        assert r.avg_close == rounded(sum(Fraction(x["close"]) for x in rows) / len(rows))
        assert r.latest_close == max(x["close"] for x in rows if x["date"] == r.last_date)
        assert (r.period_low, r.period_high) == (rounded(Fraction(min(x["low"] for x in rows))), rounded(Fraction(max(x["high"] for x in rows))))
    every = [r for rows in histories.values() for r in rows]
    for r in built.market.collect():
        rows = [x for x in every if x["date"] == r.date]
        ups, downs = (sum(x["price_direction"] == d for x in rows) for d in ("UP", "DOWN"))
        assert (r.symbol_count, r.total_volume) == (len({x["symbol"] for x in rows}), sum(x["volume"] for x in rows))
        assert r.market_breadth == float(rounded(Fraction(100 * (ups - downs), len(rows))))


def test_percentages_round_ties_up(spark):
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(i), Decimal(9 if i in range(20, 43) else 10), Decimal(10), Decimal(11), Decimal(8), 5) for i in range(173)]
    built = models.build(spark.createDataFrame(rows, schema.struct_type(schema.RAW_BARS)), RUN)
    row = built.summary.first()
    assert (row.up_days, row.trading_days, row.up_day_pct) == (23, 160, 14.38)


def test_exponential_average_over_long_histories(spark):
    chance = random.Random(12)
    series = {"LONG": [Decimal(chance.randrange(1, 10**8)).scaleb(-4) for _ in range(700)], "FLAT": [Decimal("7.3")] * 200, "ONE": [Decimal(3)]}
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(i)
    rows = [(s, day(i), *([x] * 4), 1) for s, closes in series.items() for i, x in enumerate(closes)]
    got = {(r.symbol, r.date): r.ema_12 for r in analytics.exponential_average(staging.stage(spark.createDataFrame(rows, schema.struct_type(schema.RAW_BARS)))).collect()}
    for s, closes in series.items():
        average = float(closes[0])
        for i, x in enumerate(closes):
            average = float(x) * 2 / 13 + average * 11 / 13 if i else average
            assert got[s, day(i)] == pytest.approx(average, rel=1e-12) and min(closes[: i + 1]) <= Decimal(repr(got[s, day(i)])) <= max(closes[: i + 1])


def test_exponential_average(built, histories):
    got = {}
    for r in analytics.exponential_average(built.staged).collect():
        got.setdefault(r.symbol, []).append(r.ema_12)
    for symbol, rows in histories.items():
        value, want = None, []
        for r in rows:
            close = float(r["close"])
            value = close if value is None else close * 2 / 13 + value * 11 / 13
            want.append(value)
        assert sorted(got[symbol]) == pytest.approx(sorted(want), rel=1e-12)


def test_signal_outcomes(built, histories):
    want: dict[tuple, list[float]] = {}
    for rows in histories.values():
        for h in analytics.HORIZONS:
            for r, later in zip(rows[13:], rows[13 + h :], strict=False):
                for s in analytics.SIGNALS:
                    want.setdefault((s, r[s], h), []).append(float((later["close"] - r["close"]) / r["close"] * 100))
    got = {(r.signal, r.signal_value, r.horizon): (r.bars, r.avg_return, r.rise_pct) for r in analytics.signal_outcomes(fact.valid_only(built.fact)).collect()}
    assert got.keys() == want.keys()
    for key, moves in want.items():
        assert got[key] == pytest.approx((len(moves), sum(moves) / len(moves), 100 * sum(m > 0 for m in moves) / len(moves)))


def test_risk(built, histories):
    average = {r.date: float(r.avg_pct_change) for r in built.market.collect() if r.avg_pct_change is not None}
    got = {r.symbol: r for r in analytics.risk(built.fact, built.market).collect()}
    assert got.keys() == histories.keys()
    for symbol, rows in histories.items():
        falls = [(-rounded((max(Fraction(x["close"]) for x in rows[: i + 1]) - Fraction(r["close"])) * 100 / max(Fraction(x["close"]) for x in rows[: i + 1])), r["date"]) for i, r in enumerate(rows)]
        assert (-got[symbol].max_drawdown_pct, got[symbol].trough_date) == min(falls)
        pairs = [(float(r["pct_change"]), average[r["date"]]) for r in rows if r["pct_change"] is not None]
        own, avg = (sum(x) / len(pairs) for x in zip(*pairs, strict=True))
        assert got[symbol].beta == pytest.approx(sum((a - own) * (b - avg) for a, b in pairs) / sum((b - avg) ** 2 for _, b in pairs), abs=1e-9)


def test_reconcile(spark):
    day = dt.date(2025, 1, 1)
    bar = lambda s, close, volume: (s, day, None, Decimal(close) if close else None, None, None, volume)
    stored = spark.createDataFrame([bar("both", 11, 5), bar("twice", 1, 1), bar("twice", 1, 1), bar("stored", 3, 3), bar("blank", None, 9)], schema.struct_type(schema.RAW_BARS))
    traded = spark.createDataFrame([bar("both", 8, 7), bar("twice", 1, 1), bar("traded", 2, 2), bar("blank", 4, 4)], schema.struct_type(schema.RAW_BARS))
    got = {r.symbol: (r.status, r.stored_rows, r.close_diff_pct, r.volume_diff) for r in analytics.reconcile(stored, traded).collect()}
    assert got == {"both": ("both", 1, Decimal("37.50"), -2), "twice": ("repeated", 2, None, None), "stored": ("only_stored", 1, None, None),
                   "traded": ("only_trades", 0, None, None), "blank": ("both", 1, None, 5)}


def test_trades_see_the_last_earlier_bar(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour, tzinfo=UTC)
    rows = [(1, "AAA", at(3, 15), 10.0, 1), (2, "AAA", at(3, 16), 11.0, 1), (3, "AAA", at(5, 15), None, 1), (4, "AAA", at(9, 15), 12.0, 1), (5, "BBB", at(9, 15), 5.0, 1)]
    trades = spark.createDataFrame([(*r, "X", r[2]) for r in rows], schema.struct_type(schema.TICKS))
    raw = schema.conform(ticks.bars_of_trades(ticks.with_price(trades)), schema.RAW_BARS)
    got = {r.trade_id: (r.bar_date and r.bar_date.day, r.prev_close) for r in analytics.with_last_indicators(trades, ind_ops.with_indicators(staging.stage(raw))).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (3, 11), 4: (3, 11), 5: (None, None)}
