"""Positions and turned signals against plain Python.  All bars are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pricebars import schema
from pricebars.operators import analytics

START = dt.date(2025, 1, 1)
COLUMNS = [n for n, _ in schema.FACT]


def facts(spark, rows):
    """Fact rows with the given columns; all others are NULL."""
    return spark.createDataFrame([[r.get(n) for n in COLUMNS] for r in rows], schema.struct_type(schema.FACT))


def test_positions_follow_the_signals(spark):
    chance, rows, want = random.Random(8), [], []
    for symbol in ("AAA", "BBB", "CCC", "DDD"):
        weights = (1, 1, 6) if symbol != "DDD" else (1, 0, 1)
        own = [{"symbol": symbol, "date": START + dt.timedelta(days=d), "close": Decimal(chance.randrange(100, 900)) / 100,
                "rsi_signal": chance.choices(("OVERBOUGHT", "OVERSOLD", "NEUTRAL"), weights)[0]} for d in range(80)]
        own[-1]["rsi_signal"] = "OVERSOLD" if symbol == "AAA" else "NEUTRAL"  # leaves a position open
        rows += own
        held, number = None, 0
        for at, row in enumerate(own):
            if held is None and row["rsi_signal"] == "OVERSOLD":
                held, number = at, number + 1
            elif held is not None and row["rsi_signal"] == "OVERBOUGHT":
                bought = own[held]["close"]
                gain = ((row["close"] - bought) * 100 / bought).quantize(Decimal("0.01"), ROUND_HALF_UP)
                want.append((symbol, number, own[held]["date"], bought, row["date"], row["close"], at - held, gain))
                held = None
        if held is not None:
            want.append((symbol, number, own[held]["date"], own[held]["close"], None, None, len(own) - 1 - held, None))
    chance.shuffle(rows)
    got = analytics.rsi_positions(facts(spark, rows))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want
    assert any(r[4] is None for r in want)


def test_turned_signals_list_changes_and_lost_rows(spark):
    day = lambda n: START + dt.timedelta(days=n)
    row = lambda n, close, rsi, sma="AT_SMA": {"symbol": "AAA", "date": day(n), "close": Decimal(close), "rsi_signal": rsi, "price_vs_sma_14": sma, "volume_signal": None}
    before = facts(spark, [row(0, 1, "NEUTRAL"), row(1, 1, "OVERSOLD"), row(1, 2, "NEUTRAL"), row(2, 1, "NEUTRAL", "ABOVE_SMA")])
    after = facts(spark, [row(0, 1, "NEUTRAL"), row(1, 2, "OVERBOUGHT"), row(3, 1, "NEUTRAL")])
    revised = spark.createDataFrame([("AAA", day(2)), ("AAA", day(2)), ("AAA", day(3))], "symbol string, date date")
    got = sorted(map(tuple, analytics.turned_signals(before, after, revised).collect()), key=str)
    assert got == [("AAA", day(1), "rsi_signal", "NEUTRAL", "OVERBOUGHT", False),
                   ("AAA", day(2), "price_vs_sma_14", "ABOVE_SMA", None, True), ("AAA", day(2), "rsi_signal", "NEUTRAL", None, True)]
