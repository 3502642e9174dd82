"""Alerts and late corrections of a trade stream against plain Python.

All trades are made up: two symbols over 24 days, delivered in shuffled
batches, some of them late or without a price.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from comparison import assert_same_rows

from pricebars import schema
from pricebars.operators import fact, indicators
from pricebars.streaming import late

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def made_trades():
    chance, out = random.Random(3), []
    for symbol in ("AAA", "BBB"):
        price = 50.0
        for day in range(24):
            start = dt.datetime(2025, 1, 20, 14, 30, tzinfo=UTC) + dt.timedelta(days=day)
            for _ in range(chance.randrange(1, 9)):
                ts = start + dt.timedelta(seconds=chance.randrange(300))
                price = round(price * chance.uniform(0.97, 1.03), 2)
                received = ts + (dt.timedelta(days=2) if chance.random() < 0.1 else dt.timedelta(seconds=1))
                out.append((len(out), symbol, ts, None if chance.random() < 0.05 else price, 10, "X", received))
    for minute, price in ((2, 80.0), (1, 75.0), (3, 75.0)):
        ts = dt.datetime(2025, 2, 13, 15, minute, tzinfo=UTC)
        out.append((len(out), "BBB", ts, price, 10, "X", ts))
    day = dt.datetime(2025, 2, 20, 15, tzinfo=UTC)
    out.append((len(out), "AAA", day, 70.0, 10, "X", day + dt.timedelta(days=3)))  # the only trade of its day
    chance.shuffle(out)
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, schema.struct_type(schema.TICKS))


def is_late(row):
    return row[6] - row[2] > dt.timedelta(days=1)


def plain_breaks(rows, bars):
    """The first trade of each day outside the range of the last earlier bar."""
    out = {}
    for trade in sorted((r for r in rows if r[3] is not None and not is_late(r)), key=lambda r: (r[2], r[0])):
        symbol, date = trade[1], trade[2].date()
        bar = max((b for b in bars if b.symbol == symbol and b.date < date), key=lambda b: b.date, default=None)
        if bar and bar.indicators_valid:
            for direction, level, broken in (("UP", bar.high_14, trade[3] > bar.high_14), ("DOWN", bar.low_14, trade[3] < bar.low_14)):
                if broken:
                    out.setdefault((symbol, date, direction), (symbol, date, direction, trade[0], trade[2].replace(tzinfo=None), trade[3], level))
    return list(out.values())


def test_all_bars_move_as_if_each_had_changed(spark):
    day = dt.date(2025, 1, 1)
    keys = [("AAA", day), ("AAA", day), ("AAA", day + dt.timedelta(days=1)), (None, day), ("BBB", None), ("BBB", day)]
    bars = spark.createDataFrame([(s, d, None, None if i == 2 else i + 1, None, None, i) for i, (s, d) in enumerate(keys)],
                                 "symbol string, date date, open int, close int, high int, low int, volume int")
    moved = lambda changed: indicators.affected(bars, changed).filter("moved").collect()
    assert_same_rows(moved(None), moved(bars))
    assert len(moved(None)) == 4
