"""Correlated symbols against plain Python.  All returns are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from math import sqrt

import pytest

from pricebars.operators import correlation

START = dt.date(2025, 1, 1)


def plain_peers(rows, peers, least_days):
    """Every pair by itself, with exact sums."""
    seen = Counter((s, d) for s, d, _ in rows)
    own = {}
    for s, d, r in rows:
        if r is not None and seen[s, d] == 1:
            own.setdefault(s, {})[d] = Fraction(r)
    out = []
    for a in own:
        found = []
        for b in own:
            days = own[a].keys() & own[b].keys()
            if a == b or len(days) < least_days:
                continue
            x, y = [own[a][d] for d in days], [own[b][d] for d in days]
            mx, my = sum(x) / len(days), sum(y) / len(days)
            vx, vy = sum((i - mx) ** 2 for i in x), sum((i - my) ** 2 for i in y)
            if vx and vy:
                r = float(sum((i - mx) * (j - my) for i, j in zip(x, y, strict=True))) / sqrt(vx) / sqrt(vy)
                found.append((-round(r, 6), b, len(days)))
        out += [(a, rank, b, -r, n) for rank, (r, b, n) in enumerate(sorted(found)[:peers], 1)]
    return sorted(out)


@pytest.mark.parametrize("groups", [1, 4])
def test_equals_all_pairs(spark, groups):
    chance, rows = random.Random(groups), []
    market = [chance.gauss(0, 2) for _ in range(60)]
    for i in range(24):
        first, pull = chance.randrange(40), chance.uniform(-1, 1)
        for d in range(first, 60):
            value = Decimal(round((pull * market[d] + chance.gauss(0, 1)) * 100)) / 100
            rows.append((f"S{i:02}", START + dt.timedelta(days=d), None if chance.random() < 0.05 else value))
            if chance.random() < 0.03:
                rows.append(rows[-1])
    for d in range(60):
        day = START + dt.timedelta(days=d)
        # Equal returns, no movement, and a return too large for exact doubles beside a constant one.
        rows += [("TWIN_A", day, Decimal(d % 7)), ("TWIN_B", day, Decimal(d % 7)), ("TWIN_C", day, Decimal(d % 7)), ("STILL", day, Decimal(0))]
        rows += [("LARGE", day, Decimal(10) ** 12 * (d == 30) + d % 3), ("STEADY", day, Decimal("123456789.01"))]
    chance.shuffle(rows)
    fact = spark.createDataFrame(rows, "symbol string, date date, pct_change decimal(18,2)")
    got = sorted(map(tuple, correlation.correlated_peers(fact, groups, peers=4, least_days=30).collect()))
    want = plain_peers(rows, 4, 30)
    assert [(*r[:3], r[4]) for r in got] == [(*r[:3], r[4]) for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=1e-9)
    assert {r[0] for r in got}.isdisjoint({"STILL", "STEADY"})


def test_no_rows(spark):
    empty = spark.createDataFrame([], "symbol string, date date, pct_change decimal(18,2)")
    assert correlation.correlated_peers(empty, 1).collect() == []
