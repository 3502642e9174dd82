"""The trend forecast and its held-out accuracy against plain numpy and Python
computations on small hand-built bars.

All bars are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from pricebars import schema
from pricebars.operators import forecast, staging

START = dt.date(2025, 3, 3)


def staged_bars(spark, closes_by_symbol):
    rows = []
    for sym, closes in closes_by_symbol.items():
        for i, close in enumerate(closes):
            c = Decimal(str(close))
            rows.append((sym, START + dt.timedelta(days=i), c, c, c + 1, c - 1, 100))
    raw = spark.createDataFrame(rows, schema.struct_type(schema.RAW_BARS))
    return staging.stage(raw)


def fit_numpy(closes, window):
    y = np.array(closes[-window:], dtype=float)
    x = -np.arange(len(y), 0, -1, dtype=float)
    if len(y) == 1:
        return 0.0, y[0], None
    slope, level = np.polyfit(x, y, 1)
    resid = None
    if len(y) > 2:
        sse = float(np.sum((y - (level + slope * x)) ** 2))
        resid = math.sqrt(sse / (len(y) - 2))
    return slope, level, resid


SERIES = {
    # a noisy upward series longer than the fit window
    "UP": [10 + 0.5 * i + (0.3 if i % 3 == 0 else -0.2) for i in range(45)],
    # a flat series: no trend, no residual
    "FLAT": [7.25] * 12,
    # exactly one bar more than the horizon: a single fitted bar
    "ONE": [3.0, 3.5, 2.5, 4.0, 4.5, 5.0],
    # too few bars to hold out and still fit anything
    "SHORT": [1.0, 2.0, 3.0],
}


def test_trend_forecast_matches_least_squares(spark):
    got = {
        (r["symbol"], r["horizon"]): r
        for r in forecast.trend_forecast(staged_bars(spark, SERIES), window=30, horizon=5).collect()
    }
    assert {s for s, _ in got} == set(SERIES)
    for sym, closes in SERIES.items():
        slope, level, resid = fit_numpy(closes, 30)
        for h in range(1, 6):
            row = got[(sym, h)]
            assert row["fit_bars"] == min(len(closes), 30)
            assert row["forecast_close"] == pytest.approx(round(level + slope * (h - 1), 4), abs=1e-4)
            assert row["trend_per_bar"] == pytest.approx(slope, abs=1e-9)
            if resid is None:
                assert row["residual_stddev"] is None
            else:
                assert row["residual_stddev"] == pytest.approx(resid, abs=1e-7)
            assert row["forecast_date"].weekday() < 5
            assert row["forecast_date"] > row["last_date"]


def test_forecast_accuracy_scores_the_held_out_bars(spark):
    horizon, window = 5, 30
    got = {r["symbol"]: r for r in forecast.forecast_accuracy(staged_bars(spark, SERIES), window, horizon).collect()}
    assert set(got) == {"UP", "FLAT", "ONE"}
    for sym in got:
        closes = SERIES[sym]
        fit, test = closes[:-horizon], closes[-horizon:]
        slope, level, _ = fit_numpy(fit, window)
        preds = [round(level + slope * h, 4) for h in range(horizon)]
        errs = [p - a for p, a in zip(preds, test)]
        row = got[sym]
        assert row["fit_bars"] == min(len(fit), window)
        assert row["test_bars"] == horizon
        assert row["fit_last_date"] == START + dt.timedelta(days=len(fit) - 1)
        assert row["mae"] == pytest.approx(sum(abs(e) for e in errs) / horizon, abs=1e-6)
        assert row["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errs) / horizon), abs=1e-6)
        assert row["mape_pct"] == pytest.approx(
            sum(abs(e) / abs(a) * 100 for e, a in zip(errs, test)) / horizon, abs=1e-6
        )
        naive = sum(abs(fit[-1] - a) for a in test) / horizon
        assert row["naive_mae"] == pytest.approx(naive, abs=1e-9)
        if naive == 0:
            assert row["skill"] is None
        else:
            assert row["skill"] == pytest.approx(1 - row["mae"] / naive, abs=1e-9)
    assert got["FLAT"]["mae"] == 0 and got["FLAT"]["skill"] is None


def test_forecast_accuracy_is_exact_on_a_straight_line(spark):
    line = {"LINE": [20 + 0.25 * i for i in range(40)]}
    (row,) = forecast.forecast_accuracy(staged_bars(spark, line), 30, 5).collect()
    assert row["mae"] == pytest.approx(0, abs=1e-9)
    assert row["naive_mae"] == pytest.approx(sum(0.25 * h for h in range(1, 6)) / 5)
    assert row["skill"] == pytest.approx(1)
