"""Symbols whose daily returns move alike.

Every two symbols have to be compared, so the work is laid out as a matrix
product: symbols are dealt into groups, and one task takes two groups and gets
all sums of their pairs from a few products of (symbol, day) matrices.  Only
the best peers of each symbol leave a task, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Symbols in a group, about; a task holds two groups with all their days.
GROUP_SYMBOLS = 512
#: Whole numbers up to here are exact in a double.
EXACT = 2.0**53


def daily_returns(fact: DataFrame) -> DataFrame:
    """Rows (symbol, date, units): percent changes in hundredths, for days that
    a symbol has a single row on."""
    once = fact.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("n"), F.max("pct_change").alias("pct_change"))
    return once.filter("n = 1 and pct_change is not null").select("symbol", "date", (F.col("pct_change") * 100).cast("long").alias("units"))


def _exact_sums(x: np.ndarray, y: np.ndarray) -> tuple[int, int, int]:
    """n times the sums of squares and products about the mean, in whole numbers."""
    x, y, n = x.astype(np.int64).astype(object), y.astype(np.int64).astype(object), len(x)
    return n * (x @ x) - x.sum() ** 2, n * (y @ y) - y.sum() ** 2, n * (x @ y) - x.sum() * y.sum()


def pair_correlations(a: np.ndarray, b: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``a`` with each of ``b`` over the
    columns where neither is NaN, to 6 decimals, and the number of these.

    It is -inf with fewer than ``least_days`` common columns, or if one side is
    constant there.
    """
    has_a, has_b = (~np.isnan(x) for x in (a, b))
    in_a, in_b = has_a.astype(float), has_b.astype(float)
    x, y = np.where(has_a, a, 0.0), np.where(has_b, b, 0.0)
    days = in_a @ in_b.T
    sum_x, sum_y, squares_x, squares_y = x @ in_b.T, in_a @ y.T, (x * x) @ in_b.T, in_a @ (y * y).T
    spread_x, spread_y, both = days * squares_x - sum_x**2, days * squares_y - sum_y**2, days * (x @ y.T) - sum_x * sum_y
    # Few symbols ever have returns so large that these sums lose digits.
    for i, j in np.argwhere((days >= least_days) & (days * np.maximum(squares_x, squares_y) > EXACT)):
        common = has_a[i] & has_b[j]
        spread_x[i, j], spread_y[i, j], both[i, j] = map(float, _exact_sums(a[i, common], b[j, common]))
    known = (days >= least_days) & (spread_x > 0) & (spread_y > 0)
    out = np.full(days.shape, -np.inf)
    exact = both[known] / np.sqrt(spread_x[known]) / np.sqrt(spread_y[known])
    out[known] = np.sign(exact) * np.floor(np.minimum(np.abs(exact), 1.0) * 1e6 + 0.5) / 1e6 + 0.0
    return out, days.astype(np.int64)


def correlated_peers(fact: DataFrame, groups: int, peers: int = 10, least_days: int = 30) -> DataFrame:
    """For each symbol the ``peers`` others with the greatest correlation of
    daily returns; ties go to the smaller name.

    Symbols are dealt into ``groups`` groups, which changes the cost but not the
    result.  Pairs with fewer than ``least_days`` common days, or without any
    movement on one side, are left out.
    """

    def best(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("symbol", ignore_index=True)
        days = np.unique(np.concatenate(pair["days"].to_list()))
        table = np.full((len(pair), len(days)), np.nan)
        for row, (at, units) in enumerate(zip(pair["days"], pair["units"], strict=True)):
            table[row, np.searchsorted(days, at)] = units
        names, own = pair["symbol"].to_numpy(), pair["own"].to_numpy()
        low, high = np.flatnonzero(own == pair["low"][0]), np.flatnonzero(own == pair["high"][0])
        found, common = pair_correlations(table[low], table[high], least_days)
        found[low[:, None] == high[None, :]] = -np.inf
        out = []
        sides = [(low, high, found, common)]
        if pair["low"][0] != pair["high"][0]:
            sides.append((high, low, found.T, common.T))
        for rows, others, value, n in sides:
            # Names are sorted, so a stable sort leaves ties in their order.
            first = np.argsort(-value, axis=1, kind="stable")[:, :peers]
            at, rank = np.nonzero(np.isfinite(np.take_along_axis(value, first, axis=1)))
            to = first[at, rank]
            out.append(pd.DataFrame({"symbol": names[rows[at]], "peer": names[others[to]], "correlation": value[at, to], "common_days": n[at, to]}))
        return pd.concat(out)

    day = F.struct(F.unix_date("date").alias("day"), "units")
    series = daily_returns(fact).groupBy("symbol").agg(F.collect_list(day).alias("s"))
    series = series.select("symbol", F.col("s.day").alias("days"), F.col("s.units").alias("units"), F.pmod(F.xxhash64("symbol"), F.lit(groups)).alias("own"))
    met = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))
    met = met.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")
    found = met.groupBy("low", "high").applyInPandas(best, "symbol string, peer string, correlation double, common_days long")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= peers).select("symbol", "rank", "peer", "correlation", "common_days")
