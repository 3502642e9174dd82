"""Streams over small hand-built files, checked against plain Python.

All rows here are made up for the tests: a few trades, bars, revisions and
feed records, with re-delivered copies, late and unpriced trades, revisions
arriving out of order, and unparsable feed text.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.operators import revisions as rev_ops
from pricebars.sessions import side_by_side, tasks_by_size
from pricebars.streaming import batches, feed, revisions

UTC = dt.timezone.utc
D1 = dt.datetime(2025, 3, 3, tzinfo=UTC)
D2 = dt.datetime(2025, 3, 4, tzinfo=UTC)


def at(day: dt.datetime, hours: float) -> dt.datetime:
    return day + dt.timedelta(hours=hours)


# trade_id, symbol, ts, price, qty, venue, received_at
TRADES = [
    (1, "AAA", at(D1, 9), 10.0, 100, "X", at(D1, 9.1)),
    (2, "AAA", at(D1, 10), 12.5, 50, "X", at(D1, 10.1)),
    (3, "AAA", at(D1, 10), 11.0, 20, "Y", at(D1, 10.2)),  # same ts as trade 2: trade_id decides
    (4, "AAA", at(D1, 15), 9.0, None, "Y", at(D1, 15.1)),  # no quantity
    (5, "AAA", at(D1, 16), None, 30, "X", at(D1, 16.1)),  # no price: ignored by bars
    (6, "AAA", at(D1, 17), 99.0, 10, "X", at(D1, 25.5)),  # received 1.5 h after the day: late
    (7, "AAA", at(D1, 18), 8.0, 10, "X", at(D1, 25.0)),  # received exactly 1 h after: on time
    (8, "BBB", at(D2, 1), 5.0, 7, "Z", at(D2, 1.5)),
    (9, "BBB", at(D2, 2), 5.5, 3, "Z", at(D2, 2.5)),
]
# Files in arrival order; trades 1 and 8 are delivered again in later files.
FILES = [[0, 1, 2], [3, 4, 7, 0], [5, 6, 8, 7]]


def brute_force_bars(rows, lateness_h: float = 1.0):
    seen, groups = {}, defaultdict(list)
    for r in rows:
        seen[r[0]] = r
    for tid, sym, ts, price, qty, _, rec in seen.values():
        day_end = dt.datetime.combine(ts.date(), dt.time(), UTC) + dt.timedelta(days=1)
        if price is None or rec > day_end + dt.timedelta(hours=lateness_h):
            continue
        groups[(sym, ts.date())].append((ts, tid, price, qty))
    out = set()
    for (sym, day), g in groups.items():
        g.sort()
        qtys = [q for *_, q in g if q is not None]
        out.add((sym, day, Decimal(str(g[0][2])).quantize(Decimal("0.0001")),
                 Decimal(str(g[-1][2])).quantize(Decimal("0.0001")),
                 Decimal(str(max(p for _, _, p, _ in g))).quantize(Decimal("0.0001")),
                 Decimal(str(min(p for _, _, p, _ in g))).quantize(Decimal("0.0001")),
                 sum(qtys) if qtys else None, len(g)))
    return out


def land(spark, folder, rows, columns):
    spark.createDataFrame(rows, schema.struct_type(columns)).coalesce(1).write.mode("append").parquet(folder)


def run(job, spark, landing, columns, **start):
    source = batches.read_files(spark, landing, columns, max_files_per_trigger=1)
    batches.run_available(job.start(source, **start), timeout_s=300)


@pytest.fixture
def trade_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for idx in FILES:
        land(spark, landing, [TRADES[i] for i in idx], schema.TICKS)
    return landing


def test_steps_side_by_side_all_end_before_a_failure_is_raised(spark):
    ended = []

    def fail():
        raise ValueError("made up")

    def slow():
        ended.append(spark.range(10).count())

    with pytest.raises(ValueError, match="made up"):
        side_by_side(spark, fail, slow, slow)
    assert ended == [10, 10]


def test_small_cached_rows_take_few_tasks(spark):
    tasks = lambda: spark.range(100).groupBy(F.col("id") % 7).count().persist().rdd.getNumPartitions()
    with tasks_by_size(spark):
        assert tasks() == 1
    spark.catalog.clearCache()
    assert tasks() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.catalog.clearCache()


# symbol, date, open, close, high, low, volume
BARS = [
    ("AAA", D1.date(), Decimal("10"), Decimal("11"), Decimal("12"), Decimal("9"), 100),
    ("AAA", D1.date(), Decimal("10"), Decimal("11"), Decimal("12"), Decimal("9"), 100),  # repeated row
    ("BBB", D1.date(), Decimal("5"), Decimal("6"), Decimal("7"), Decimal("4"), 10),
]


def rev(sym, close, hour):
    c = Decimal(close)
    return (sym, D1.date(), c, c, c, c, 1, at(D2, hour))


def test_newest_revision_wins_whatever_the_order(spark, tmp_path):
    landing = str(tmp_path / "landing")
    files = [[rev("AAA", "20", 5)], [rev("AAA", "15", 3), rev("CCC", "1", 1)], [rev("AAA", "20", 5)]]
    for f in files:
        land(spark, landing, f, schema.REVISIONS)
    bars = spark.createDataFrame(BARS, schema.struct_type(schema.RAW_BARS))
    job = revisions.RevisionUpsert(spark, str(tmp_path / "job"))
    run(job, spark, landing, schema.REVISIONS, initial_bars=bars)
    all_revs = spark.createDataFrame([r for f in files for r in f], schema.struct_type(schema.REVISIONS))
    want = rev_ops.upsert(bars, all_revs)
    assert sorted(map(tuple, job.raw_bars().collect())) == sorted(map(tuple, want.collect()))
    closes = {r.symbol: r.close for r in job.raw_bars().collect()}
    assert closes == {"AAA": Decimal("20.0000"), "BBB": Decimal("6.0000"), "CCC": Decimal("1.0000")}


# symbol, date, open, high, low, close, volume (all text)
FEED = [
    ("AAA", "2025-03-03", "10", "12", "9", "11", "100"),
    ("AAA", "2025-03-04", "abc", "12", "9", "11", "100"),
    ("BBB", "2025-03-03", "5", "7", "4", "6", " "),
    (None, "2025-03-03", "5", "7", "4", "6", "10"),
    ("CCC", "2025-13-45", "5", "7", "4", "6", "10"),
]


def test_feed_keeps_good_bars_and_quarantines_the_rest(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(spark, landing, FEED[:2], schema.FEED)
    land(spark, landing, FEED[2:], schema.FEED)
    job = feed.FeedIngest(spark, str(tmp_path / "job"))
    run(job, spark, landing, schema.FEED)
    good = job.bars().collect()
    assert [(r.symbol, r.date, r.close, r.volume) for r in good] == [("AAA", D1.date(), Decimal("11.0000"), 100)]
    bad = {(r.symbol, r.field, r.reason) for r in job.quarantine().collect()}
    assert bad == {("AAA", "open", "not_a_number"), ("BBB", "volume", "not_a_number"),
                   (None, "symbol", "missing"), ("CCC", "date", feed.NOT_A_DATE)}


def test_feed_result_does_not_depend_on_batches(spark, tmp_path):
    one = feed.FeedIngest(spark, str(tmp_path / "one"))
    one.process(spark.createDataFrame(FEED, schema.struct_type(schema.FEED)), 0)
    many = feed.FeedIngest(spark, str(tmp_path / "many"))
    for i, row in enumerate(reversed(FEED)):
        many.process(spark.createDataFrame([row], schema.struct_type(schema.FEED)), i)
    assert sorted(map(tuple, one.bars().collect())) == sorted(map(tuple, many.bars().collect()))
    assert sorted(map(str, one.quarantine().collect())) == sorted(map(str, many.quarantine().collect()))


def daily_trades(symbol, first_id, days, price):
    """One made-up trade a day."""
    return [(first_id + d, symbol, at(D1, 24 * d + 10), float(price(d)), 10 + d % 7, "X", at(D1, 24 * d + 10.1)) for d in days]
