"""Pipeline guarantees on small hand-built bars: refused loads, atomic table
replacement, layer naming, the check gate, latest values and history.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebars import schema, storage
from pricebars.histories import StoredHistory
from pricebars.operators import fact, history, ingest, marts, quality
from pricebars.plans import models, pipeline

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 1, 1, tzinfo=UTC)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, schema.struct_type(schema.RAW_BARS))


def bar(sym, day, close, high=None, low=None, volume=100):
    c = Decimal(str(close))
    return (sym, dt.date(2025, 1, 1) + dt.timedelta(days=day), c, c,
            Decimal(str(high)) if high is not None else c + 1,
            Decimal(str(low)) if low is not None else c - 1, volume)


@pytest.fixture
def wh(spark, tmp_path):
    return pipeline.Warehouse.of(spark, "t", root=str(tmp_path / "wh"))


def feed_df(spark, rows):
    return spark.createDataFrame(rows, schema.struct_type(schema.FEED))


def test_empty_load_is_refused(spark, wh):
    with pytest.raises(ingest.LoadError):
        pipeline.load_feed(wh, feed_df(spark, []))
    assert wh.table(pipeline.RAW).current_version() is None


def test_rejects_name_the_first_bad_field_with_its_own_text(spark, wh):
    rows = [("AAA", "2025-01-02", None, "2", "1", "1.5", "abc"), ("AAA", "2025-01-03", "0e50", "2", "x", "y", "10"), ("AAA", "2025-01-06", "0e50", "2", "1", "1.5", "10")]
    raw = pipeline.load_feed(wh, feed_df(spark, rows)).collect()
    assert [(r.date.day, r.open) for r in raw] == [(6, 0)]
    rejects = wh.table(pipeline.REJECTS).read().orderBy("date").collect()
    assert [(r.field, r.reason, r.raw_value) for r in rejects] == [("open", "missing", None), ("low", "not_a_number", "x")]


def test_raw_contract_refuses_nulls_and_wrong_types(spark):
    good = bars_df(spark, [bar("AAA", 0, 10)])
    ingest.enforce_raw_schema(good)
    with pytest.raises(ingest.LoadError):
        ingest.enforce_raw_schema(good.withColumn("volume", F.lit(None).cast("bigint")))
    with pytest.raises(ingest.LoadError):
        ingest.enforce_raw_schema(good.withColumn("volume", F.col("volume").cast("string")))


def test_refused_load_leaves_raw_table_unchanged(spark, wh):
    first = feed_df(spark, [("AAA", "2025-01-02", "1", "2", "0.5", "1.5", "10")])
    pipeline.load_feed(wh, first)
    before = wh.table(pipeline.RAW).current_version()
    no_symbol = feed_df(spark, [(None, "2025-01-03", "1", "2", "0.5", "1.5", "10")])
    with pytest.raises(ingest.LoadError):
        pipeline.load_feed(wh, no_symbol)
    bad_date = feed_df(spark, [("AAA", "2025-02-30", "1", "2", "0.5", "1.5", "10")])
    with pytest.raises(ingest.LoadError):
        pipeline.load_feed(wh, bad_date)
    assert wh.table(pipeline.RAW).current_version() == before
    assert wh.table(pipeline.RAW).read().count() == 1
    # Nothing else is left of the refused loads.
    assert len(storage.list_names(spark, wh.table(pipeline.RAW).path)) == 1 and wh.table(pipeline.REJECTS).versions() == [1]


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    table = storage.Table(spark, str(tmp_path), "t")
    table.replace(spark.range(3))
    broken = spark.range(3).select(F.raise_error(F.lit("made-up failure")).alias("id"))
    with pytest.raises(Exception):
        table.replace(broken)
    assert table.versions() == [1]
    assert table.read().count() == 3
    assert not [n for n in storage.list_names(spark, table.path) if n.startswith("_tmp-")]


def test_replace_at_commits_a_version_once(spark, tmp_path):
    table = storage.Table(spark, str(tmp_path), "t")
    assert table.replace_at(spark.range(2), 5)
    assert not table.replace_at(spark.range(7), 5)
    assert table.read(5).count() == 2
    assert table.latest_at_most(4) is None and table.latest_at_most(9) == 5


def test_expire_removes_superseded_versions_of_this_process_only(spark, tmp_path):
    table = storage.Table(spark, str(tmp_path), "t")
    spark.range(1).write.parquet(table.version_path(1))  # as an earlier process left it
    for n in (2, 3, 4):
        table.replace(spark.range(n))
    assert table.expire(keep=2) == [2]
    assert table.versions() == [1, 3, 4]
    assert table.expire() == [3]
    assert table.expire() == []
    assert table.read().count() == 4
    with pytest.raises(ValueError):
        table.expire(keep=0)


def test_version_taken_by_another_writer_is_not_overwritten(spark, tmp_path):
    table = storage.Table(spark, str(tmp_path), "t")
    pending = storage.write_pending(spark.range(3), table.path)
    spark.range(5).write.parquet(table.version_path(1))
    assert not storage.commit_folder(spark, pending, table.version_path(1))
    assert table.read().count() == 5
    assert not [n for n in storage.list_names(spark, table.path) if n.startswith("_tmp-")]


def test_layer_namespace():
    assert pipeline.layer_namespace(None) == pipeline.DEFAULT_NAMESPACE
    assert pipeline.layer_namespace("   ") == pipeline.DEFAULT_NAMESPACE
    assert pipeline.layer_namespace("  analytics ") == "analytics"


def test_gate_stops_snapshots_but_keeps_tables(spark, wh):
    clean = [bar("AAA", d, 10 + d) for d in range(20)] + [bar("BBB", d, 40 - d) for d in range(20)]
    m = pipeline.build_models(wh, bars_df(spark, clean), RUN)
    gate = pipeline.gate_and_snapshot(wh, m, RUN).first()
    assert gate.failed_checks == 0 and gate.snapshot_taken
    summary_versions = wh.history(pipeline.SNAP_SUMMARY).table.versions()
    assert {r.symbol: r.trading_days for r in wh.history(pipeline.SNAP_SUMMARY).rows().collect()} == {"AAA": 7, "BBB": 7}
    assert wh.history(pipeline.SNAP_DAILY).rows().count() == 14

    repeated = clean + [bar("AAA", 0, 10)]  # repeated key breaks the unique checks
    later = dt.datetime(2026, 1, 2, tzinfo=UTC)
    m2 = pipeline.build_models(wh, bars_df(spark, repeated), later)
    gate2 = pipeline.gate_and_snapshot(wh, m2, later).first()
    assert gate2.failed_checks > 0 and not gate2.snapshot_taken
    assert wh.history(pipeline.SNAP_SUMMARY).table.versions() == summary_versions
    assert wh.table(pipeline.INDICATORS).read().count() == len(repeated)


def test_every_declared_check_fails_on_its_own_fault(spark):
    """One made-up fault for each check, counted by reading and while writing."""
    rows = [bar("AAA", d, 10 + d) for d in range(20)]
    layers = models.build(bars_df(spark, rows), RUN).layers()
    layers = {name: spark.createDataFrame(layer.collect(), layer.schema) for name, layer in layers.items()}
    wrong = {"assert_high_gte_low": {"high": 1, "low": 2}, "assert_close_within_range": {"close": 9_999}, "assert_rsi_in_valid_range": {"rsi_14": 101}}
    faults = {quality.NOT_NULL: None, quality.ACCEPTED: "SIDEWAYS", quality.EXPRESSION: 0}
    clean = {(r.check_name, r.table_name, r.column_name): r.failing_rows for r in quality.run_checks(layers).collect()}
    assert len(clean) == 47 and not any(clean.values())
    for table in layers:
        checks = [c for c in quality.DECLARED if c.table == table and c.kind != quality.UNIQUE]
        # Each check gets a row of its own, numbered by its place.
        types, one = dict(layers[table].dtypes), layers[table].limit(1)
        broken = layers[table]
        for check in checks:
            values = wrong.get(check.name) or {check.column: faults[check.kind]}
            broken = broken.unionByName(one.withColumns({c: F.lit(v).cast(types[c]) for c, v in values.items()}))
        watched, seen = quality.counted(broken, table)
        watched.write.format("noop").mode("overwrite").save()
        read = quality.run_checks(layers | {table: broken}, checks)
        shown = lambda report: {(r.check_name, r.column_name): (r.failing_rows, r.passed) for r in report.collect()}
        assert shown(quality.run_checks(layers | {table: broken}, checks, {table: seen})) == shown(read)
        assert all(n >= 1 and not passed for n, passed in shown(read).values()) and len(shown(read)) == len(checks)


def test_latest_values_take_the_latest_valid_date(spark):
    rows = [bar("AAA", d, 10 + d) for d in range(20)]
    built = models.build(bars_df(spark, rows), RUN)
    valid = fact.valid_only(fact.fact_prices(built.indicators, RUN))
    latest = marts.latest_values(valid).first()
    assert latest.symbol == "AAA"
    assert Decimal(latest.latest_close) == Decimal("29")


def test_history_opens_a_version_only_on_change(spark, wh):
    def summary(rows, run_ts):
        return history.summary_source(models.build(bars_df(spark, rows), run_ts).summary)

    stored = wh.history(pipeline.SNAP_SUMMARY)
    rows = [bar("AAA", d, 10 + d) for d in range(20)]
    t2, t3 = dt.datetime(2026, 1, 2, tzinfo=UTC), dt.datetime(2026, 1, 3, tzinfo=UTC)
    for run_ts, taken, versions in ((RUN, rows, 1), (t2, rows, 1), (t3, [*rows, bar("AAA", 25, 50)], 2)):
        pipeline.advance_history(wh, pipeline.SNAP_SUMMARY, summary(taken, run_ts), run_ts)
        assert stored.rows().count() == versions
    assert stored.rows().filter(F.col("valid_to").isNull()).count() == 1


def test_stored_history_writes_only_what_changes(spark, tmp_path):
    snap = history.DAILY
    stored = StoredHistory(spark, str(tmp_path), "h", snap)
    names = [n for n, _ in snap.columns]

    def source(closes):
        rows = [{"symbol": s, "date": dt.date(2025, m, 3), "close": Decimal(c), "loaded_at": RUN} for (s, m), c in closes.items()]
        return spark.createDataFrame([[r.get(n) for n in names] for r in rows], schema.struct_type(snap.columns))

    utc = lambda t: t and t.astimezone(UTC)
    shown = lambda rows: sorted((r.symbol, r.date.month, int(r.close), utc(r.valid_from), utc(r.valid_to)) for r in rows.collect())
    closes, times = {("AAA", 1): 1, ("BBB", 1): 2, ("AAA", 2): 3}, [dt.datetime(2026, m, 5, tzinfo=UTC) for m in range(1, 6)]
    steps = [{}, {("AAA", 2): 4}, {}, {("AAA", 2): 5, ("CCC", 3): 6}, {("BBB", 1): None}]
    folders = []
    for run_ts, step in zip(times, steps, strict=True):
        closes = {k: v for k, v in (closes | step).items() if v is not None}  # a key that goes stays open
        stored.advance(source(closes), run_ts)
        folders.append(stored.table.folders())
    t1, t2, _, t4, _ = times
    whole = [("AAA", 1, 1, t1, None), ("AAA", 2, 3, t1, t2), ("AAA", 2, 4, t2, t4), ("AAA", 2, 5, t4, None), ("BBB", 1, 2, t1, None), ("CCC", 3, 6, t4, None)]
    assert shown(stored.rows()) == whole
    for moment in times:
        assert shown(stored.as_of(moment)) == [r for r in whole if r[3] <= moment and (r[4] is None or moment < r[4])]
    assert folders[2] == folders[1] and folders[4] == folders[3]  # nothing changed, nothing written
    assert all(f["open-2025-01"] == folders[0]["open-2025-01"] for f in folders)
    assert folders[3]["closed-2026-02"] == folders[1]["closed-2026-02"] and folders[3]["open-2025-02"] != folders[1]["open-2025-02"]
    with pytest.raises(history.SourceKeyError):
        stored.advance(source(closes).unionByName(source(closes)), times[-1])
    assert stored.table.folders() == folders[-1]


def feed_rows(symbol, days):
    return [(symbol, str(dt.date(2025, 3, 3) + dt.timedelta(days=d)), "10", "11", "9", str(10 + d % 2 / 2), "100") for d in range(days)]


def test_daily_refresh_follows_its_feed_and_resumes(spark, wh, monkeypatch):
    assert pipeline.daily_refresh(wh, feed_df(spark, feed_rows("AAA", 15)), RUN).first().snapshot_taken
    other = feed_df(spark, feed_rows("BBB", 16))
    with monkeypatch.context() as stopped:
        stopped.setattr(pipeline, "build_models", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            pipeline.daily_refresh(wh, other, RUN)
    loaded = wh.table(pipeline.RAW).current_version()
    assert pipeline.daily_refresh(wh, other, RUN).first().snapshot_taken
    assert wh.table(pipeline.RAW).current_version() == loaded
    assert {(r.symbol, r.trading_days) for r in wh.table(pipeline.SUMMARY).read().collect()} == {("BBB", 3)}
    built = wh.table(pipeline.FACT).current_version()
    assert pipeline.daily_refresh(wh, other, RUN).first().snapshot_taken
    assert wh.table(pipeline.FACT).current_version() == built


def test_history_replay_resumes_and_equals_one_go(spark, tmp_path, monkeypatch):
    bars = bars_df(spark, [bar(s, d, 10 + d % 3) for s in ("AAA", "BBB") for d in range(20)])
    day = lambda n: dt.datetime(2026, 1, n, 12, tzinfo=UTC)
    changed = [(*bar("AAA", 19, 30), day(3)), (*bar("BBB", 18, 40), day(4)), (*bar("AAA", 18, 50), day(5))]
    names = [n for n, _ in schema.RAW_BARS]
    revs = spark.createDataFrame([dict(zip([*names, "revised_at"], r, strict=True)) for r in changed], schema.struct_type([*schema.RAW_BARS, ("revised_at", "timestamp")]))

    def summary(raw, run_ts):
        return history.summary_source(models.build(raw, run_ts).summary)

    def replay(name, fresh=True):
        wh = pipeline.Warehouse.of(spark, name, root=str(tmp_path / "wh"))
        rows = pipeline.replay_revision_days(wh, bars, revs, RUN, summary, fresh=fresh)
        return sorted((r.symbol, r.valid_from, r.latest_close) for r in rows.collect())

    whole, advance, calls = replay("whole"), pipeline.advance_history, []
    assert len(whole) == 5

    def failing(*args):
        calls.append(args)
        return advance(*args) if len(calls) < 3 else 1 / 0

    with monkeypatch.context() as stopped:
        stopped.setattr(pipeline, "advance_history", failing)
        with pytest.raises(ZeroDivisionError):
            replay("halted")
    monkeypatch.setattr(pipeline, "advance_history", lambda *args: calls.append(args) or advance(*args))
    assert replay("halted", fresh=False) == whole
    assert len(calls) == 3 + 2
