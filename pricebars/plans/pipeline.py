"""The scheduled pipeline: load, model run, data checks, snapshots.

Every step writes its tables as new versions (``pricebars.storage``), so a
step either fully replaces its table or leaves the previous version current.
Steps read their inputs back from the stored versions, which cuts the
lineage between steps: a lost executor recomputes at most one step, and the
checks and snapshots read stored tables instead of re-running the windows.

Tables of one pipeline live in a namespace folder under the warehouse, so
independent pipelines (bars from the feed, from trades, from order lines)
never replace each other's tables.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars import schema, storage
from pricebars.functions import prices
from pricebars.histories import StoredHistory
from pricebars.operators import fact as fact_ops
from pricebars.operators import history, ingest, marts, quality, revisions, staging
from pricebars.plans import models

DEFAULT_NAMESPACE = "main"

RAW = "stock_price"
REJECTS = "stock_price_rejects"
CHECKS = "check_report"
INDICATORS = "int_stock_indicators"
FACT = "fct_stock_price"
SUMMARY = "agg_stock_summary"
MARKET = "agg_daily_market"
SNAP_SUMMARY = "snap_stock_summary"
SNAP_DAILY = "snap_daily_indicators"
HISTORIES = {SNAP_SUMMARY: history.SUMMARY, SNAP_DAILY: history.DAILY}


def layer_namespace(custom: str | None = None, default: str = DEFAULT_NAMESPACE) -> str:
    """Namespace of a layer: a custom name used verbatim (trimmed), else the default."""
    if custom is None or not custom.strip():
        return default
    return custom.strip()


@dataclass
class Warehouse:
    """Tables of one namespace under a warehouse folder."""

    spark: SparkSession
    root: str
    namespace: str = DEFAULT_NAMESPACE

    @classmethod
    def of(cls, spark: SparkSession, namespace: str | None = None, root: str | None = None) -> "Warehouse":
        return cls(spark, root or storage.warehouse(spark), layer_namespace(namespace))

    def table(self, name: str) -> storage.Table:
        return storage.Table(self.spark, f"{self.root}/{self.namespace}", name)

    def history(self, name: str) -> StoredHistory:
        return StoredHistory(self.spark, f"{self.root}/{self.namespace}", name, HISTORIES[name])

    def marker(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/_runs/{name}"


# --- load ---------------------------------------------------------------------

def load_feed(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Type the feed, write its rejects, and replace the raw table.

    Refuses the whole load (both tables unchanged) on a NULL symbol, a bad
    date or when no record survives.  This is known once the good records are
    written, before they become current, so each record is written once.
    Returns the committed raw table.
    """
    checked, seen = ingest.with_totals(ingest.judged(feed))

    def accept() -> None:
        ingest.require_loadable(seen.get)
        wh.table(REJECTS).replace(ingest.rejected(ingest.judged(feed)))

    return wh.table(RAW).replace_and_read(schema.conform(ingest.good_bars(checked), schema.RAW_BARS), ["symbol", "date"], accept)


def replace_raw(wh: Warehouse, raw: DataFrame) -> DataFrame:
    return wh.table(RAW).replace_and_read(schema.conform(raw, schema.RAW_BARS), sort_within=["symbol", "date"])


# --- model run -----------------------------------------------------------------

def build_models(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime | str = fact_ops.DEFAULT_RUN_TS) -> models.Models:
    """Staged view, then indicator, fact and mart tables, each replaced.

    Stops before the first write when a layer lacks its declared columns.

    The indicator table is written first and the fact, both marts and every
    later step read it back, so the window runs once per model run.
    """
    built, seen = models.build(raw, run_ts), {}
    quality.require_layer_schemas(built.layers())

    def write(name: str, layer: DataFrame) -> DataFrame:
        layer, seen[name] = quality.counted(layer, name)
        return wh.table(name).replace_and_read(layer)

    ind = write(INDICATORS, built.indicators)
    fct = write(FACT, fact_ops.fact_prices(ind, run_ts))
    summary = write(SUMMARY, marts.stock_summary(fct, run_ts))
    market = write(MARKET, marts.daily_market(fct, run_ts))
    return models.Models(raw=raw, staged=built.staged, indicators=ind, fact=fct, summary=summary, market=market, seen=seen)


def stored_models(wh: Warehouse, raw: DataFrame, versions: dict[str, int]) -> models.Models:
    """The layers over ``raw`` in the given committed versions."""
    read = lambda name: wh.table(name).read(versions[name])
    return models.Models(
        raw=raw, staged=staging.stage(raw), indicators=read(INDICATORS), fact=read(FACT), summary=read(SUMMARY), market=read(MARKET)
    )


# --- checks and snapshots -------------------------------------------------------

def advance_history(wh: Warehouse, name: str, source: DataFrame, run_ts: dt.datetime | str) -> None:
    """Take one snapshot source into a stored history.

    The source is written first, as the key check and the comparison read it.
    """
    wh.history(name).advance(wh.table(f"{name}_source").replace_and_read(source), run_ts)


def snapshot_sources(m: models.Models) -> tuple[DataFrame, DataFrame]:
    return (
        history.summary_source(m.summary),
        history.daily_source(fact_ops.valid_only(m.fact)),
    )


def gate_and_snapshot(wh: Warehouse, m: models.Models, run_ts: dt.datetime | str) -> DataFrame:
    """Run every check; advance both histories only when all pass.

    The check report stays in the table ``CHECKS``.  Returns one row:
    failed_checks and snapshot_taken.  When a check fails
    the histories keep their current version; the model tables of this run
    stay replaced.
    """
    failed = quality.failed_count(wh.table(CHECKS).replace_and_read(quality.run_checks(m.layers(), seen=m.seen)))
    taken = failed == 0
    if taken:
        summary_src, daily_src = snapshot_sources(m)
        wh.history(SNAP_SUMMARY).advance(summary_src, run_ts)
        wh.history(SNAP_DAILY).advance(daily_src, run_ts)
    return wh.spark.createDataFrame(
        [(failed, taken)], "failed_checks bigint, snapshot_taken boolean"
    )


# --- scheduled run ------------------------------------------------------------------

def _run_key(run_ts: dt.datetime | str) -> str:
    return fact_ops.as_utc(run_ts).strftime("%Y%m%dT%H%M%S%f")


def _feed_mark(feed: DataFrame) -> str:
    """Row count and a hash of the rows in any order: the same for the same feed."""
    rows = feed.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{rows['n']}-{int(rows['h'] or 0) % 2**64:016x}"


def daily_refresh(wh: Warehouse, feed: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Load, model run, checks, snapshots; restartable at any step.

    Each finished step leaves a marker for this run time and feed, with the
    table versions it committed.  A rerun skips the steps already marked and
    reads those versions; another feed for the same run time is a run of its
    own.  Every step replaces whole tables with a deterministic content, so
    redoing an interrupted one is harmless.  Returns the gate's row.
    """
    spark = wh.spark
    key = f"{_run_key(run_ts)}-{_feed_mark(feed)}"

    def step(name: str, tables: list[str], work) -> dict[str, int]:
        marker = wh.marker(f"{key}/{name}")
        if (done := storage.read_marker(spark, marker)) is None:
            work()
            done = json.dumps({t: wh.table(t).current_version() for t in tables})
            storage.write_marker(spark, marker, done)
        return json.loads(done)

    raw = wh.table(RAW).read(step("load", [RAW], lambda: load_feed(wh, feed))[RAW])
    built = step("models", [INDICATORS, FACT, SUMMARY, MARKET], lambda: build_models(wh, raw, run_ts))
    checked = step("gate", [CHECKS], lambda: gate_and_snapshot(wh, stored_models(wh, raw, built), run_ts))
    failed = quality.failed_count(wh.table(CHECKS).read(checked[CHECKS]))
    return spark.createDataFrame([(failed, failed == 0)], "failed_checks bigint, snapshot_taken boolean")


def distinct_days(df: DataFrame, ts_column: str) -> list[dt.date]:
    """Distinct UTC calendar dates of a timestamp column, ascending.

    Bounded by the calendar (one value per day), so it is safe to bring to
    the driver.
    """
    rows = df.select(prices.utc_date(F.col(ts_column)).alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


def replay_revision_days(wh: Warehouse, bars: DataFrame, revs: DataFrame, start_ts: dt.datetime,
                         summary_source, fresh: bool = True) -> DataFrame:
    """Summary history kept current while revision days are replayed one by one.

    Run 0 at ``start_ts`` snapshots the summary of ``bars``.  Then, for each
    UTC publication date d of the revisions in ascending order, a run at
    d + 1 day applies every revision published before the run time to
    ``bars`` and advances the history with that run's summary.

    Each committed run leaves a marker; with ``fresh=False`` the replay
    resumes after the last marked run of the latest replay.  Re-running an
    already applied day changes nothing, so a stop between the history
    commit and its marker is harmless.
    """
    spark = wh.spark
    runs_root = f"{wh.root}/{wh.namespace}/_runs"
    sessions = [n for n in storage.list_names(spark, runs_root) if n.startswith("replay-")]
    if fresh or not sessions:
        session = f"replay-{wh.history(SNAP_SUMMARY).reset():08d}"
    else:
        session = sorted(sessions)[-1]
    done = set(storage.list_names(spark, f"{runs_root}/{session}"))

    run_times = [fact_ops.as_utc(start_ts)] + [
        dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        for d in distinct_days(revs, "revised_at")
    ]
    for i, run_ts in enumerate(run_times):
        key = f"{i:04d}-{_run_key(run_ts)}"
        if key in done:
            continue
        table = bars
        if i:
            # Only symbols with a revision since the run before can have changed.
            due = revisions.revised_before(revs, run_ts)
            new = due if i == 1 else due.filter(F.col("revised_at") >= fact_ops.run_timestamp(run_times[i - 1]))
            changed = new.select("symbol").distinct()
            table = revisions.upsert(bars.join(changed, "symbol", "left_semi"), due.join(changed, "symbol", "left_semi"))
        advance_history(wh, SNAP_SUMMARY, summary_source(table, run_ts), run_ts)
        storage.write_marker(spark, f"{runs_root}/{session}/{key}")
    return wh.history(SNAP_SUMMARY).rows()
