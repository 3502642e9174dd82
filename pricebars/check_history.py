"""Data checks after every run, which look only at what the run changed.

The bars and their indicators are kept by month (``pricebars.parts``).  A run
takes in revised bars, writes the months that these change, and counts failures
in those months alone; the counts of all other months are taken over.  Counts
of months add up, as no key of a checked table spans two months.  The summary
is checked as a whole, from stored measures of each symbol and month.

The bars are checked while their indicators are worked out, as neither needs the
other.  Every table is committed under the number of the run, so a run that stopped
halfway is finished by repeating it, and a finished one adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.operators import fact as fact_ops
from pricebars.operators import indicators as ind_ops
from pricebars.operators import marts, quality, revisions, staging
from pricebars.parts import PartedTable, distinct_parts, month
from pricebars.sessions import side_by_side, tasks_by_size

HISTORY = [("run", "bigint"), ("revised_on", "date"), *quality.REPORT, ("change", "bigint")]
CHECK = ["check_name", "table_name", "column_name"]
KEPT_VERSIONS = 2


def _month() -> Column:
    """The month of a bar; raw bars may have no date."""
    return F.coalesce(month(F.col("date")), F.lit("none"))


class CheckHistory:
    """Reports of all declared checks, run by run, at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        table = lambda name, part: PartedTable(spark, root, name, part)
        self.spark = spark
        self.bars = table("bars", _month)
        self.indicators = table("indicators", _month)
        self.measures = table("summary_measures", lambda: F.col("month"))
        self.bar_faults = table("bar_faults", lambda: F.col("month"))
        self.indicator_faults = table("indicator_faults", lambda: F.col("month"))
        self.reports = table("reports", lambda: F.col("run").cast("string"))

    def start(self, bars: DataFrame) -> None:
        """Run 0: take in ``bars`` and check all of them."""

        def write_indicators() -> list[str]:
            stored = self.bars.read(1)
            self.indicators.commit(None if stored is None else ind_ops.with_indicators(staging.stage(stored)), version=1)
            return list(self.indicators.folders(1))

        with tasks_by_size(self.spark):
            self.bars.commit(schema.conform(bars, schema.RAW_BARS), version=1)
            self._check(0, None, list(self.bars.folders(1)), write_indicators)

    def advance(self, run: int, revised: DataFrame, revised_on: dt.date) -> None:
        """Run 1, 2, ...: put ``revised`` bars, the latest of each key, in place
        of the stored ones, and check the months that this changes."""
        version = run + 1
        if self.reports.latest_at_most(version) == version:
            return

        def write_indicators() -> list[str]:
            own = self.bars.read(version).join(keys.select("symbol").distinct(), "symbol", "left_semi")
            around = ind_ops.affected(own, keys).persist()
            try:
                moved = around.filter("moved").select(*revisions.KEY).distinct()
                months = distinct_parts(moved, _month())
                fresh = ind_ops.with_indicators(staging.stage(around.drop("moved"))).join(moved, revisions.KEY, "left_semi")
                old = self.indicators.read_before(version, months.__contains__)
                self.indicators.commit(fresh if old is None else old.join(moved, revisions.KEY, "left_anti").unionByName(fresh), months, version)
                return months
            finally:
                around.unpersist()

        with tasks_by_size(self.spark):
            keys = revisions.latest_revisions(revised).select(*revisions.KEY).persist()
            try:
                bar_months = distinct_parts(keys, _month())
                old = self.bars.read_before(version, bar_months.__contains__)
                if old is None:
                    old = self.spark.createDataFrame([], schema.struct_type(schema.RAW_BARS))
                self.bars.commit(revisions.upsert(old, revised), bar_months, version)
                self._check(run, revised_on, bar_months, write_indicators)
            finally:
                keys.unpersist()

    def _check_bars(self, months: list[str], version: int) -> None:
        bars, found = self.bars.read(version, months.__contains__), None
        if bars is not None:
            found = quality.faults(bars, "stock_price", _month()).unionByName(quality.faults(staging.stage(bars), "stg_stock_price", _month()))
        self.bar_faults.commit(found, months, version)

    def _check_indicators(self, months: list[str], version: int) -> None:
        """Check the indicators and what is built on them, and measure each symbol."""
        rows, found, measures = self.indicators.read(version, months.__contains__), None, None
        if rows is not None:
            facts = fact_ops.fact_prices(rows)
            # A fact row is an indicator row with more columns, so one pass checks both.
            found = quality.faults(facts, "fct_stock_price", _month(), "int_stock_indicators")
            found = found.unionByName(quality.faults(marts.daily_market(facts), "agg_daily_market", _month()))
            measures = marts.summary_measures(facts, "symbol", _month().alias("month"))
        side_by_side(
            self.spark,
            lambda: self.indicator_faults.commit(found, months, version),
            lambda: self.measures.commit(measures, months, version),
        )

    def _check(self, run: int, revised_on: dt.date | None, bar_months: list[str], write_indicators: Callable[[], list[str]]) -> None:
        """Count failures in the changed months and store the report of the run.
        ``write_indicators`` returns the months in which it changed any."""
        version = run + 1
        side_by_side(
            self.spark,
            lambda: self._check_bars(bar_months, version),
            lambda: self._check_indicators(write_indicators(), version),
        )
        stored = [self.bar_faults.read(version), self.indicator_faults.read(version)]
        if (parts := self.measures.read(version)) is not None:
            stored.append(quality.faults(marts.summary_figures(marts.combined_measures(parts)), "agg_stock_summary", F.lit("all")))
        report = quality.report_of(self.spark, [f for f in stored if f is not None])
        self.reports.commit(report.select(F.lit(run).cast("long").alias("run"), F.lit(revised_on).cast("date").alias("revised_on"), "*"), version=version)
        for table in (self.bars, self.indicators, self.measures, self.bar_faults, self.indicator_faults, self.reports):
            table.expire(KEPT_VERSIONS)

    def rows(self) -> DataFrame:
        """One row for each run and check; ``change`` compares with the run before."""
        before = F.lag("failing_rows").over(Window.partitionBy(*CHECK).orderBy("run"))
        return schema.conform(self.reports.read().withColumn("change", F.col("failing_rows") - before), HISTORY)
