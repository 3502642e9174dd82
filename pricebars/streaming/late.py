"""Nightly correction of daily bars by the trades that came too late.

The stream sets late trades aside, so its bars stay as published.  This job
keeps a second bar table with the late trades in it, and the indicators of
that.  Both are kept by month.  A run works out the months anew whose bars or
late trades changed since the last one, always from the stream's bars and the
log of late trades, so a run repeated after a stop counts no trade twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars import schema, storage
from pricebars.operators import indicators as ind_ops
from pricebars.parts import PartedTable, distinct_parts, month
from pricebars.sessions import tasks_by_size
from pricebars.streaming import batches
from pricebars.streaming.trades import KEY, TradeBars, commit_indicators, finished_bars, merge_parts, partial_bars


class LateCorrection:
    """Corrected bars and indicators of a trade stream, below its own root."""

    def __init__(self, job: TradeBars):
        self.job, self.spark = job, job.spark
        part = lambda: month(F.col("date"))
        self.bar_state = PartedTable(job.spark, job.root, "corrected_bars", part)
        self.indicator_table = PartedTable(job.spark, job.root, "corrected_indicators", part)

    def apply(self) -> None:
        """Take in what the stream has finished since the last run."""
        version = self.job.bar_state.current_version()
        if version is None:
            return
        with tasks_by_size(self.spark):
            self._correct_bars(version)
            self._refresh_indicators(version)
        for table in (self.bar_state, self.indicator_table):
            table.expire(batches.KEPT_VERSIONS)

    def _late_parts(self) -> DataFrame:
        return partial_bars(self.job.late_trades().filter("price is not null"))

    def _sources_path(self, version: int) -> str:
        return f"{self.job.root}/corrected_from/{version:08d}.json"

    def _correct_bars(self, version: int) -> None:
        before = self.bar_state.current_version()
        if before == version:
            return
        late = self._late_parts().withColumn("month", month(F.col("date")))
        # What each month is made of: folders of the stream's bars, and its number of late trades.
        sources = {part: list(folders) for part, folders in self.job.bar_state.folders(version).items()}
        for row in late.groupBy("month").agg(F.sum("trade_count").alias("n")).collect():
            sources.setdefault(row["month"], []).append(str(row["n"]))
        old = {} if before is None else json.loads(storage.read_marker(self.spark, self._sources_path(before)))
        due = [part for part, made_of in sources.items() if made_of != old.get(part)]
        storage.write_marker(self.spark, self._sources_path(version), json.dumps(sources, sort_keys=True))
        rows = late.filter(F.col("month").isin(due)).drop("month")
        on_time = self.job.bar_state.read(version, due.__contains__)
        rows = rows if on_time is None else on_time.unionByName(rows)
        self.bar_state.commit(merge_parts(rows) if due else None, due, version, sort_within=KEY)

    def _refresh_indicators(self, version: int) -> None:
        before = self.indicator_table.current_version()
        if before == version:
            return
        now, old = self.bar_state.folders(version), {} if before is None else self.bar_state.folders(before)
        other = [part for part in now if now[part] != old.get(part)]
        if not other:
            self.indicator_table.commit(None, version=version)
            return
        state, changed = self.bar_state.read(version), None
        if before is not None:
            changed, known = self.bar_state.read(version, other.__contains__), self.bar_state.read(before, other.__contains__)
            changed = (changed if known is None else changed.exceptAll(known)).select(*KEY)
            state = state.join(changed.select("symbol").distinct(), "symbol", "left_semi")
        around = ind_ops.affected(schema.conform(finished_bars(state), schema.RAW_BARS), changed).persist()
        try:
            moved = around.filter("moved").select(*KEY)
            commit_indicators(self.indicator_table, around, moved, distinct_parts(moved, month(F.col("date"))), version)
        finally:
            around.unpersist()

    def bars(self) -> DataFrame:
        """All bars, late trades included."""
        state = self.bar_state.read()
        return self.spark.createDataFrame([], schema.struct_type(schema.TICK_BARS)) if state is None else finished_bars(state)

    def indicators(self) -> DataFrame:
        """The indicators of all corrected bars."""
        rows = self.indicator_table.read()
        return self.spark.createDataFrame([], schema.struct_type(schema.INDICATORS)) if rows is None else rows

    def report(self) -> DataFrame:
        """The corrected bars that hold late trades, with the number of these and
        the close without them (NULL if the day had no other trade)."""
        late = self._late_parts().select(*KEY, F.col("trade_count").alias("late_trades"))
        before = self.job.bars().select(*KEY, F.col("close").alias("close_before"))
        return self.bars().join(late, KEY).join(before, KEY, "left")
