"""Stored change histories that grow by appending.

Closed rows lie in one part for each month in which they were closed; a run
adds a folder to the current one and never writes them again.  Open rows lie
in parts of their own, and only those with a change are written anew.  One
manifest commits both (see ``pricebars.parts``), so a reader never sees a key
with two open rows or with none, and a run without changes writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars import parts
from pricebars.operators import history
from pricebars.operators.fact import as_utc

OPEN, CLOSED = "open-", "closed-"


class StoredHistory:
    """The history of one kind of snapshot at ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str, snap: history.Snapshot):
        self.spark, self.snap = spark, snap
        self.table = parts.PartedTable(spark, root, name, self._part)

    def _open_part(self) -> Column:
        return F.concat(F.lit(OPEN), self.snap.part())

    def _part(self) -> Column:
        return F.when(F.col("valid_to").isNull(), self._open_part()).otherwise(F.concat(F.lit(CLOSED), parts.month(F.col("valid_to"))))

    def _rows(self, accepts) -> DataFrame:
        found = self.table.read(parts=accepts)
        return history.empty_history(self.spark, self.snap) if found is None else found

    def advance(self, source: DataFrame, run_ts: dt.datetime | str, among: Iterable[str] | None = None) -> None:
        """Take in ``source`` as of ``run_ts``; taken in twice it changes nothing.

        ``source`` is read more than once, so it should be a stored table.  If all
        its keys fall into the parts ``among``, only open rows of these are read.
        """
        history.require_unique_keys(source, self.snap)
        compared = None if among is None else {f"{OPEN}{part}" for part in among}
        known = self._rows(lambda part: part.startswith(OPEN) if compared is None else part in compared)
        changed = history.changes(known, source, self.snap, run_ts).persist()
        try:
            touched = parts.distinct_parts(changed, self._open_part())
            if touched:
                closed = changed.filter("valid_to is not null").select("scd_id")
                kept = self._rows(touched.__contains__).join(closed, "scd_id", "left_anti")
                self.table.commit(changed.unionByName(kept), replace=touched)
        finally:
            changed.unpersist()

    def rows(self) -> DataFrame:
        """All versions of all keys."""
        return self._rows(lambda part: True)

    def as_of(self, moment: dt.datetime | str) -> DataFrame:
        """The rows valid at ``moment``.  Months that ended before it are not
        read; one is left as room for the session's time zone."""
        since = f"{CLOSED}{(as_utc(moment) - dt.timedelta(days=1)).strftime('%Y-%m')}"
        return history.as_of(self._rows(lambda part: part.startswith(OPEN) or part >= since), moment)

    def reset(self) -> int:
        """Start afresh with an empty version; returns its number."""
        self.table.commit(None, replace=self.table.folders())
        return self.table.current_version()
