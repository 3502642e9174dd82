"""Type-2 change history (check strategy) without MERGE.

The history is a table of versions of each key: business columns plus
``scd_id``, ``updated_at``, ``valid_from`` and ``valid_to`` (NULL while
current).  ``changes`` compares the open rows with a new source snapshot:

* both are matched by key with one full outer join (a shuffle on the key,
  which is unique on both sides, so no hot key);
* a listed check column that differs NULL-safely closes the open row at the
  run time and opens the full new row; a new key opens a row; otherwise
  nothing changes, even if unchecked columns moved, and keys missing from
  the source stay open.

Closed rows never change again and are not read.  ``pricebars.histories``
stores histories so that they are not written again either.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars import schema
from pricebars.operators.fact import run_timestamp
from pricebars.parts import month

META = ["scd_id", "updated_at", "valid_from", "valid_to"]


class SourceKeyError(ValueError):
    """The snapshot source has a NULL or repeated key."""


@dataclass(frozen=True)
class Snapshot:
    """Configuration of one history: business columns, key and check columns.

    ``key`` is an expression over the business columns; ``key_name`` is the
    name it takes while matching.  ``part`` says with which others an open row
    is stored; it depends on the key alone.
    """

    columns: list[tuple[str, str]]
    key: Callable
    check: tuple[str, ...]
    key_name: str = "_key"
    part: Callable = lambda: F.lit("all")

    def layout(self) -> list[tuple[str, str]]:
        return self.columns + schema.HISTORY_META


def _summary_key() -> Column:
    return F.col("symbol")


def _daily_key() -> Column:
    return F.concat(F.col("symbol"), F.lit("-"), F.date_format(F.col("date"), "yyyy-MM-dd"))


SUMMARY = Snapshot(
    columns=schema.SUMMARY_SNAPSHOT,
    key=_summary_key,
    check=("latest_close", "latest_rsi", "latest_rsi_signal", "trading_days", "period_low", "period_high"),
)

DAILY = Snapshot(
    columns=schema.DAILY_SNAPSHOT,
    key=_daily_key,
    check=("close", "rsi_14", "sma_14", "rsi_signal"),
    part=lambda: month(F.col("date")),
)


def empty_history(spark, snap: Snapshot) -> DataFrame:
    return spark.createDataFrame([], schema.struct_type(snap.layout()))


def require_unique_keys(source: DataFrame, snap: Snapshot) -> None:
    """Raise when a source key is NULL or repeated (one aggregate job)."""
    keyed = source.select(snap.key().alias("k"))
    row = keyed.agg(
        F.count_if(F.col("k").isNull()).alias("nulls"),
        (F.count("k") - F.count_distinct("k")).alias("repeats"),
    ).first()
    if row["nulls"] or row["repeats"]:
        raise SourceKeyError(
            f"snapshot source has {row['nulls']} NULL and {row['repeats']} repeated keys"
        )


def _opened(rows: DataFrame, snap: Snapshot, run_ts: Column) -> DataFrame:
    return rows.withColumns(
        {
            "scd_id": F.md5(F.concat_ws("|", snap.key(), F.unix_micros(run_ts).cast("string"))),
            "updated_at": run_ts,
            "valid_from": run_ts,
            "valid_to": F.lit(None).cast("timestamp"),
        }
    )


def changes(current: DataFrame, source: DataFrame, snap: Snapshot, run_ts: dt.datetime | str) -> DataFrame:
    """The rows of ``current``, a history's open rows, that ``source`` closes at
    ``run_ts``, and the rows that it opens."""
    ts = run_timestamp(run_ts)
    business, k = schema.names(snap.columns), snap.key_name
    h = current.withColumn(k, snap.key()).select(*[F.col(c).alias(f"h_{c}") for c in business + META], k)
    s = schema.conform(source, snap.columns).withColumn(k, snap.key())
    s = s.select(*[F.col(c).alias(f"s_{c}") for c in business], k, F.lit(True).alias("_in_src"))
    differs = F.lit(False)
    for c in snap.check:
        differs = differs | ~F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}"))
    known = F.col("h_valid_from").isNotNull()
    # Each changed key gives its closed and its opened row, a new key the latter.
    found = h.join(s, k, "full_outer").filter(F.col("_in_src") & (~known | differs))
    closed = found.filter(known).select(*[F.col(f"h_{c}").alias(c) for c in business + META[:-1]], ts.alias("valid_to"))
    opened = _opened(found.select(*[F.col(f"s_{c}").alias(c) for c in business]), snap, ts)
    return schema.conform(closed, snap.layout()).unionByName(schema.conform(opened, snap.layout()))


def as_of(history: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """Rows valid at ``moment``: valid_from <= moment < valid_to (or open)."""
    t = run_timestamp(moment)
    return history.filter(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )


def summary_source(summary: DataFrame) -> DataFrame:
    return schema.conform(summary, SUMMARY.columns)


def daily_source(valid_fact: DataFrame) -> DataFrame:
    return schema.conform(valid_fact, DAILY.columns)
