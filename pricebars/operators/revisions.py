"""Merge of published bar revisions into the raw bar table.

The latest revision of a key is one ``groupBy(symbol, date)`` with
``max_by``; the stored rows of revised keys are removed with a left anti
join and the winners are appended.  Revisions are a small fraction of the
table, so Spark's adaptive planner broadcasts the revised keys when their
measured size is below the broadcast threshold and falls back to a shuffle
join otherwise; no size is assumed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars import schema

KEY = ["symbol", "date"]
BAR_COLUMNS = schema.names(schema.RAW_BARS)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """One row per revised key: the revision with the greatest revised_at.

    Keeps ``revised_at`` so that later merges can compare against it.
    """
    value = F.struct(*[F.col(c) for c in BAR_COLUMNS if c not in KEY], F.col("revised_at"))
    return (
        revisions.groupBy(*KEY)
        .agg(F.max_by(value, F.col("revised_at")).alias("r"))
        .select(*KEY, "r.*")
    )


def upsert(bars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Raw bars with every revised key replaced by its latest revision."""
    latest = latest_revisions(revisions)
    kept = bars.join(latest.select(*KEY), KEY, "left_anti")
    return kept.select(*BAR_COLUMNS).unionByName(latest.select(*BAR_COLUMNS))


def revised_before(revisions: DataFrame, moment) -> DataFrame:
    """Revisions published strictly before ``moment``."""
    return revisions.filter(F.col("revised_at") < F.lit(moment))


# Reference SQL (DuckDB dialect) for the merge of all revisions.
UPSERT_SQL = """
WITH latest AS (
  SELECT symbol, date, arg_max({'open': open, 'close': close, 'high': high, 'low': low, 'volume': volume},
                               revised_at) AS r
  FROM bar_revisions GROUP BY symbol, date
)
SELECT b.symbol, b.date, b.open, b.close, b.high, b.low, b.volume
FROM daily_bars b
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.symbol = b.symbol AND l.date = b.date)
UNION ALL
SELECT symbol, date, r.open, r.close, r.high, r.low, r.volume FROM latest
"""
