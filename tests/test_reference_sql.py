"""Queries compared with their reference SQL over the smallest stored tables."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows
from pricebars.functions import prices
from pricebars.operators import indicators, ingest, quality, revisions, staging, ticks
from pricebars.plans import jobs
from pricebars.sources import bars

CASES = [
    (jobs.stg_prices, staging.STAGED_BARS_SQL),
    (jobs.win_rownum, indicators.ROW_NUMBERS_SQL),
    (jobs.win_range, indicators.TRAILING_RANGE_SQL),
    (jobs.surrogate_key, prices.SURROGATE_KEY_SQL),
    (jobs.dup_keys, ingest.DUPLICATE_KEYS_SQL),
    (jobs.weekday_filter, ingest.WEEKDAY_BARS_SQL),
    (jobs.lookback_filter, ingest.LOOKBACK_BARS_SQL),
    (jobs.dq_high_low, quality.HIGH_BELOW_LOW_SQL),
    (jobs.dq_close_range, quality.CLOSE_OUTSIDE_RANGE_SQL),
    (jobs.upsert_bar_revisions, revisions.UPSERT_SQL),
    (jobs.bars_supplier, bars.SUPPLIER_BARS_SQL),
    (jobs.bars_brand, bars.BRAND_BARS_SQL),
    (jobs.bars_event_type, bars.EVENT_TYPE_BARS_SQL),
    (jobs.trades_clean, ticks.CLEAN_TRADES_SQL),
    (jobs.bars_from_ticks, ticks.TICK_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(job(spark, sf_small).collect(), duck.execute(sql).fetchall())
