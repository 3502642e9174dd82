"""The model chain from raw bars to marts, as lazy DataFrames.

``Models`` holds each layer of one run.  Nothing is computed until a layer
is written or counted; writing a layer and reading it back (see
``pricebars.storage``) is how a run cuts lineage between layers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation

from pricebars.operators import fact as fact_ops
from pricebars.operators import indicators as ind_ops
from pricebars.operators import marts, staging


@dataclass
class Models:
    raw: DataFrame
    staged: DataFrame
    indicators: DataFrame
    fact: DataFrame
    summary: DataFrame
    market: DataFrame
    #: Failures of data checks, counted while a layer was written.
    seen: dict[str, Observation] = field(default_factory=dict)

    def layers(self) -> dict[str, DataFrame]:
        """Layers under the names the data checks use."""
        return {
            "stock_price": self.raw,
            "stg_stock_price": self.staged,
            "int_stock_indicators": self.indicators,
            "fct_stock_price": self.fact,
            "agg_stock_summary": self.summary,
            "agg_daily_market": self.market,
        }


def build(raw: DataFrame, run_ts: dt.datetime | str = fact_ops.DEFAULT_RUN_TS) -> Models:
    """All layers over a raw bar table for one run time."""
    staged = staging.stage(raw)
    ind = ind_ops.with_indicators(staged)
    fct = fact_ops.fact_prices(ind, run_ts)
    return Models(
        raw=raw,
        staged=staged,
        indicators=ind,
        fact=fct,
        summary=marts.stock_summary(fct, run_ts),
        market=marts.daily_market(fct, run_ts),
    )
