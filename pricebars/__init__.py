"""Daily price-bar analytics on Spark.

Trades or events are rolled up to daily OHLCV bars, bars are typed and
validated on ingest, per-symbol indicators are computed with window
functions, and per-symbol and market-wide marts, data-quality checks and
type-2 change histories are built on top.  Everything is expressed with the
DataFrame API so Catalyst plans the scans, shuffles and windows.
"""

__all__ = ["schema"]
