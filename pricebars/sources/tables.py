"""Table readers.  Stored tables are Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebars import schema


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_typed(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Read Parquet under a declared schema; only the declared columns are
    requested from the scan."""
    return spark.read.schema(schema.struct_type(columns)).parquet(path)


def read_raw_bars(spark: SparkSession, base: str, name: str = "daily_bars") -> DataFrame:
    return read_typed(spark, table_path(base, name), schema.RAW_BARS)


def read_revisions(spark: SparkSession, base: str, name: str = "bar_revisions") -> DataFrame:
    return read_typed(spark, table_path(base, name), schema.REVISIONS)


def read_feed(spark: SparkSession, base: str, name: str = "bar_feed") -> DataFrame:
    """The extract's text records, read with an explicit all-text schema."""
    return read_typed(spark, table_path(base, name), schema.FEED)


def read_ticks(spark: SparkSession, base: str, name: str = "ticks") -> DataFrame:
    return read_typed(spark, table_path(base, name), schema.TICKS)
