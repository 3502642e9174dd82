"""Intermediate tables and size-checked joins."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders written by this process and not removed yet.
_written: dict[str, SparkSession] = {}

#: Most rows of a join side that is sent to every executor.
SMALL_ROWS = 500_000


def _folder(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder shared by all executors")
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The rows are computed a single time and later steps start from files that
    outlive any executor.  The folder is removed by ``release`` or when the
    process ends.
    """
    spark = df.sparkSession
    path = _folder(spark)
    _written[path] = spark
    df.write.option("compression", "zstd").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out.stored_at = path
    return out


def release(df: DataFrame) -> None:
    """Remove the files of a table that ``stored`` returned."""
    path = getattr(df, "stored_at", None)
    spark = _written.pop(path, None)
    if spark is not None:
        where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


@atexit.register
def _release_all() -> None:
    for path, spark in list(_written.items()):
        with contextlib.suppress(Exception):  # the session may have ended before
            where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def large_side(df: DataFrame) -> DataFrame:
    """Mark a join side that grows with the data, so that it is joined by a shuffle.

    Spark guesses sizes from compressed files and does not count the rows that
    ``explode`` adds.  Without the mark it can take such a side for a small one
    and gather it in the driver.
    """
    return df.hint("merge")


def small_side(df: DataFrame, max_rows: int = SMALL_ROWS, list_col: str | None = None) -> DataFrame:
    """Mark a stored table for a broadcast join if it has at most ``max_rows``
    rows; a larger one is left to a shuffle join.  With ``list_col`` the items of
    that column count as rows of their own, as lists have no bound."""
    if list_col is None:
        return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else large_side(df)
    total = df.agg(F.sum(1 + F.greatest(F.size(list_col), F.lit(0)).cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= max_rows else large_side(df)
