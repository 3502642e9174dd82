"""Bar revisions merged into the raw bar table as they are published.

The raw table is versioned and kept by month; micro-batch ``n`` commits version
``n + 1`` with only the months that its revisions fall into.  Readers see whole
batches only, and a batch run again after a restart finds its version committed
and changes nothing.

Each stored row keeps the ``revised_at`` of the revision it came from (NULL
for an original bar).  A batch first keeps its latest revision per key, then
replaces a key's rows only when that revision is newer than the stored one:
the newest revision wins whatever order revisions arrive in, and a
re-delivered or older revision changes nothing.  The merge is a left-anti
join plus a union over the touched keys; the revisions of a batch are
reduced map-side to one row per key before they meet the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricebars import schema
from pricebars.operators import revisions as rev_ops
from pricebars.parts import PartedTable, distinct_parts, month
from pricebars.streaming import batches

KEY = rev_ops.KEY
STORED = schema.RAW_BARS + [("revised_at", "timestamp")]


def merge(table: DataFrame, revisions: DataFrame) -> DataFrame:
    """The stored rows with every key replaced by a newer revision, if any."""
    latest = rev_ops.latest_revisions(revisions)
    stored = table.filter(F.col("revised_at").isNotNull()).select(*KEY, F.col("revised_at").alias("stored_at"))
    newer = latest.join(stored, KEY, "left").filter(
        F.col("stored_at").isNull() | (F.col("revised_at") > F.col("stored_at"))
    )
    winners = schema.conform(newer, STORED)
    return table.join(winners.select(*KEY), KEY, "left_anti").unionByName(winners)


class RevisionUpsert:
    """Revision stream merged into a versioned raw bar table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/_checkpoint"
        self.table = PartedTable(spark, self.root, "raw_bars", lambda: month(F.col("date")))

    def start(self, revisions: DataFrame, initial_bars: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Seed the table with ``initial_bars`` (once) and start merging."""
        if self.table.current_version() is None:
            seed = initial_bars.withColumn("revised_at", F.lit(None).cast("timestamp"))
            self.table.commit(schema.conform(seed, STORED), version=0, sort_within=KEY)
        writer = (
            revisions.select(*schema.names(schema.REVISIONS))
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def process(self, revisions: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.table.latest_at_most(version) == version:
            return
        months = distinct_parts(revisions, self.table.part())
        old = self.table.read_before(version, months.__contains__)
        if old is None:
            old = self.spark.createDataFrame([], schema.struct_type(STORED))
        self.table.commit(merge(old, revisions), months, version, sort_within=KEY)
        self.table.expire(batches.KEPT_VERSIONS)

    def raw_bars(self) -> DataFrame:
        rows = self.table.read()
        return schema.conform(self.spark.createDataFrame([], schema.struct_type(STORED)) if rows is None else rows, schema.RAW_BARS)
