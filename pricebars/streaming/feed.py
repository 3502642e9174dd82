"""Feed records typed as they arrive: good bars and a quarantine, kept current.

Every record is judged on its own by the same rules as the batch load, so
the stream is stateless: a micro-batch is typed in one narrow pass and its
good bars and refused records are appended to two logs under the batch id.
The result does not depend on batch sizes or order, and a batch run again
after a restart finds its output committed and adds nothing.

The batch load refuses a whole file when a record has no symbol or no valid
date; a stream cannot refuse records that are already loaded, so here such a
record goes to the quarantine (field ``symbol`` or ``date``) like any other
refused record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricebars import schema
from pricebars.functions import parse
from pricebars.operators import ingest
from pricebars.streaming import batches

NOT_A_DATE = "not_a_date"


def judged_records(feed: DataFrame) -> DataFrame:
    """``ingest.judged`` with a missing symbol or unusable date refused first.

    As for the numeric fields, only a NULL is ``missing``; any text that is
    not a valid yyyy-MM-dd date is ``not_a_date``.
    """
    c = F.col
    checked = ingest.judged(feed)
    key_field = (
        F.when(c("symbol").isNull(), F.lit("symbol"))
        .when(c("date_value").isNull(), F.lit("date"))
    )
    key_reason = (
        F.when(c("symbol").isNull(), F.lit(parse.MISSING))
        .when(c("date_value").isNull(), F.when(c("date").isNull(), F.lit(parse.MISSING)).otherwise(F.lit(NOT_A_DATE)))
    )
    key_raw = F.when(c("symbol").isNull(), F.lit(None).cast("string")).when(c("date_value").isNull(), c("date"))
    return checked.withColumns(
        {
            "field": F.coalesce(key_field, c("field")),
            "reason": F.coalesce(key_reason, c("reason")),
            "raw_value": F.when(key_field.isNotNull(), key_raw).otherwise(c("raw_value")),
        }
    )


class FeedIngest:
    """Text feed stream to a good-bar log and a quarantine log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/_checkpoint"
        self.good_log = batches.BatchLog(spark, f"{self.root}/bars", schema.RAW_BARS)
        self.quarantine_log = batches.BatchLog(spark, f"{self.root}/quarantine", ingest.REJECTS)

    def start(self, feed: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (
            feed.select(*schema.names(schema.FEED))
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def process(self, feed: DataFrame, batch_id: int) -> None:
        checked = judged_records(feed).persist()
        try:
            self.good_log.commit(batch_id, ingest.good_bars(checked))
            self.quarantine_log.commit(batch_id, checked.filter(F.col("reason").isNotNull()))
        finally:
            checked.unpersist()

    def bars(self) -> DataFrame:
        return self.good_log.read()

    def quarantine(self) -> DataFrame:
        return self.quarantine_log.read()
