"""Micro-batch plumbing shared by the streams.

Two kinds of output are kept per stream:

* an append-only :class:`BatchLog`, one folder per micro-batch, for outputs
  that only ever grow (distinct trades, late trades, good bars, quarantine);
* a :class:`pricebars.parts.PartedTable` whose version number is the
  micro-batch id plus one, for tables that change in place (bars,
  indicators, market figures, the raw bar table under revisions).

Both commit by renaming a finished folder, so a reader never sees half a
batch, and both skip a batch whose output is already committed, which makes
every write safe to repeat when Spark runs a batch again after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricebars import schema, storage

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def read_files(spark: SparkSession, path: str, columns: list[tuple[str, str]],
               fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` with an explicit schema (no inference)."""
    reader = spark.readStream.schema(schema.struct_type(columns)).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state in RocksDB (off-heap, spilled to local disk and
    snapshotted to the checkpoint folder) unless the session chose a store.

    With changelog checkpointing a micro-batch uploads only the keys it
    changed, not a snapshot of all state.  Only read when a query starts for
    the first time; a restarted query keeps the store recorded in its
    checkpoint.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)
        if spark.conf.get(ROCKSDB_CHANGELOG, None) is None:
            spark.conf.set(ROCKSDB_CHANGELOG, "true")


#: Versions of a stream's table that stay: the current one, and the one before
#: for readers that opened it while a batch ran.
KEPT_VERSIONS = 2


class BatchLog:
    """An append-only Parquet table with one ``batch=<id>`` folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, columns: list[tuple[str, str]]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def committed(self, batch_id: int) -> bool:
        return storage.exists(self.spark, f"{self.batch_path(batch_id)}/_SUCCESS")

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Write the rows of one micro-batch, once; False when already committed."""
        if self.committed(batch_id):
            return False
        pending = storage.write_pending(schema.conform(df, self.columns), self.path)
        return storage.commit_folder(self.spark, pending, self.batch_path(batch_id))

    def read(self) -> DataFrame:
        """All committed rows (empty, with the declared columns, before any batch)."""
        if not any(n.startswith("batch=") for n in storage.list_names(self.spark, self.path)):
            return self.spark.createDataFrame([], schema.struct_type(self.columns))
        return schema.conform(self.spark.read.parquet(self.path), self.columns)


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query started with ``availableNow`` to drain its input;
    re-raise its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
