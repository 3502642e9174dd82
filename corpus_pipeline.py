"""Cleaning of a document corpus for language-model training, in five stages.

``run`` reads ``documents`` and writes what each stage keeps to the session's
shared checkpoint folder before the next one starts, so a lost executor costs
at most the running stage.  The last stage returns packed training sequences.
Ids of documents may be null or repeated: stages tell rows apart by a number of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm import decontaminate, line_runs, near_copies, packing, toxicity
from pricebars.llm.tables import small_side, stored


def _free(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` is called that."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, written so that it stays the same,
    and the name of that column."""
    row = _free("row_number", docs)
    return stored(docs.withColumn(row, F.monotonically_increasing_id())), row


def _without(docs: DataFrame, row: str, gone: DataFrame) -> DataFrame:
    """The numbered documents that are not in ``gone``, without their numbers."""
    return docs.join(small_side(stored(gone.select(row))), row, "left_anti").drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is under one half.  Without
    labels nothing is known to be toxic, and all stay."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _free("toxicity", docs)
    return toxicity.with_toxicity(docs, model, score_col=score).filter(F.col(score) < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of lines that also stand in another one or
    further up; one copy of each run stays."""
    rows, row = _numbered(docs)
    kept = line_runs.without_repeated_lines(rows, row, count_col=_free("n_lines_removed", docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one
    without an id stays only if all are."""
    rows, row = _numbered(docs)
    groups = near_copies.near_copy_groups(rows, row).select(row, "component_id").join(rows.select(row, "doc_id"), row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))
    first = groups.groupBy("component_id").agg(F.min(order)["row"].alias(row))
    return _without(rows, row, groups.join(first, row, "left_anti"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of; all
    of them if there is no benchmark."""
    rows, row = _numbered(docs)
    found = decontaminate.contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), row)
    return _without(rows, row, found.filter(decontaminate.is_contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their text and place in a sequence; an
    empty table has none."""
    rows, row = _numbered(docs.select("doc_id", "text"))
    pieces = packing.pack(rows.select(row, F.length("text").alias("length")), row)
    text = F.substring("text", (F.col("start") + 1).cast("int"), F.col("length").cast("int"))
    return pieces.join(rows, row).withColumn("text", text).select("doc_id", *pieces.drop(row).columns, "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
