"""The operators of this package over stored tables.

Each function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm import decontaminate, fill_in_middle, host_quality, inner_products, language_model, line_runs, near_copies, packing, passages, periodic_runs, secret_scan, toxicity


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    """A number from 0 to ``folds - 1`` for each document id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, base, "labels").filter(_fold(5) != 0))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies.near_copy_groups(_table(spark, base, "documents"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that stand in benchmark passages."""
    found = decontaminate.contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines deleted from every document, and what is left of its text."""
    kept = line_runs.without_repeated_lines(_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines_removed", F.length("text").alias("n_chars"), F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts of every document and whether it and its source are kept."""
    judged = host_quality.judge_documents(_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.col("too_short") | F.col("repetitive")).alias("base_failed"), "kept")


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document, learned on nine tenths of them."""
    docs = _table(spark, base, "documents")
    scored = language_model.score_texts(docs, _fold(10) != 0)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack(_table(spark, base, "documents").select("doc_id", F.length("text").alias("length")))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials found in every document."""
    docs = _table(spark, base, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.learn_ratios(secret_scan.labelled_strings(docs)))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == secret_scan.ORDER.index(kind))
    known = F.filter("spans", lambda s: s["kind"] < len(secret_scan.KINDS))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS),
                        F.sha2(secret_scan.written(known), 256).alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document left once passages seen earlier are removed."""
    kept = passages.without_repeated_passages(_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, base: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training."""
    made = fill_in_middle.rearranged(_table(spark, base, "documents"))
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def periodic_texts(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document of ``docs``, the one with the
    most periods, and what is left when each run keeps its first period."""
    found = periodic_runs.periodic_runs(docs).withColumn("top", periodic_runs.longest_repeat(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[f].cast("string") for f in ("start", "length", "period"))))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """For every fiftieth vector the five others with the greatest inner products."""
    rows = _table(spark, base, "embeddings").select("vec_id", inner_products.whole(F.col("embedding")).alias("vector"))
    return inner_products.top_products(rows.filter("vec_id % 50 = 0"), rows)
