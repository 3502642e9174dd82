"""Removal of runs of lines that also stand earlier in the corpus.

Every line gets a number, and the line sequences of all documents are sorted
as suffixes by prefix doubling: with the suffixes ranked by their first h
lines, the pair of ranks at a line and h lines further orders them by their
first 2h.  Suffixes of equal rank share a common prefix of at least h lines.
A suffix whose prefix is unique cannot begin a repeated run and is dropped, so
the rounds shrink quickly.

A run matters once it has 50 words.  For every line, the shortest such run that
starts there and the shortest that ends there are compared.  Each has some
length n with h <= n < 2h, and two overlapping ranks name it exactly: the one
at its start and the one h lines before its end.  Among equal runs the first
in order of document id and line stays; in all others the lines are deleted.

These runs cover every longer repeat to its last line: a line with 50 words of
the repeat up to it ends such a run, and the run that starts with the repeat
holds all lines before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.blocks import LAST
from pricebars.llm.tables import release, small_side, stored

MIN_WORDS = 50


def _lines(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """Rows (id, text_hash, at, rank, needs) for every line with a word.
    ``needs`` has the lengths in lines of the runs from there on that have
    ``min_words`` words, but not without their first or not without their last line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, mark in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                lines = [x for x in (text.as_py() or b"").split(b"\n") if x and not x.isspace()]
                if not lines:
                    continue
                total = np.cumsum([len(x.split()) for x in lines])
                before = np.concatenate([[0], total[:-1]])
                at = np.arange(len(lines))
                end = np.searchsorted(total, before + min_words)
                start = np.searchsorted(before, total - min_words, side="right") - 1
                runs = np.concatenate([np.stack([at, end])[:, end < len(lines)], np.stack([start, at])[:, start >= 0]], axis=1)
                first, last = np.unique(runs, axis=1)
                needs = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, np.arange(len(lines) + 1)), pa.int32()), pa.array(last - first + 1, pa.int64()))
                ranks = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lines), i.as_py())), pa.array(np.full(len(lines), mark.as_py())), pa.array(at), pa.array(ranks), needs],
                    ["id", "text_hash", "at", "rank", "needs"])

    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(text_col).alias("text_hash")).mapInArrow(
        run, "id long, text_hash long, at long, rank long, needs array<long>")


def _pairs(starts: DataFrame, suffixes: DataFrame, ahead: F.Column) -> DataFrame:
    """``starts`` with the rank of the suffix ``ahead`` lines further down in ``next``."""
    other = suffixes.select("id", "text_hash", F.col("at").alias("to"), F.col("rank").alias("next"))
    return starts.withColumn("to", F.col("at") + ahead).join(other, ["id", "text_hash", "to"]).drop("to")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (id, text_hash, at, need): runs of ``need`` lines from line ``at``
    on, counting lines with a word from 0, that also stand earlier."""
    keys = ["id", "text_hash"]
    lines = stored(_lines(docs, id_col, text_col, min_words).dropDuplicates([*keys, "at"]))
    often = lines.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("rank")
    # Joined from files, so that a line which many documents share can be split over tasks.
    now, size, found = stored(lines.join(small_side(stored(often)), "rank")), 1, []
    release(lines)
    while True:
        runs = now.select(*keys, "at", "rank", F.explode("needs").alias("need")).filter(F.col("need").between(size, 2 * size - 1))
        due = stored(_pairs(runs, now, F.col("need") - size))
        place = F.struct("id", "text_hash", "at")
        first = due.groupBy("need", "rank", "next").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        # The same id read twice is one document: its rows do not delete each other's lines.
        later = (F.col("id") > F.col("first.id")) | ((F.col("text_hash") == F.col("first.text_hash")) & (F.col("at") > F.col("first.at")))
        found.append(stored(due.join(small_side(stored(first)), ["need", "rank", "next"]).filter(later).select(*keys, "at", "need")))
        release(due)
        if not now.filter(F.array_max("needs") >= 2 * size).limit(1).count():
            break
        pairs = stored(_pairs(now, now, F.lit(size)))
        names = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").orderBy("rank", "next")
        names = stored(names.select("rank", "next", F.monotonically_increasing_id().alias("name")))
        after = stored(pairs.join(names, ["rank", "next"]).select(*keys, "at", F.col("name").alias("rank"), "needs"))
        for old in (now, pairs, names):
            release(old)
        now, size = after, 2 * size
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, count_col: str = "n_lines_removed") -> DataFrame:
    """``docs`` with repeated runs of lines deleted from ``text_col`` and the
    number of deleted lines in ``count_col``, which replaces a column of that
    name.

    Lines end at a newline and are equal if all their characters are.  Lines
    without a word are neither counted nor deleted.  Every row is kept, also
    if no line is left; null texts stay null.  Rows that repeat an id do not
    delete each other's lines, and null ids come after all others.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words)
    gone = runs.select("id", "text_hash", F.explode(F.sequence("at", F.col("at") + F.col("need") - 1)).alias("at"))
    gone = small_side(stored(gone.groupBy("id", "text_hash").agg(F.collect_set("at").alias("gone"))), list_col="gone").alias("g")
    own = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text"))
    joined = own.join(gone, ["id", "text_hash"], "left")

    @F.pandas_udf("string")
    def keep(texts, removed):
        import pandas as pd

        out = []
        for text, lines in zip(texts, removed, strict=True):
            if lines is not None:
                drop, at, left = set(lines), -1, []
                for line in text.split("\n"):
                    counted = bool(line.strip(" \t\n\x0b\x0c\r"))
                    at += counted
                    if not (counted and at in drop):
                        left.append(line)
                text = "\n".join(left)
            out.append(text)
        return pd.Series(out, dtype=object)

    changed = joined.withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(keep("text", "gone")))
    names = [F.col("text").alias(c) if c == text_col else F.col(f"row.{c}").alias(c) for c in docs.columns if c != count_col]
    return changed.select(*names, F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias(count_col))
