"""Benchmark passages in training documents, found by winnowing.

A window of 13 consecutive words of a benchmark item that also stands in a
document is contamination.  Of each text's hashed 6-word runs only the
smallest in every 8 neighbouring ones are kept.  Equal windows of 13 words
hold the same 8 runs and so keep the same smallest one, hence every shared
window leaves at least one common fingerprint.  Documents with a common
fingerprint are then compared window by window, which extends each hit to the
words it really covers and drops chance matches.  Items shorter than a window
are looked up whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.tables import small_side, stored
from pricebars.llm.words import bind, lower_ascii, run_hashes, split_words, starts

#: Everything but digits, letters and characters beyond ASCII separates words.
BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WINDOW = 13
RUN = 6


def _words(text: Column) -> Column:
    return split_words(lower_ascii(text), BETWEEN)


def _winnowed(words: Column) -> Column:
    """The smallest run hash of each window of the text."""
    near = WINDOW - RUN + 1
    return bind(run_hashes(words, RUN), lambda runs: F.array_distinct(F.transform(starts(runs, near), lambda i: F.array_min(F.slice(runs, i, near)))))


def _windows(words: Column, size: int) -> Column:
    """Start and text of each run of ``size`` words."""
    return F.transform(starts(words, size), lambda i: F.struct(i.alias("start"), F.lit(size).alias("size"), F.array_join(F.slice(words, i, size), " ").alias("window")))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rows (id, n_words, n_hit, items), one for each row of ``docs``.

    n_hit counts the document's words inside windows that an item has too;
    ``items`` lists the ids of such items as sorted strings.  A null or empty
    text has no words, is never hit and hits nothing; an item without an id is
    counted under the empty string.  Repeated rows give repeated rows and null
    ids stay null.  Other columns of either table are not read.
    """
    items = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"), _words(F.col(item_text_col)).alias("words"))
    items = stored(items.filter(F.size("words") > 0))
    short = sorted(r[0] for r in items.filter(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    sizes = [WINDOW, *short]
    length = F.least(F.size("words"), F.lit(WINDOW))

    def prints(words: Column, size: int) -> Column:
        return _winnowed(words) if size == WINDOW else F.array_distinct(run_hashes(words, size))

    known = F.concat(*(F.when(length == n, prints(F.col("words"), n)).otherwise(F.array().cast("array<long>")) for n in sizes))
    known = stored(items.select(F.explode(known).alias("print")).distinct())
    windows = F.concat(*(F.when(length == n, _windows(F.col("words"), n)).otherwise(F.array()) for n in sizes))
    windows = stored(items.select("item", F.explode(windows).alias("w")).select("item", "w.size", "w.window").distinct())

    text = F.col(text_col).cast("string")
    row = [F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.hash(text).alias("text_hash2")]
    key = ["id", "text_hash", "text_hash2"]
    seen = bind(_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.concat(*(prints(w, n) for n in sizes)).alias("prints")))
    seen = docs.select(*row, seen.alias("seen")).select(*key, "seen.n_words", F.posexplode_outer("seen.prints").alias("at", "print"))
    # A document's fingerprints follow each other, so the groups are formed before the shuffle.
    seen = seen.join(small_side(known).withColumn("hit", F.lit(1)), "print", "left").groupBy(*key, "n_words").agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("copies"), F.max("hit").alias("hit"))
    seen = stored(seen)

    same = lambda a, b: F.expr(" and ".join(f"{a}.{k} <=> {b}.{k}" for k in key))
    suspects = small_side(stored(seen.filter("hit = 1").select(*key)))
    near = docs.select(*row, text.alias("text")).alias("d").join(suspects.alias("s"), same("d", "s"), "left_semi")
    near = near.dropDuplicates(key).select(*key, F.explode(bind(_words(F.col("text")), lambda w: F.concat(*(_windows(w, n) for n in sizes)))).alias("w"))
    near = near.select(*key, "w.start", "w.size", "w.window").join(small_side(windows), ["size", "window"])
    hits = near.groupBy(*key).agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("spans"),
                                  F.sort_array(F.collect_set("item")).alias("items"))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    n_hit = F.aggregate("spans", zero, lambda a, s: F.struct((a.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.end))).alias("n"), F.greatest(s.end, a.end).alias("end")), lambda a: a.n)
    hits = hits.select(*key, n_hit.cast("long").alias("n_hit"), "items")
    out = seen.alias("d").join(hits.alias("h"), same("d", "h"), "left")
    return out.select(F.col("d.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                      F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                      F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")).drop("copy")


def is_contaminated() -> Column:
    """At least a twentieth of the words stand in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
