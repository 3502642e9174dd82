"""Quality rules on documents and on the hosts they come from.

Simple rules judge each document.  Their failures are then added up by host,
as a site that mostly serves junk is rarely worth keeping for the pages that
slip through.  A host with a few documents says little about itself, so its
failure rate is drawn towards that of all hosts by a beta prior fitted to the
hosts' rates: (failures + a) / (documents + a + b).  Hosts whose drawn rate
passes the limit for any rule are rejected as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.tables import small_side, stored
from pricebars.llm.words import SPACE, UPPER, bind, run_hashes, split_words

SYMBOLS = "#*$%&|<>"
REPEAT = 8
#: Rules on a document; each names its failures.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "3 * n_capitals > word_chars",
}
#: Largest failure rate of a host, once drawn towards the others.
MAX_RATE = 0.5
#: Fewest and most documents that the prior weighs as much as.
PRIOR_DOCS = (10.0, 1000.0)


def _repeated_words(words: Column) -> Column:
    """Words in ``REPEAT``-word runs that occur twice or more in the text."""

    def covered(runs: Column) -> Column:
        by_hash = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, i, e: F.coalesce(F.get(s, i)["h"] == e["h"], F.lit(False))
        twice = bind(by_hash, lambda s: F.transform(F.filter(s, lambda e, i: same(s, i - 1, e) | same(s, i + 1, e)), lambda e: e["i"]))
        gaps = bind(F.sort_array(twice), lambda s: F.transform(s, lambda p, i: F.least(F.lit(REPEAT), F.coalesce(F.get(s, i + 1) - p, F.lit(REPEAT)))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    return bind(run_hashes(words, REPEAT), lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs)))


def measures(text: Column) -> Column:
    """A struct of counts on one text; all zero for null."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    lines = bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    long = lambda c, name: c.cast("long").alias(name)
    return bind(split_words(text), lambda words: bind(lines, lambda x: F.struct(
        long(F.size(words), "n_words"), long(F.length(F.array_join(words, "")), "word_chars"), long(symbols, "n_symbols"),
        long(F.length(text) - F.length(F.translate(text, UPPER, "")), "n_capitals"), long(x["again"], "n_dup_lines"), long(x["n"], "n_lines"), long(_repeated_words(words), "n_repeat_words"))))


def host_verdicts(judged: DataFrame, rules: dict[str, str] = RULES, max_rate: float = MAX_RATE) -> DataFrame:
    """Rows (host, n_docs, rates, host_kept) from documents with a column for
    each rule.  The prior has the mean and the variance, within hosts' own
    sampling noise, of the hosts' rates; hosts that all fail alike share one
    strong prior."""
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), *(F.count_if(r).alias(r) for r in rules))
    hosts = stored(hosts)
    # Mean over documents, and the spread of hosts' rates beyond what chance gives them.
    total = hosts.agg(F.sum("n_docs").alias("n"), F.count(F.lit(1)).alias("k"), *(F.sum(r).alias(r) for r in rules)).first()
    n, k = total["n"] or 1, total["k"]
    mean = {r: (total[r] or 0) / n for r in rules}
    off = hosts.agg(*(F.sum(F.col("n_docs") * F.pow(F.col(r) / F.col("n_docs") - mean[r], 2)).alias(r) for r in rules), F.sum(F.pow("n_docs", F.lit(2))).alias("squares")).first()
    rates = []
    for r in rules:
        m, chance = mean[r], mean[r] * (1 - mean[r])
        spread = ((off[r] or 0.0) - (k - 1) * chance) / max(n - (off["squares"] or 0.0) / n, 1.0)
        size = min(max(chance / spread - 1, PRIOR_DOCS[0]), PRIOR_DOCS[1]) if spread > 0 else PRIOR_DOCS[1]
        rates.append(((F.col(r) + size * m) / (F.col("n_docs") + size)).alias(r))
    named = hosts.select("host", "n_docs", F.struct(*rates).alias("rates"))
    return named.withColumn("host_kept", F.greatest(F.lit(0.0), *(F.col(f"rates.{r}") for r in rules)) <= max_rate)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Rows (id, host, counts, a column for each rule, host_kept, kept), one
    for each row of ``docs``; ``kept`` if it breaks no rule and its host stays.

    A null or empty text has no words and is too short.  Documents without a
    host form one host of their own.  Repeated rows count and stay repeated; a
    null id stays null.  Other columns are not read.
    """
    found = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), measures(F.col(text_col).cast("string")).alias("m"))
    judged = stored(found.select("id", "host", "m.*").withColumns({name: F.expr(rule) for name, rule in RULES.items()}))
    verdicts = small_side(stored(host_verdicts(judged).select("host", "host_kept"))).alias("v")
    kept = F.col("host_kept") & ~reduce(Column.__or__, map(F.col, RULES))
    return judged.alias("d").join(verdicts, F.expr("d.host <=> v.host"), "left").select(F.col("d.id").alias(id_col), "d.*", "host_kept", kept.alias("kept")).drop("id" if id_col != "id" else "")
