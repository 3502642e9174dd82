"""Credentials in texts: known patterns, and random-looking strings.

Patterns find assignments to names such as ``password``, access key ids and
long hexadecimal strings.  Other secrets have no fixed form but look random.
Two Markov models of characters, one of random strings and one of ordinary
identifiers, are learned from labelled samples, and a string is reported when
its log-likelihood for each pair of characters is higher by enough under the
first than under the second.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.words import bind

#: Kinds of spans in order, with their pattern and the least length of group 2
#: (0: the pattern says it itself).
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0),
    "hex": (r"[0-9a-f]{16,}", 0),
}
RANDOM = "random"
ORDER = [*KINDS, RANDOM]
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Characters by number, from 1; any other character is 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
WIDTH = len(ALPHABET) + 1
#: Least log-likelihood ratio (natural logarithm) for each pair of characters of a reported string.
LEAST_RATIO = 0.6
#: Letters of the words that sample identifiers are made of, and how many words lie between two samples.
WORD, APART = r"[A-Za-z]{2,}", 8
SPANS = "array<struct<start: int, kind: int, end: int>>"
#: Numbers that are added up together.
BLOCK = 256


def _before(sizes: Column) -> Column:
    """For each number of an array the sum of all before it.

    Every step copies the sums so far, so they are made for short blocks, each
    of which starts from the total of those before it.
    """

    def scan(numbers: Column, start: Column) -> Column:
        step = lambda s, x: F.struct((s["at"] + x).alias("at"), F.concat(s["sums"], F.array(s["at"])).alias("sums"))
        return F.aggregate(numbers, F.struct(start.alias("at"), F.array().cast("array<int>").alias("sums")), step, lambda s: s["sums"])

    total = lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x)
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(sizes, i, BLOCK))
    return bind(blocks, lambda b: F.flatten(F.zip_with(b, scan(F.transform(b, total), F.lit(0)), scan)))


def _parts(text: Column, pattern: str, group: int = 0) -> Column:
    """The text before each leftmost match of a pattern as ``gap``, with its
    place in code points from 0 as ``at``, the match and a group in it; the last
    part has no match."""
    found = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), found(0).alias("all"), found(group).alias("value"))
    sizes = lambda parts: F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["all"]), F.lit(0)))
    return bind(parts, lambda parts: F.zip_with(parts, _before(sizes(parts)), lambda p, at: F.struct(p["gap"].alias("gap"), p["all"].alias("all"), p["value"].alias("value"), at.alias("at"))))


def _spans(parts: Column, kind: str, good: Callable[[Column], Column], offset: Column | int = 0) -> Column:
    """The places of the matches among ``_parts`` whose group is ``good``."""
    start = lambda p: p["at"] + F.length(p["gap"]) + offset
    span = lambda p: F.struct(start(p).alias("start"), F.lit(ORDER.index(kind)).alias("kind"), (start(p) + F.length(p["all"])).alias("end"))
    return F.transform(F.filter(parts, lambda p: F.coalesce(good(p["value"]), F.lit(False))), span).cast(SPANS)


def _codes(value: Column) -> Column:
    """The number of each character of a string."""
    return F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio for each pair of characters, from a table with the
    columns ``value`` and ``secret``.  Null values and labels are ignored.

    Random strings use all characters alike in the end, so half of that model
    is even; ordinary identifiers get a tenth of a count for what they lack.
    """
    codes = samples.filter("value is not null and secret is not null").select("secret", _codes(F.col("value")).alias("c"))
    pairs = F.zip_with("c", F.slice("c", 2, F.greatest(F.size("c") - 1, F.lit(0))), lambda a, b: a * WIDTH + b)
    counts = codes.select("secret", F.explode(pairs).alias("pair")).filter("pair is not null").groupBy("secret", "pair").count().collect()
    n = {(r["secret"], r["pair"]): r["count"] for r in counts}
    total = {(s, a): sum(n.get((s, a * WIDTH + b), 0) for b in range(WIDTH)) for s in (True, False) for a in range(WIDTH)}

    def ratio(pair: int) -> float:
        random, plain = total[True, pair // WIDTH], total[False, pair // WIDTH]
        chance = 0.5 / WIDTH + 0.5 * (n.get((True, pair), 0) / random if random else 1 / WIDTH)
        return math.log(chance) - math.log((n.get((False, pair), 0) + 0.1) / (plain + 0.1 * WIDTH))

    return [ratio(i) for i in range(WIDTH * WIDTH)]


def ordinary_identifiers(text: Column) -> Column:
    """Identifiers as programs and file systems have them, made of the words of
    a text: joined by capitals, ``_``, ``-`` or ``/``, some with a number or a
    date, and a ruled line."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    def made(words: Column, i: Column) -> Column:
        some = F.slice(words, i, 3)
        low, capital = F.transform(some, F.lower), F.transform(some, lambda w: F.initcap(F.lower(w)))
        number = F.pmod(F.xxhash64(F.get(words, i - 1), i), F.lit(10_000))
        day = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), number.cast("int")), "yyyy-MM-dd")
        forms = [F.array_join(low, "_"), F.concat(F.lower(F.get(some, F.lit(0))), F.array_join(F.slice(capital, 2, 2), "")), F.array_join(low, "-"), F.array_join(low, "/"), F.array_join(capital, ""),
                 F.upper(F.array_join(low, "_")), F.concat(F.array_join(low, "_"), number.cast("string")), F.concat(F.array_join(capital, "/"), F.lit("/"), day),
                 F.concat(day, F.lit("_"), day, F.lit("-"), number.cast("string")), F.repeat(F.get(F.split(F.lit("-,=,_,+"), ","), (number % 4).cast("int")), F.lit(16))]
        return F.get(F.array(*forms), (F.floor(i / APART) % len(forms)).cast("int"))

    return bind(words, lambda words: F.transform(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(APART)), lambda i: made(words, i)))


def labelled_strings(docs: DataFrame, text_col: str = "text", max_docs: int = 20_000) -> DataFrame:
    """Samples for ``learn_ratios`` from about ``max_docs`` documents, picked
    by a hash of the text: values that a pattern finds are secret, identifiers
    made of the words of the text are not."""
    share = max_docs / max(1, docs.count())
    text = F.col(text_col)
    some = docs.filter(F.pmod(F.xxhash64(text), F.lit(1_000_003)) < share * 1_000_003)
    pattern, least = KINDS["assign"]
    secret = some.select(F.explode(F.concat(F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(2)), lambda v: F.length(v) >= least),
                                            F.regexp_extract_all(text, F.lit(KINDS["access"][0]), F.lit(0)))).alias("value"), F.lit(True).alias("secret"))
    return secret.unionByName(some.select(F.explode(ordinary_identifiers(text)).alias("value"), F.lit(False).alias("secret")))


def find_secrets(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Rows (id, spans), one for each row of ``docs``: spans as structs
    (start, kind, end) in order, in code points with the end excluded; ``kind``
    counts along ``ORDER``.

    Spans of different patterns may overlap.  Random strings are looked for
    between assignments, and one that holds a known key is not reported again.
    A null or empty text has no spans.  Repeated rows are kept, null ids stay
    null and other columns are not read.
    """
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    (assign, least), others = KINDS["assign"], [k for k in KINDS if k != "assign"]
    keys = "|".join(KINDS[k][0] for k in others)

    def ratio(value: Column) -> Column:
        pairs = bind(_codes(value), lambda c: F.transform(F.slice(c, 2, F.size(c) - 1), lambda b, i: F.get(table, F.get(c, i) * WIDTH + b)))
        return F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x) / (F.length(value) - 1)

    def random(gap: Column, at: Column) -> Column:
        """Random strings in a piece of text that begins ``at`` some place."""
        return F.when(gap.rlike(CANDIDATE), _spans(_parts(gap, CANDIDATE), RANDOM, lambda value: ~value.rlike(keys) & (ratio(value) >= least_ratio), at)).otherwise(none)

    none = F.array().cast(SPANS)

    def spans(text: Column) -> Column:
        known = [F.when(text.rlike(KINDS[k][0]), _spans(_parts(text, KINDS[k][0]), k, F.isnotnull)).otherwise(none) for k in others]
        assigned = bind(_parts(text, assign, 2), lambda parts: F.concat(_spans(parts, "assign", lambda value: F.length(value) >= least), F.flatten(F.transform(parts, lambda p: random(p["gap"], p["at"])))))
        return F.sort_array(F.concat(*known, F.when(text.rlike(assign), assigned).otherwise(random(text, F.lit(0)))))

    return docs.select(F.col(id_col), bind(F.coalesce(F.col(text_col).cast("string"), F.lit("")), spans).alias("spans"))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
