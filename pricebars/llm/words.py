"""Column expressions over texts and their words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a character class of a pattern.
SPACE = r"\x20\x09-\x0D"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used.

    Spark may copy the definition of a column into every place that uses it,
    also inside a function that runs for each element of an array.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column, between: str = SPACE) -> Column:
    """The runs of characters outside the class ``between``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{between}]+"), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, UPPER, LOWER)


def starts(words: Column, size: int | Column) -> Column:
    """The positions, from 1, at which ``size`` words start."""
    count = F.size(words) - size + 1
    return F.when(count > 0, F.sequence(F.lit(1), F.greatest(count, F.lit(1)))).otherwise(F.array().cast("array<int>"))


def run_hashes(words: Column, size: int) -> Column:
    """A hash of the ``size`` words from each position on."""
    return F.transform(starts(words, size), lambda i: F.xxhash64(F.slice(words, i, size)))
