"""Fill-in-the-middle rearrangement of training texts.

A text is cut at two random units into prefix, middle and suffix, and written
with the middle last, so that a model learns to fill gaps.  Cuts are drawn in
units, but the text is stored in bytes and reported in code points.  Each text
is therefore divided into blocks of fixed size, and a Fenwick tree over them
holds how many units and how many code points begin in each.  A descent by
halving steps finds the block of a cut and the code points before it; only that
block is then searched for the exact place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Forms of an output: unchanged, or the order in which its parts are written.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Bytes of a block.
BLOCK = 1_024
CUTS = "struct<first: long, second: long>"


def character_starts(data: np.ndarray) -> np.ndarray:
    """Where code points begin in UTF-8 bytes."""
    return (data & 0xC0) != 0x80


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where words begin in UTF-8 bytes; white space goes with the word before
    it, and before the first word it is a unit of its own."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    begins = ~space
    begins[1:] &= space[:-1]
    begins[:1] = True
    return begins


UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {"character": character_starts, "word": word_starts}


class BlockCounts:
    """A Fenwick tree over the blocks of a text.  Node ``i`` (from 1) holds the
    units and code points that begin in the ``i & -i`` blocks up to block ``i``."""

    def __init__(self, text: bytes, unit: str = "character", block: int = BLOCK):
        data = np.frombuffer(text, np.uint8)
        self.block, self.size = block, len(data)
        self.units, self.points = UNITS[unit](data), character_starts(data)
        first = np.arange(0, len(data), block)
        held = np.stack([np.add.reduceat(a, first, dtype=np.int64) if len(data) else first for a in (self.units, self.points)], axis=1)
        before = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(held, axis=0)])
        node = np.arange(len(before))
        self.tree = (before - before[node - (node & -node)]).tolist()
        self.n_units, self.n_points = before[-1].tolist()

    def points_before(self, unit: int) -> int:
        """Code points before the given unit, counted from 0; all of them for
        the number of units."""
        if unit >= self.n_units:
            return self.n_points
        at, points, step = 0, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and self.tree[at + step][0] <= unit:
                at += step
                unit -= self.tree[at][0]
                points += self.tree[at][1]
        here = slice(at * self.block, (at + 1) * self.block)
        place = int(np.flatnonzero(self.units[here])[unit])
        return points + int(np.count_nonzero(self.points[here][:place]))


def rearranged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "character", seed: int = 1,
               percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Rows (id, n_chars, form, prefix_chars, middle_chars, output), one for
    each row of ``docs``.

    ``percent`` of the texts are rearranged, of which ``suffix_first_percent``
    put the suffix first; the rest are plain, and so are texts that are null
    (read as empty), empty or hold one of the marks themselves.  ``unit`` says
    where cuts may fall.  All draws come from a hash of seed and id, so a row
    gives the same output wherever and however often it is computed; rows that
    repeat an id share their draws, and null ids share those of an empty one.
    Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text"), *(draw(i).alias(f"draw{i}") for i in range(4)))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= percent), PLAIN).when(F.col("draw3") % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)

    @F.pandas_udf(CUTS)
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        out = []
        for data, a, b in zip(texts, one, other, strict=True):
            if data is None:
                out.append((None, None))
                continue
            counts = BlockCounts(bytes(data), unit)
            out.append(tuple(counts.points_before(u) for u in sorted((a % (counts.n_units + 1), b % (counts.n_units + 1)))))
        return pd.DataFrame(out, columns=["first", "second"], dtype="Int64")

    rows = rows.withColumn("form", form)
    rows = rows.withColumn("cut", cuts(F.when(F.col("form") != PLAIN, F.col("text").cast("binary")), "draw0", "draw1"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    before, middle, after = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first), F.substring("text", second + 1, F.length("text"))
    output = F.when(F.col("form") == PLAIN, F.col("text")).when(
        F.col("form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), before, F.lit(SUFFIX), after, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(SUFFIX), after, F.lit(PREFIX), before, F.lit(MIDDLE), middle))
    return rows.select(F.col(id_col), F.length("text").cast("long").alias("n_chars"), "form", F.col("cut.first").alias("prefix_chars"),
                       (F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "<[PSM]>")
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(part(1), part(3), part(2))).otherwise(F.concat(part(2), part(3), part(1)))
