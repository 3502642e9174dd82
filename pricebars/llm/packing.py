"""Packing of documents into training sequences of several permitted sizes.

Best fit: a sequence begins with the longest piece still to be placed and takes
the piece that fits its room best until none does.  This is tried in every
permitted size, and the one with the least cost for each character that it
really holds is kept, shrunk to the smallest size that holds its contents.
Small sequences use up the short pieces that fill gaps, which can make later
ones dear.  So the whole packing is also made without the smaller sizes to
begin with, and the cheapest packing counts.  Documents are dealt into
shards of bounded size that are packed independently, which costs at most a
few part-filled sequences each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.tables import stored

#: Permitted sequence sizes, in characters.
SIZES = (2_048, 4_096, 8_192, 16_384)
#: Attention makes a character of the largest size dearer by this share.
ATTENTION = 0.25
SHARD_PIECES = 10_000
#: Stands for a null id, as pandas has no null among integers.
NO_ID = -(2**63)


def cost(size: int, sizes: Iterable[int] = SIZES) -> float:
    """Cost of training on one sequence: linear in its size, plus a quadratic part."""
    return size * (1 + ATTENTION * size / max(sizes))


def _filled(lengths: list[int], sizes: tuple[int, ...], least: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Sequences filled one after another, each opened with at least ``least``
    characters: for each length its sequence and offset, and the size of each
    sequence."""
    waiting: defaultdict[int, list[int]] = defaultdict(list)
    for i, length in enumerate(lengths):
        waiting[length].append(i)
    present = 0  # bit n is set if some piece of length n waits
    for length in waiting:
        present |= 1 << length
    placed, filled = [(0, 0)] * len(lengths), []
    while present:
        longest, best = present.bit_length() - 1, None
        for size in sizes:
            if size < max(longest, least):
                continue
            room, rest, taken = size, present, []
            while rest := rest & ((2 << room) - 1):
                length = rest.bit_length() - 1
                n = min(len(waiting[length]), room // length) if length else len(waiting[0])
                taken.append((length, n))
                room -= n * length
                rest ^= 1 << length
            held = size - room
            price = cost(sizes[bisect_left(sizes, held)], sizes) / max(1, held)
            if best is None or price < best[0]:
                best = price, held, taken
        _, held, taken = best
        offset = 0
        for length, n in taken:
            for _ in range(n):
                placed[waiting[length].pop()] = (len(filled), offset)
                offset += length
            if not waiting[length]:
                present ^= 1 << length
        filled.append(sizes[bisect_left(sizes, held)])
    return placed, filled


def best_fit(lengths: list[int], sizes: tuple[int, ...] = SIZES) -> tuple[list[tuple[int, int]], list[int]]:
    """For each length its sequence and offset, and the size of each sequence.
    No length may exceed the largest size."""
    sizes = tuple(sorted(sizes))
    return min((_filled(lengths, sizes, least) for least in sizes), key=lambda plan: sum(cost(s, sizes) for s in plan[1]))


def pack(docs: DataFrame, id_col: str = "doc_id", length_col: str = "length", sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """Rows (id, start, length, sequence, sequence_size, offset): where each
    piece of each document goes.

    A document longer than the largest size is cut into pieces of that size
    and a rest; ``start`` is where a piece begins.  Null and negative lengths
    count as zero; such documents take no room but get a row.  Repeated rows are
    packed again each; null ids stay null.  Other columns are not read.
    """
    largest = max(sizes)
    length = F.greatest(F.coalesce(F.col(length_col).cast("long"), F.lit(0)), F.lit(0))
    pieces = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), length.alias("total"))
    last = F.greatest(F.lit(0), F.floor((F.col("total") - 1) / largest)).cast("long")
    pieces = stored(pieces.select("id", "total", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).select(
        "id", (F.col("piece") * largest).alias("start"), F.least(F.lit(largest), F.col("total") - F.col("piece") * largest).alias("length")))
    shards = max(1, pieces.count() // SHARD_PIECES)
    # By the place as well as the id, so that no long document or repeated id fills a shard.
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "start", "length"), F.lit(shards)))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["id", "start", "length"], ignore_index=True)
        placed, size = best_fit(part["length"].tolist(), sizes)
        at = pd.DataFrame(placed, columns=["sequence", "offset"])
        return pd.DataFrame({"id": part["id"], "start": part["start"], "length": part["length"], "sequence": part["shard"] * 2**32 + at["sequence"],
                             "sequence_size": at["sequence"].map(size.__getitem__), "offset": at["offset"]})

    schema = "id long, start long, length long, sequence long, sequence_size long, offset long"
    return dealt.groupBy("shard").applyInPandas(run, schema).withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_col)
