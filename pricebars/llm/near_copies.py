"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  Two fingerprints are linked when they differ in at most two
bits.  Candidates come from an embedding: the 64 bits are cut into 16 segments
of 4 and each fingerprint is mapped to its 16 bit counts.  A differing bit
moves one count by one, so the Manhattan distance of two count vectors never
exceeds the number of differing bits.  Vectors at distance two or less share a
grid point at most one step away from each; joining on those points finds all
candidates, and the true bit distance then decides.

A grid point crowded with fingerprints, as a large group of edited copies
makes, would pair them all.  There, each fingerprint is instead listed under
the 65 bit strings within one bit of it: those under the same string differ in
at most two bits, and linking them to the smallest one keeps the group
together with one link each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.components import components
from pricebars.llm.tables import large_side, stored

MAX_BITS = 2
SEED = 42
#: Hashes counted at once, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text's words, ASCII case ignored.
    A text without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    width = min(shingle, len(words))
    runs = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes, set_in = map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.zeros(64, np.int64)
    while len(some := np.fromiter(islice(hashes, BLOCK), np.uint64)):
        set_in += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Rows (id, bits): the fingerprint of each document as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            made = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(run, "id long, bits long")


def segment_counts(bits: Column) -> Column:
    """Bit counts of the 16 four-bit segments, packed again as 16 four-bit numbers."""
    ones = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(bits, i).bitwiseAND(ones) for i in (1, 2, 3)), bits.bitwiseAND(ones))


def links(prints: DataFrame, crowded: int = 64) -> DataFrame:
    """Pairs (node, other) of distinct fingerprints that connect all those at
    most two bits apart, directly or through others.

    ``prints`` holds distinct fingerprints in ``bits``.  Grid points with more
    than ``crowded`` fingerprints are linked by shared one-bit neighbours.
    """
    counts = segment_counts(F.col("bits"))
    steps = [F.lit(0).cast("long"), *(F.lit(sign << 4 * i).cast("long") for i in range(16) for sign in (1, -1))]
    near = prints.select("bits", F.explode(F.transform(F.array(*steps), lambda s: s + counts)).alias("point"))
    size = near.groupBy("point").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(near.join(large_side(size), "point"))
    some = shared.filter(F.col("size") <= crowded)
    left, right = some.select("point", F.col("bits").alias("node")), some.select("point", F.col("bits").alias("other"))
    differ = F.bit_count(F.col("node").bitwiseXOR(F.col("other")))
    pairs = left.join(large_side(right), "point").filter((F.col("node") > F.col("other")) & (differ <= MAX_BITS)).select("node", "other")
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    listed = shared.filter(F.col("size") > crowded).select("bits").distinct()
    listed = listed.select("bits", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("bits")))).alias("string"))
    first = listed.groupBy("string").agg(F.min("bits").alias("other"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    stars = listed.join(large_side(first), "string").filter("bits > other").select(F.col("bits").alias("node"), "other")
    return pairs.unionByName(stars).distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Rows (id, fingerprint, component_id), one for each row of ``docs``.

    ``fingerprint`` is 16 lower-case hexadecimal digits; ``component_id`` the
    smallest id reachable over links, the document's own included.  Texts that
    are null or without words share fingerprint zero and are linked like any
    other.  Repeated rows are kept; a null id stays null and takes its
    group's component_id.  Other columns of ``docs`` are not read.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle))
    least = stored(marked.groupBy("bits").agg(F.min("id").alias("least")))
    group = components(links(least.select("bits"))).withColumnRenamed("node", "bits")
    named = least.join(large_side(group), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(named.join(large_side(smallest), "component").select("bits", "component_id"))
    return marked.join(large_side(named), "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
