"""Removal of word passages that also start earlier in the corpus.

A window of 20 words is a repeat if the same words start at an earlier place:
in a document with a smaller id, or further up in the same one.  Hashing every
window of a corpus and grouping the hashes would move several times its size.
Instead, shorter anchors are hashed, at cover positions only: with the
difference cover {0, 1, 3, 9} modulo 13, any two equal windows have at least
one offset at which both texts have a cover position, whatever their
alignment.  An anchor of 8 words there lies inside both windows.  So

1. anchors found in more than one block of documents are looked up,
2. every window around such an anchor is extended to its full 20 words,
   hashed with 96 bits and compared across blocks,
3. each block removes the words its repeated windows cover; repeats within a
   block are seen there directly.

Blocks send each key once, so a passage that a third of all documents share
costs one key for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.blocks import LAST, Block, shard_cuts, squeeze, unsqueeze, word_blocks
from pricebars.llm.tables import stored

#: Perfect difference covers: every difference modulo the period is that of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Keys that one group of the comparison holds, about.
SHARD_KEYS = 1_000_000
ODD = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def cover_for(window: int) -> int:
    """The largest period that leaves an anchor at least a third of the window."""
    return max((p for p in COVERS if window - p + 1 >= window / 3), default=1)


def window_hashes(words: np.ndarray, size: int, odd: int = ODD[0]) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    out, factor = np.zeros(count, np.uint64), 1
    for i in range(size):
        factor = factor * odd % 2**64
        out += words[i : i + count] * np.uint64(factor)
    out ^= out >> np.uint64(32)
    out *= np.uint64(ODD[1])
    return out ^ (out >> np.uint64(29))


def _starts(block: Block, size: int) -> np.ndarray:
    """Whether ``size`` words of one document start at each word but the last ones."""
    last = np.repeat(block.ends, block.ends - block.starts)
    return (np.arange(len(last)) + size <= last)[: max(0, len(last) - size + 1)]


def _anchors(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors at cover positions.  As anchors only
    select what is compared in full, 48 bits of each hash are enough."""
    period = cover_for(window)
    size = window - period + 1
    within = np.arange(len(block.codes)) - np.repeat(block.starts, block.ends - block.starts)
    at = np.flatnonzero(_starts(block, size) & np.isin(within % period, COVERS.get(period, (0,)))[: max(0, len(within) - size + 1)])
    return at, window_hashes(block.word_hashes()[block.codes], size)[at] & np.uint64(2**64 - 2**16)


def _held(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Whether each key is among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(sorted_keys, keys)
    return sorted_keys[np.minimum(at, len(sorted_keys) - 1)] == keys


def _answered(row: dict) -> np.ndarray:
    """All keys sent back to a block, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(unsqueeze(x, np.uint64) for x in row["found"] or ())]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _shared_anchors(blocks: DataFrame, window: int, shards: int) -> DataFrame:
    """Rows (block, found): the block's anchors that another block has too."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys = np.unique(_anchors(Block.of(row), window)[1])
            cuts = shard_cuts(keys, shards)
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({"shard": pa.array(full, pa.int32()), "block": pa.array([row["block"]] * len(full), pa.int64()),
                                              "keys": pa.array([squeeze(keys[cuts[i] : cuts[i + 1]]) for i in full], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        sent = [unsqueeze(x.as_py(), np.uint64) for x in table["keys"]]
        keys = np.sort(np.concatenate(sent))
        keys = keys[1:][keys[1:] == keys[:-1]]
        found = [x[_held(x, keys)] for x in sent]
        return pa.table({"block": table["block"], "found": pa.array([squeeze(x) if len(x) else None for x in found], pa.binary())})

    asked = blocks.mapInArrow(ask, "shard int, block long, keys binary")
    found = asked.groupBy("shard").applyInArrow(answer, "block long, found binary").filter("found is not null")
    return found.groupBy("block").agg(F.collect_list("found").alias("found"))


def _earlier_windows(near: DataFrame, window: int, shards: int) -> DataFrame:
    """Rows (block, found): hashes of the block's windows that a smaller id in
    another block has too.  ``near`` holds blocks with their shared anchors."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.of(row)
            at, keys = _anchors(block, window)
            hit = np.zeros(len(block.codes) + 1, np.int64)
            hit[at[_held(keys, _answered(row))] + 1] = 1
            before = np.cumsum(hit)
            starts = np.flatnonzero(_starts(block, window))
            starts = starts[before[starts + cover_for(window)] > before[starts]]
            hashes = block.word_hashes()[block.codes]
            keys, first = np.unique(window_hashes(hashes, window)[starts], return_index=True)
            check = (window_hashes(hashes, window, ODD[1])[starts[first]] >> np.uint64(32)).astype(np.uint32)
            ids = block.ids[np.searchsorted(block.ends, starts[first], side="right")]
            cuts = shard_cuts(keys, shards)
            full = np.flatnonzero(np.diff(cuts))
            part = lambda x: pa.array([squeeze(x[cuts[i] : cuts[i + 1]]) for i in full], pa.binary())
            yield pa.RecordBatch.from_pydict({"shard": pa.array(full, pa.int32()), "block": pa.array([row["block"]] * len(full), pa.int64()),
                                              "keys": part(keys), "checks": part(check), "ids": part(ids)})

    def answer(table: pa.Table) -> pa.Table:
        kinds = {"keys": np.uint64, "checks": np.uint32, "ids": np.int64}
        parts = {c: [unsqueeze(x.as_py(), kind) for x in table[c]] for c, kind in kinds.items()}
        keys, checks, ids = (np.concatenate(parts[c]) for c in kinds)
        order = np.lexsort((ids, checks, keys))
        new = np.ones(len(order), bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]) | (checks[order][1:] != checks[order][:-1])
        least = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later = np.zeros(len(order), bool)
        later[order] = ids[order] > least
        ends = np.cumsum([len(x) for x in parts["keys"]])
        found = [x[y] for x, y in zip(parts["keys"], np.split(later, ends[:-1]), strict=True)]
        return pa.table({"block": table["block"], "found": pa.array([squeeze(x) if len(x) else None for x in found], pa.binary())})

    asked = near.mapInArrow(ask, "shard int, block long, keys binary, checks binary, ids binary")
    found = asked.groupBy("shard").applyInArrow(answer, "block long, found binary").filter("found is not null")
    return found.groupBy("block").agg(F.collect_list("found").alias("found"))


def covered(block: Block, earlier: np.ndarray, window: int) -> np.ndarray:
    """Which words of a block lie in a window that starts earlier: in a block
    that sent one of the hashes ``earlier``, or in this one."""
    starts = np.flatnonzero(_starts(block, window))
    keys = window_hashes(block.word_hashes()[block.codes], window)[starts]
    rows = np.searchsorted(block.ends, starts, side="right")
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    new = np.ones(len(order), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = rows[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeat = _held(keys, earlier) | (block.ids[rows] > block.ids[first])
    repeat[1:] |= ~new[1:] & (rows[1:] == rows[:-1])
    edges = np.zeros(len(block.codes) + 1, np.int64)
    np.add.at(edges, starts[order[repeat]], 1)
    np.add.at(edges, starts[order[repeat]] + window, -1)
    return np.cumsum(edges)[:-1] > 0


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Rows (id, n_words, n_removed, kept_text), one for each row of ``docs``.

    Words are runs of characters other than ASCII white space.  Every word in
    a ``window``-word passage that also starts earlier is removed; the others
    are joined by single spaces.  A null or empty text has no words and an
    empty kept_text.  Rows with the same id do not remove each other's words;
    null ids come after all others and stay null.  Other columns are not read.
    """
    blocks = stored(word_blocks(docs, id_col, text_col))
    words = blocks.agg(F.sum("n_words")).first()[0] or 0
    shards = max(8, words // (2 * SHARD_KEYS))
    near = blocks.join(_shared_anchors(blocks, window, shards), "block")
    earlier = stored(_earlier_windows(near, window, shards))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.of(row)
            gone = covered(block, _answered(row), window)
            vocabulary, out = np.array([*block.vocabulary, None], object)[:-1], []
            for start, end in zip(block.starts, block.ends, strict=True):
                rest = ~gone[start:end]
                out.append((int(end - start), int(end - start - rest.sum()), b" ".join(vocabulary[block.codes[start:end][rest]])))
            ids = pa.array(block.ids, mask=block.ids == LAST)
            n, removed, text = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())],
                                             ["id", "n_words", "n_removed", "kept_text"])

    return blocks.join(earlier, "block", "left").mapInArrow(keep, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
