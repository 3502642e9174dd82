"""Runs of words that repeat with a period, as stuck generators write them.

A run is a longest stretch in which words ``period`` apart are equal, with
three periods at least.  Comparing a text with itself at every distance would
take time in the square of its length.  Instead, positions are picked by what
stands around them: a *string synchronising set* for width w holds a position
if the smallest hash of a w-word string near it lies at one of the two ends of
its 2w words.  Equal surroundings thus give equal picks, about two in w words.

A run of period p repeats its picks p words further on, so the next pick with
the same surroundings proposes p.  Widths double from scale to scale, and each
scale answers for periods from 2w up to 4w: surroundings of 3w words (4w, from
3w on) are at least one period long, so that no shorter distance comes first, and
still leave room for a pick within three periods.

Regions with a period of w / 3 or less would put a pick everywhere and have
none by definition.  Their periods are known by then: those under 8 come from
comparing neighbours directly, the others from earlier scales.  Every proposal
is extended word by word, so a chance match of hashes proposes, but never decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
#: Smallest width of surroundings; shorter periods than twice that are compared directly.
FIRST_WIDTH = 4
#: Texts are searched together until they have so many words.
CHUNK_WORDS = 1 << 18
NEVER = np.uint64(2**64 - 1)
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes in order."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _direct(words: np.ndarray, period: int) -> np.ndarray:
    """Rows (start, end, period) of all runs, found by comparing every word."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= 2 * period]
    return np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    blocks = -(-len(values) // width)
    padded = np.full((blocks, width), NEVER)
    padded.reshape(-1)[: len(values)] = values
    up = np.minimum.accumulate(padded, axis=1).reshape(-1)
    down = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    places = len(values) - width + 1
    return np.minimum(down[:places], up[width - 1 : width - 1 + places])


def _picks(hashes: np.ndarray, width: int, known: np.ndarray) -> np.ndarray:
    """The synchronising set for ``width``, given the hashes of all strings of
    that many words and the runs of all periods up to a third of it."""
    short = known[(3 * known[:, 2] <= width) & (known[:, 1] - known[:, 0] >= width)]
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, short[:, 0], 1)
    np.add.at(depth, short[:, 1] - width + 1, -1)
    order = np.where(np.cumsum(depth[:-1]) > 0, NEVER, hashes >> np.uint64(1))
    least = _least(order, width + 1)
    return np.flatnonzero((least != NEVER) & ((least == order[: len(least)]) | (least == order[width:])))


def _extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` in which words
    ``period`` apart are equal."""
    ahead, behind = words[period:], words[: len(words) - period]
    end, step = at, period
    while end < len(ahead):
        differ = np.flatnonzero(ahead[end : end + step] != behind[end : end + step])
        if len(differ):
            end += int(differ[0])
            break
        end, step = min(len(ahead), end + step), 2 * step
    start, step = at, period
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(ahead[low:start] != behind[low:start])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end + period


def _at_width(words: np.ndarray, hashes: np.ndarray, width: int, known: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs with periods from 2 to 4 widths."""
    picks, found = _picks(hashes, width, known), []
    for widths in (3, 4):
        here = picks[picks + widths * width <= len(words)]
        around = hashes[here]
        for i in range(1, widths):
            around = _joined(around, hashes[here + i * width])
        order = np.argsort(around, kind="stable")
        place, around = here[order], around[order]
        period = np.diff(place)
        good = (around[1:] == around[:-1]) & (period >= (widths - 1) * width) & (period < widths * width)
        last = (0, 0, 0)
        for period_, at in sorted(zip(period[good].tolist(), place[:-1][good].tolist(), strict=True)):
            if period_ != last[2] or at >= last[1] - period_:
                last = (*_extended(words, at, period_), period_)
                if last[1] - last[0] >= 3 * period_:
                    found.append(last)
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, longest: int | None = None, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, end, period), in order, of all runs in ``words``, an array of
    numbers of which equal ones stand for equal words.  ``longest`` is the length
    of the longest text in it, if several are joined by numbers of their own."""
    longest = len(words) if longest is None else longest
    known = np.concatenate([np.zeros((0, 3), np.int64), *(_direct(words, p) for p in range(1, min(2 * FIRST_WIDTH, longest // 3 + 1)))])
    hashes, width = _joined(words.astype(np.uint64), np.uint64(1)), 1
    while 6 * width <= longest:
        if width >= FIRST_WIDTH:
            known = np.concatenate([known, _at_width(words, hashes, width, known)])
        hashes, width = _joined(hashes[:-width], hashes[width:]), 2 * width
    known = known[known[:, 1] - known[:, 0] >= min_words]
    known = known[np.lexsort((known[:, 2], known[:, 1], known[:, 0]))]
    # A run also repeats with every multiple of its period.
    first = np.ones(len(known), bool)
    first[1:] = (known[1:, :2] != known[:-1, :2]).any(axis=1)
    known = known[first]
    return known[np.lexsort((known[:, 2], known[:, 0]))]


def _searched(ids: list, texts: list[list[bytes]], min_words: int) -> list[tuple]:
    """Rows (id, n_words, runs, kept_text) of a few texts, given as lists of words."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    size = np.array([len(words) for words in texts])
    begin = np.cumsum(size + 1) - size - 1
    joined = np.empty(int(size.sum()) + len(texts), np.int64)
    for i, (words, at) in enumerate(zip(texts, begin, strict=True)):
        joined[at : at + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        joined[at + len(words)] = -1 - i  # no run crosses from one text into the next
    runs = find_runs(joined, int(size.max()), min_words)
    depth = np.zeros(len(joined) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    kept = np.cumsum(depth) == 0
    bounds = np.searchsorted(runs[:, 0], [*begin, len(joined)])
    out = []
    for i, (words, at) in enumerate(zip(texts, begin.tolist(), strict=True)):
        mine = runs[bounds[i] : bounds[i + 1]].tolist()
        left = compress(words, kept[at : at + len(words)].tolist()) if mine else words
        out.append((ids[i], len(words), [{"start": s - at, "length": e - s, "period": p} for s, e, p in mine], b" ".join(left)))
    return out


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (id, n_words, runs, kept_text), one for each row of ``docs``.

    ``runs`` holds every run of ``min_words`` words or more as a struct (start,
    length, period) in words from 0, by start and then period.  ``kept_text`` has
    the words outside runs and the first period of each, joined by spaces; a word
    goes if any run has it after its first period.  A null text counts as empty
    and gives an empty list and text.  Repeated rows and null ids are kept as
    they are; other columns are not read.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(ids: list, texts: list[list[bytes]], id_type: pa.DataType) -> pa.RecordBatch:
            columns = zip(*_searched(ids, texts, min_words), strict=True)
            types = (id_type, pa.int64(), RUNS, pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays([*arrays[:3], arrays[3].cast(pa.string())], ["id", "n_words", "runs", "kept_text"])

        for batch in batches:
            ids, texts, held = [], [], 0
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                words = (text.as_py() or b"").split()
                ids.append(i)
                texts.append(words)
                held += len(words)
                if held >= CHUNK_WORDS:
                    yield made(ids, texts, batch.column(0).type)
                    ids, texts, held = [], [], 0
            if ids:
                yield made(ids, texts, batch.column(0).type)

    found = f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, found).withColumnRenamed("id", id_col)


def longest_repeat(runs: Column) -> Column:
    """The run with the most periods, of equal ones the first; null if there is none."""
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r.alias("run")))
    return F.array_max(ranked)["run"]
