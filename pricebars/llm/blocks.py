"""Word-coded blocks of documents, and integer arrays in few bytes.

Operators that compare word sequences across a whole corpus read each text
several times.  A block keeps a few megabytes of documents as a word list and
one number for each word, so that later steps hash each distinct word once and
work on whole arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "block long, part int, ids array<long>, ends array<long>, n_words long, vocabulary binary, codes binary"
#: Sorts after every id; stands for a null id.
LAST = 2**63 - 1


def squeeze(numbers: np.ndarray, level: int = 1) -> bytes:
    """Compress an integer array, byte by byte of equal weight."""
    wide = np.ascontiguousarray(numbers)
    return zstandard.compress(wide.view(np.uint8).reshape(-1, wide.itemsize).T.tobytes(), level)


def unsqueeze(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).reshape(-1)


class Block(NamedTuple):
    """Documents of a block in order of their ids.  ``codes`` numbers the words
    of all documents in a row; document i ends before ``ends[i]``."""

    block: int
    part: int
    ids: np.ndarray
    ends: np.ndarray
    vocabulary: list[bytes]
    codes: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        words = zstandard.decompress(row["vocabulary"])
        return cls(row["block"], row["part"], np.array(row["ids"], np.int64), np.array(row["ends"], np.int64),
                   words.split(b" ") if words else [], unsqueeze(row["codes"], np.int32))

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash for each word of the vocabulary."""
        return np.fromiter(map(xxhash.xxh64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary))


def word_blocks(docs: DataFrame, id_col: str, text_col: str, part: F.Column | None = None, lower: bool = False, block_bytes: int = 4 << 20) -> DataFrame:
    """Blocks of about ``block_bytes`` of text each, as rows of ``SCHEMA``.

    A word is a run of characters other than ASCII white space; ``lower``
    turns A-Z into a-z.  A block holds documents of a single ``part``, a small
    number given by a column expression.  A null text has no words; a text
    longer than ``block_bytes`` gets a block of its own.
    """

    def encode(number: int, at: int, held: list[tuple[int, bytes]]) -> dict:
        held.sort(key=lambda x: x[0])
        coded: defaultdict[bytes, int] = defaultdict()
        coded.default_factory = coded.__len__
        codes, ends, total = [], [], 0
        for _, text in held:
            words = (text.lower() if lower else text).split()
            codes.append(np.fromiter(map(coded.__getitem__, words), np.int32, len(words)))
            ends.append(total := total + len(words))
        return {"block": number, "part": at, "ids": [i for i, _ in held], "ends": ends, "n_words": total,
                "vocabulary": zstandard.compress(b" ".join(coded), 6), "codes": squeeze(np.concatenate(codes), 3)}

    names = [x.split()[0] for x in SCHEMA.split(", ")]
    kinds = pa.schema(list(zip(names, [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()], strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: defaultdict[int, list] = defaultdict(list)
        size: defaultdict[int, int] = defaultdict(int)
        for batch in batches:
            for i, text, at in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist(), strict=True):
                text = text.as_py() or b""
                held[at].append((LAST if i is None else i, text))
                size[at] += len(text) + 64
                if size[at] >= block_bytes:
                    yield pa.RecordBatch.from_pylist([encode(number, at, held.pop(at))], kinds)
                    number, size[at] = number + 1, 0
        for at, rest in held.items():
            yield pa.RecordBatch.from_pylist([encode(number, at, rest)], kinds)
            number += 1

    part = F.lit(0) if part is None else part
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), part.cast("int").alias("part")).mapInArrow(run, SCHEMA)


def shard_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where sorted unsigned keys pass from one of ``shards`` equal ranges of
    all 64-bit numbers to the next; ``shards + 1`` positions."""
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]]).astype(np.int64)
