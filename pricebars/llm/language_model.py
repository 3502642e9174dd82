"""Scores of texts under a word-pair language model with deleted interpolation.

The probability of a word after another mixes two estimates:

    P(w | v) = k * c(v, w) / c(v) + (1 - k) * (c(w) + 0.1) / (N + 0.1 * (V + 1))

with counts c over the learning texts, N their tokens and V their distinct
tokens.  The weight k depends on how often the context v was seen: contexts
are put into buckets by the power of two of c(v), and expectation-maximisation
learns one weight for each.  It does so on a deleted part of the learning
texts, with counts of the others only, as a pair's own occurrence would
otherwise speak for itself.

Counts stay distributed.  Each block of documents asks for its distinct tokens
and pairs, those hashes are grouped over all blocks, and every block gets its
totals back in the order it asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.blocks import LAST, Block, shard_cuts, squeeze, unsqueeze, word_blocks
from pricebars.llm.passages import ODD, SHARD_KEYS
from pricebars.llm.tables import stored

#: Parts of the corpus: counted, deleted while the weights are learned, not learned from.
COUNTED, DELETED, UNSEEN = 0, 1, 2
#: One learning text in so many is in the deleted part.
DELETED_SHARE = 16
#: Steps of the logarithm (base 2) in which ratios of the two estimates are counted.
RATIO_STEP = 1 / 32
END = np.uint64(0xA0761D6478BD642F)


class Tokens(NamedTuple):
    """A block's tokens and pairs.  ``keys`` are the distinct hashes of its
    tokens (first ``n_single``) and pairs, each group sorted; ``word`` and
    ``pair`` give the place in ``keys`` for each token, ``before`` that of the
    token before it.  ``ends`` are the ends of documents, their end token
    included."""

    keys: np.ndarray
    n_single: int
    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Tokens:
        hashes = np.append(block.word_hashes(), END)
        codes = np.insert(block.codes, block.ends, len(hashes) - 1)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        word = place[codes]
        before = np.concatenate([[place[-1]], word[:-1]])
        both, at = np.unique(before * len(order) + word, return_inverse=True)
        single = hashes[order]
        pairs = single[both // len(order)] * np.uint64(ODD[0]) + single[both % len(order)] * np.uint64(ODD[1])
        pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(ODD[0])
        by_hash = np.argsort(pairs)
        moved = np.empty(len(by_hash), np.int64)
        moved[by_hash] = np.arange(len(by_hash)) + len(order)
        return cls(np.concatenate([single, pairs[by_hash]]), len(order), word, moved[at], before, block.ends + np.arange(1, len(block.ends) + 1))

    def counts(self) -> np.ndarray:
        return np.bincount(np.concatenate([self.word, self.pair]), minlength=len(self.keys))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _totals(blocks: DataFrame, shards: int) -> DataFrame:
    """Rows (block, part, shard, learned, kept, fresh): totals over the whole
    corpus of the keys that the block sent to the shard, in their order.
    ``learned`` counts all learning texts, ``kept`` those not deleted (for
    deleted blocks only).  ``fresh``: learned single tokens that no other
    block's row counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tokens = Tokens.of(Block.of(row))
            counts = tokens.counts() * (row["part"] != UNSEEN)
            sent: dict[str, list] = {"shard": [], "keys": [], "counts": []}
            for at, end in ((0, tokens.n_single), (tokens.n_single, len(tokens.keys))):
                cuts = shard_cuts(tokens.keys[at:end], shards) + at
                for i in np.flatnonzero(np.diff(cuts)):
                    sent["shard"].append(int(i) + shards * (at > 0))
                    sent["keys"].append(squeeze(tokens.keys[cuts[i] : cuts[i + 1]]))
                    sent["counts"].append(squeeze(counts[cuts[i] : cuts[i + 1]]))
            n = len(sent["shard"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]] * n, pa.int64()), pa.array([row["part"]] * n, pa.int32()), pa.array(sent["shard"], pa.int32()), pa.array(sent["keys"], pa.binary()), pa.array(sent["counts"], pa.binary())],
                ["block", "part", "shard", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [unsqueeze(x.as_py(), np.uint64) for x in table["keys"]]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        part = np.repeat(table["part"].to_numpy(), [len(x) for x in keys])
        _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        counts = np.concatenate([unsqueeze(x.as_py(), np.int64) for x in table["counts"]])
        learned = np.bincount(at, counts).astype(np.int64)
        kept = np.bincount(at, counts * (part == COUNTED)).astype(np.int64)
        fresh = np.zeros(len(at), bool)
        fresh[first] = learned > 0
        single = table["shard"][0].as_py() < shards
        split = lambda x: np.split(x, ends)
        return pa.table({
            "block": table["block"], "part": table["part"], "shard": table["shard"],
            "learned": pa.array([squeeze(x) for x in split(learned[at])], pa.binary()),
            "kept": pa.array([squeeze(x) if p == DELETED else None for x, p in zip(split(kept[at]), table["part"].to_pylist(), strict=True)], pa.binary()),
            "fresh": pa.array([int(x.sum()) * single for x in split(fresh)], pa.int64())})

    asked = blocks.mapInArrow(ask, "block long, part int, shard int, keys binary, counts binary")
    return asked.groupBy("shard").applyInArrow(answer, "block long, part int, shard int, learned binary, kept binary, fresh long")


def _with_totals(blocks: DataFrame, totals: DataFrame, column: str) -> DataFrame:
    """Blocks with their answers in the order of the shards."""
    own = totals.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("shard", F.col(column).alias("counts")))).alias("answers"))
    return blocks.join(own, "block")


def _bucket(seen: np.ndarray) -> np.ndarray:
    """The power of two of a context's count; 0 for one never seen."""
    return np.where(seen > 0, np.frexp(seen.astype(np.float64))[1], 0)


def _estimates(row: dict, tokens: Tokens, n: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token: its count, its bucket, and the estimates by the pair and by itself."""
    total = np.concatenate([unsqueeze(x["counts"], np.int64) for x in row["answers"]])
    own, seen = total[tokens.word], total[tokens.before]
    return own, _bucket(seen), total[tokens.pair] / np.maximum(seen, 1), (own + 0.1) / (n + 0.1 * (distinct + 1))


def learn_weights(ratios: list[tuple[int, float, int]], rounds: int = 50) -> dict[int, float]:
    """Weight of the pair estimate for each bucket, by expectation-maximisation
    over rows (bucket, ratio of the pair estimate to the other, tokens)."""
    weights = {}
    for bucket in {b for b, _, _ in ratios}:
        ratio, n = (np.array(x, np.float64) for x in zip(*((r, n) for b, r, n in ratios if b == bucket), strict=True))
        weight = 0.5
        for _ in range(rounds):
            weight = float((n * weight * ratio / (weight * ratio + 1 - weight)).sum() / n.sum())
        weights[bucket] = min(weight, 0.999)
    return weights


def weight_table(weights: dict[int, float]) -> np.ndarray:
    """The weight for every bucket.  One that nothing was learned for gets that
    of the nearest learned bucket; contexts never seen (bucket 0) have none."""
    learned = sorted(weights.keys() - {0})
    return np.array([weights[min(learned, key=lambda b: abs(b - i))] if i and learned else 0.0 for i in range(65)])


def _ratios(batches: Iterator[pa.RecordBatch], n: int, distinct: int) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, step, n): deleted tokens by bucket and logarithm of the ratio."""
    for row in _rows(batches):
        _, bucket, pair, single = _estimates(row, Tokens.of(Block.of(row)), n, distinct)
        step = np.full(len(pair), -(1 << 20))
        step[pair > 0] = np.round(np.log2(pair[pair > 0] / single[pair > 0]) / RATIO_STEP)
        (kinds, counts) = np.unique(np.stack([bucket, step]), axis=1, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(kinds[0], pa.int64()), pa.array(kinds[1], pa.int64()), pa.array(counts, pa.int64())], ["bucket", "step", "n"])


def score_texts(docs: DataFrame, learn: F.Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_tokens, n_known, train_tokens, base_score, score), one for
    each row of ``docs``.

    ``learn`` tells whether a row may be learned from; null counts as false.
    Tokens are the words in lower case (A-Z only) and one end token; n_known
    of them occur in the train_tokens learned tokens.  base_score is the log10
    probability by single tokens, score that of the model.  A null text is an
    empty one and has just its end token.  Repeated rows each count and are
    each scored; a null id stays null.  With nothing to learn from, every
    token has the same probability.  Other columns are not read.
    """
    deleted = F.pmod(F.xxhash64(text_col), F.lit(DELETED_SHARE)) == 0
    part = F.when(~F.coalesce(learn, F.lit(False)), UNSEEN).when(deleted, DELETED).otherwise(COUNTED)
    blocks = stored(word_blocks(docs, id_col, text_col, part, lower=True))
    sizes = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum(F.col("n_words") + F.size("ids")).alias("n")).collect()}
    shards = max(8, sum(sizes.values()) // (2 * SHARD_KEYS))
    totals = stored(_totals(blocks, shards))
    distinct = totals.agg(F.sum("fresh")).first()[0] or 0
    kept, learned = sizes.get(COUNTED, 0), sizes.get(COUNTED, 0) + sizes.get(DELETED, 0)

    apart = _with_totals(blocks.filter(F.col("part") == DELETED), totals.filter(F.col("part") == DELETED), "kept")
    ratios = apart.mapInArrow(lambda x: _ratios(x, kept, distinct), "bucket long, step long, n long").groupBy("bucket", "step").agg(F.sum("n").alias("n"))
    weight = weight_table(learn_weights([(r["bucket"], 2.0 ** (r["step"] * RATIO_STEP), r["n"]) for r in ratios.collect()]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.of(row)
            tokens = Tokens.of(block)
            own, bucket, pair, single = _estimates(row, tokens, learned, distinct)
            mixed = weight[bucket] * pair + (1 - weight[bucket]) * single
            starts = np.concatenate([[0], tokens.ends[:-1]])
            by_doc = lambda x: np.add.reduceat(x, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids, mask=block.ids == LAST), pa.array(tokens.ends - starts), pa.array(by_doc((own > 0).astype(np.int64))),
                 pa.array(np.full(len(starts), learned, np.int64)), pa.array(by_doc(np.log10(single))), pa.array(by_doc(np.log10(mixed)))],
                ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _with_totals(blocks, totals, "learned").mapInArrow(score, schema).withColumnRenamed("id", id_col)
