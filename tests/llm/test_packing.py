"""Packed sequences hold every character once and fit their sizes."""

import random
from collections import defaultdict

from pricebars.llm import packing


def test_every_character_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 100)
    chance = random.Random(23)
    lengths = {i: int(chance.lognormvariate(6, 2)) for i in range(700)} | {900: 0, 901: 16_384, 902: 16_385, 903: 2_000_000}
    docs = spark.createDataFrame([(i, n, 7) for i, n in lengths.items()] + [(904, None, 7), (None, 5, 7), (None, 5, 7)], "doc_id long, length long, sequence int")
    rows = packing.pack(docs).collect()
    covered, places = defaultdict(list), defaultdict(list)
    for r in rows:
        covered[r.doc_id].append((r.start, r.length))
        places[r.sequence, r.sequence_size].append((r.offset, r.length))
    assert covered.pop(904) == [(0, 0)] and covered.pop(None) == [(0, 5)] * 2 and covered.keys() == lengths.keys()
    for i, pieces in covered.items():
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == lengths[i]
    assert len(places) == len({s for s, _ in places})
    for (_, size), pieces in places.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size and size == min(s for s in packing.SIZES if s >= end)


def test_little_room_is_left():
    chance = random.Random(29)
    lengths = [min(16_384, int(chance.lognormvariate(7, 1.5))) for _ in range(5000)]
    _, sizes = packing.best_fit(lengths)
    assert sum(lengths) > 0.98 * sum(sizes)


def test_many_equal_lengths_get_larger_sequences():
    chance = random.Random(31)
    mixed = [1100] * 1700 + [min(16_384, int(chance.lognormvariate(6, 1.5))) for _ in range(3300)]
    for lengths, share in (([1100] * 3000, 0.93), (mixed, 0.97)):
        _, sizes = packing.best_fit(lengths)
        assert sum(lengths) > share * sum(sizes)


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long")).collect() == []
