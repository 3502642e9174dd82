"""Repeated passages against a scan over all windows."""

import random

import numpy as np
import pytest

from pricebars.llm import blocks, passages


def plain_removal(texts, window=20):
    seen, out = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        out[i] = (len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode())
    return out


@pytest.mark.parametrize("period", passages.COVERS)
def test_covers_have_every_difference(period):
    cover = passages.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    shared = [chance.choices(words, k=n) for n in (19, 20, 21, 33, 60, 400)]
    out = {0: None, 1: "", 2: "\t\n ", 3: "same " * 50, 4: "same " * 50, 5: "one word É", 6: " ".join(chance.choices(words, k=90_000))}
    for i in range(10, 80):
        text = chance.choices(words, k=chance.randrange(80))
        for _ in range(chance.randrange(4)):
            at = chance.randrange(len(text) + 1)
            text[at:at] = chance.choice(shared)
        out[i] = " ".join(text)
    return out


@pytest.mark.parametrize("block_bytes", [1, 3000, 4 << 20])
def test_equals_a_scan_of_all_windows(spark, texts, block_bytes, monkeypatch):
    pack = blocks.word_blocks
    monkeypatch.setattr(passages, "word_blocks", lambda *a: pack(*a, block_bytes=block_bytes))
    docs = spark.createDataFrame([(t, i, 0) for i, t in texts.items()], "text string, doc_id long, n_words int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.without_repeated_passages(docs).collect()}
    assert got == plain_removal(texts)


def test_rows_with_the_same_id_leave_each_other_alone(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in passages.without_repeated_passages(docs).collect())
    assert got == [("1", 0), ("1", 0), ("2", 30), ("None", 30)]


def test_empty_table(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_squeezed_arrays_come_back():
    for numbers in (np.arange(-5, 300), np.zeros(0, np.int64), np.array([2**64 - 1, 0], np.uint64), np.array([7], np.int32)):
        assert np.array_equal(blocks.unsqueeze(blocks.squeeze(numbers), numbers.dtype.type), numbers)
