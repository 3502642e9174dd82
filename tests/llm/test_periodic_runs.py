"""Runs of repeated words against a comparison at every distance."""

import random

import numpy as np

from pricebars.llm.periodic_runs import find_runs, longest_repeat, periodic_runs


def every_run(words, min_words=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(min_words, 3 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, period, end) for (start, end), period in found.items())


def repetitive(chance):
    """Up to 600 words, put together from repeated blocks within repeated blocks."""
    letters, words, size = chance.choice([1, 2, 3, 50]), [], chance.choice([30, 100, 300, 600])
    while len(words) < size:
        block = [chance.randrange(letters) for _ in range(chance.randrange(1, chance.choice([5, 20, 90])))]
        if chance.random() < 0.3:
            block = block[: max(1, len(block) // 3)] * 3 + [chance.randrange(letters)]
        words += (block * chance.choice([1, 2, 3, 4, 7]))[: chance.randrange(1, 400)]
    return words


def test_all_runs_are_found():
    chance = random.Random(7)
    found = 0
    for _ in range(600):
        words = repetitive(chance)
        got = [(s, p, e) for s, e, p in find_runs(np.array(words)).tolist()]
        assert got == every_run(words)
        found += len(got)
    assert found > 600


def test_texts(spark):
    chance = random.Random(11)
    texts = [None, "", " \n", "one", "a b c\n" * 12, "é " * 30, "x " * 200_000] + [" ".join(f"w{x}" for x in repetitive(chance)) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[4], 1), (4, texts[4], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic_runs(docs)
    got = got.withColumn("top", longest_repeat(got.runs)).collect()
    assert sorted(r.doc_id or -1 for r in got) == sorted(i or -1 for i, _, _ in rows)
    for r in got:
        words = (texts[4 if r.doc_id is None else r.doc_id] or "").split()
        want = [(0, 1, len(words))] if r.doc_id == 6 else every_run(words)
        assert [(x.start, x.period, x.start + x.length) for x in r.runs] == want
        gone = {i for start, period, end in want for i in range(start + period, end)}
        assert r.n_words == len(words) and r.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(want, key=lambda x: (-(x[2] - x[0]) / x[1], x[0], x[1]), default=None)
        assert (r.top and (r.top.start, r.top.period, r.top.start + r.top.length)) == best


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
