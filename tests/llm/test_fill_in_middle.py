"""Fill-in-the-middle texts: cuts against plain slicing, and exact round trips."""

import random

import numpy as np

from pricebars.llm import fill_in_middle
from pricebars.llm.fill_in_middle import BlockCounts, rearranged, restored


def texts():
    chance = random.Random(3)
    parts = ["word", "é", "😀", " ", "\n", "\t ", "日本", "a" * 40]
    return [None, "", " ", "x", "<P>", "a <M> b", "<", "<P", "é" * 5_000, " lead and trail "] + ["".join(chance.choices(parts, k=chance.randrange(1, 300))) for _ in range(150)]


def test_counts_find_every_unit():
    for text in texts():
        data = (text or "").encode()
        for unit, block in (("character", 16), ("word", 16), ("word", 1_024)):
            counts = BlockCounts(data, unit, block)
            starts = np.flatnonzero(fill_in_middle.UNITS[unit](np.frombuffer(data, np.uint8)))
            assert counts.n_units == len(starts)
            want = [len(data[:s].decode()) for s in starts] + [len(text or "")]
            assert [counts.points_before(u) for u in range(len(starts) + 1)] == want


def test_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(None, "no id", "x"), (3, "x", "y"), (3, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    forms = set()
    for unit in ("character", "word"):
        made = rearranged(docs, unit=unit, suffix_first_percent=50)
        got = made.withColumn("back", restored(made.output, made.form)).collect()
        assert sorted((r.doc_id or -1, r.back) for r in got) == sorted((i or -1, t or "") for i, t, _ in rows)
        for r in got:
            forms.add(r.form)
            assert r.n_chars == len(r.back)
            if r.form == "plain":
                assert r.output == r.back and r.prefix_chars is None
                continue
            before, middle = r.back[: r.prefix_chars], r.back[r.prefix_chars : r.prefix_chars + r.middle_chars]
            after = r.back[r.prefix_chars + r.middle_chars :]
            assert r.output == (f"<S>{after}<P>{before}<M>{middle}" if r.form == "spm" else f"<P>{before}<S>{after}<M>{middle}")
            if unit == "word":
                assert not middle or middle[0].strip() or not before
    assert forms == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert rearranged(spark.createDataFrame([], "doc_id long, text string")).collect() == []
