"""Deleted lines against a scan for the longest runs that two places share."""

import random
from collections import defaultdict

import pytest

from pricebars.llm.line_runs import without_repeated_lines


def plain_deletion(texts, min_words):
    """Extends every line that stands earlier to the longest run both places
    share, and deletes the run if it has the words."""
    places, out = defaultdict(list), {}
    for i in sorted(texts):
        if texts[i] is None:
            out[i] = (None, 0)
            continue
        lines = texts[i].split("\n")
        own = [n for n, x in enumerate(lines) if x.strip()]
        now, gone = [lines[n] for n in own], set()
        for at, line in enumerate(now):
            for other, start in places[line]:
                if at and start and now[at - 1] == other[start - 1]:
                    continue  # part of a run that starts further up
                size = 1
                while at + size < len(now) and start + size < len(other) and now[at + size] == other[start + size]:
                    size += 1
                if sum(len(x.split()) for x in now[at : at + size]) >= min_words:
                    gone |= set(own[at : at + size])
            places[line].append((now, at))
        out[i] = ("\n".join(x for n, x in enumerate(lines) if n not in gone), len(gone))
    return out


@pytest.mark.parametrize("min_words", [1, 7, 30])
def test_equals_a_scan(spark, min_words):
    chance = random.Random(min_words)
    lines = [" ".join(chance.choices("abcdefgh", k=chance.randrange(1, 9))) for _ in range(40)]
    runs = [chance.choices(lines, k=k) for k in (1, 2, 3, 5, 9, 20)]
    texts = {0: None, 1: "", 2: "\n \n", 3: "a b c d e f g h " * 9, 4: "a b c d e f g h " * 9, 5: "x\n" * 3000}
    for i in range(10, 90):
        text = chance.choices(lines, k=chance.randrange(12))
        for _ in range(chance.randrange(3)):
            at = chance.randrange(len(text) + 1)
            text[at:at] = chance.choice(runs)
        texts[i] = "\n".join(x + "\n" * chance.randrange(2) for x in text)
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, at long").repartition(4)
    got = without_repeated_lines(docs, min_words=min_words)
    assert got.columns == ["doc_id", "text", "at", "n_lines_removed"]
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in got.collect()} == plain_deletion(texts, min_words)


def test_short_lines_at_the_end_of_a_repeat_go_too(spark):
    shared = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 60), ("b", 10), ("c", 10), ("d", 10))]
    docs = spark.createDataFrame([(1, "\n".join(shared)), (2, "\n".join(["own start", *shared, "own end"]))], "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in without_repeated_lines(docs).collect()} == {1: ("\n".join(shared), 0), 2: ("own start\nown end", 4)}


def test_repeated_ids_null_ids_and_empty_table(spark):
    text = "\n".join(f"line {i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + "\nmore"), (2, text), (None, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_lines_removed) for r in without_repeated_lines(docs).collect())
    assert got == [("1", 0), ("1", 0), ("1", 0), ("2", 40), ("None", 40)]
    assert without_repeated_lines(docs.limit(0)).collect() == []
