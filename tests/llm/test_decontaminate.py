"""Contaminated words against a scan for every window of every item."""

import random
import re

from pricebars.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_contamination(docs, items):
    out = []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            size = min(13, len(own))
            windows = {tuple(own[at : at + size]) for at in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(str(item))
        out.append((i, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_equals_a_scan_of_all_windows(spark):
    chance = random.Random(13)
    vocabulary = [f"v{i}" for i in range(60)]
    passages = [chance.choices(vocabulary, k=n) for n in (13, 14, 19, 40, 300)]
    items = [(10 + i, " ".join(p)) for i, p in enumerate(passages)]
    items += [(2, "Élan vital"), (3, "short"), (3, "short"), (4, None), (5, "?!"), (6, "no no no no no no no no no no no no no no no")]
    docs = [(0, None), (1, ""), (2, "élan VITAL, Élan-Vital."), (3, "a SHORT one; short"), (4, "no " * 40), (5, "v1 " * 30_000)]
    for i in range(10, 150):
        text = chance.choices(vocabulary, k=chance.randrange(60))
        for _ in range(chance.randrange(3)):
            piece = chance.choice(passages)
            cut = chance.randrange(len(piece))
            at = chance.randrange(len(text) + 1)
            text[at:at] = piece[cut : cut + chance.choice((12, 13, 14, 30))]
        docs.append((i, ", ".join(text).upper()))
    docs += [docs[-1], (None, docs[-2][1])]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item", "2 as n_hit"),
                        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' as words"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_contamination(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in contamination(docs, items.limit(0)).collect()] == [(1, 3, 0, [])]
