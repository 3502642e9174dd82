"""Counts against plain counting; verdicts on hosts of known quality."""

import random
from collections import Counter

from pricebars.llm import host_quality

SPACES = " \t\n\x0b\x0c\r"


def plain_counts(text):
    text = text or ""
    words = "".join(" " if c in SPACES else c for c in text).split(" ")
    words = [w for w in words if w]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts(spark):
    chance = random.Random(17)
    texts = [None, "", " \n\t", "é # É", "a\x85b c d", "😀 😀 <b>", "x " * 9, "x " * 8, "l 1\nl 1\n\nl 1 \n", "w " * 40_000]
    for _ in range(60):
        text = chance.choices("abcdefgh", k=chance.randrange(40))
        text += text[: chance.randrange(30)] + chance.choices("ab#|", k=chance.randrange(9))
        texts.append("".join(w + chance.choice(" \n") for w in text))
    docs = spark.createDataFrame([(i, t, "h", 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, host int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in host_quality.judge_documents(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_hosts(spark):
    good, bad = " ".join(map(str, range(30))), "too short"
    rows = [(None, good if i // 20 % 10 else bad, f"fine{i % 20}") for i in range(2000)]
    rows += [(1, bad if i % 10 else good, "junk") for i in range(500)]
    rows += [(2, bad, "one page"), (3, good, None)]
    got = host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    verdict = {r.host: r.host_kept for r in got}
    assert not verdict.pop("junk") and all(verdict.values())


def test_documents_that_break_a_rule_go(spark):
    plain = " ".join(f"word{i}" for i in range(30))
    texts = {"plain": plain, "symbols": plain.replace(" ", "%% "), "capitals": plain.upper(), "lines": "\n".join([plain[:70], *["the same line again"] * 4]), "short": plain[:40]}
    docs = spark.createDataFrame([(name if i == 0 else f"{name}{i}", t, "host") for name, t in texts.items() for i in range(40 if name == "plain" else 1)], "doc_id string, text string, source string")
    kept = {r.doc_id for r in host_quality.judge_documents(docs).filter("kept").collect()}
    assert kept == {"plain", *(f"plain{i}" for i in range(1, 40))}


def test_empty_table(spark):
    assert host_quality.judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
