"""Toxicity scores on made-up texts whose label depends on a few words."""

import random

import pytest
from pyspark.sql import functions as F

from pricebars.llm import toxicity


@pytest.fixture(scope="module")
def corpus():
    chance = random.Random(19)
    plain, rude = [f"p{c}{d}" for c in "abcdefghij" for d in "abcdefghij"], ["blorpus", "snarfle", "grubnok"]
    rows = []
    for i in range(3000):
        toxic = i % 5 == 0
        words = chance.choices(plain, k=chance.randrange(5, 60))
        for _ in range(toxic * chance.randrange(1, 4)):
            words[chance.randrange(len(words))] = chance.choice(rude)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts(spark, corpus):
    docs = spark.createDataFrame([(i, t, "en", 0.5) for i, t, _ in corpus] + [(-1, None, None, None), (-2, "", "", 1.0), (None, "x " * 50_000, "", 1.0)], "doc_id long, text string, lang string, score double")
    docs = docs.select("doc_id", "text", *(F.lit(1).alias(c) for c in ("_score", "_raw", "_row", "_features", "a.b")), "lang", "score")
    labels = spark.createDataFrame([(i, y if i % 7 else None, "x") for i, _, y in corpus if i % 4] + [(None, 1, "x")], "doc_id long, toxic int, text string")
    got = toxicity.with_toxicity(docs, toxicity.fit(docs, labels))
    assert got.columns == docs.columns and {(r._score, r["a.b"]) for r in got.select("_score", "`a.b`").collect()} == {(1, 1)}
    score = {r.doc_id: r.score for r in got.collect()}
    assert len(score) == len(corpus) + 3 and all(0 <= s <= 1 for s in score.values())
    unseen = [(score[i] >= 0.5) == bool(y) for i, _, y in corpus if i % 4 == 0]
    assert sum(unseen) > 0.97 * len(unseen)
    assert max(score[-1], score[-2], score[None]) < 0.5


def test_disguised_words_and_second_person():
    lexicon = {"blorpus": 2.0}
    plain, near, hidden = (toxicity.describe(t, lexicon) for t in ("a blorpus here", "you blorpus there", "a bl0rpu$ here"))
    assert near[5] > 0 == plain[5] and hidden[6] > 0 == plain[6]


def test_labels_of_one_class_and_empty_tables(spark, corpus):
    docs = spark.createDataFrame([(i, t) for i, t, _ in corpus[:50]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(50)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()} == {0.0}
    assert toxicity.with_toxicity(docs.limit(0), toxicity.fit(docs, labels.limit(0))).collect() == []
