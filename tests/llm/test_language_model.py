"""Token counts against plain counting; the model on texts it has not seen."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricebars.llm import language_model


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(11)
    after = {w: chance.sample(range(300), 4) for w in range(300)}
    out = {0: None, 1: "", 2: "unheard-of words É é", 3: "W1 w1 " * 40_000}
    for i in range(10, 700):
        text = [chance.randrange(300)]
        for _ in range(chance.randrange(60)):
            text.append(chance.choice(after[text[-1]]) if chance.random() < 0.8 else chance.randrange(300))
        out[i] = " ".join(f"w{w}" for w in text)
    return out


@pytest.fixture(scope="module")
def scored(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string").repartition(3)
    return {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 > 0).collect()}


def test_counts_and_base_score(texts, scored):
    learned = Counter(t for i, x in texts.items() if i % 5 for t in tokens(x))
    n, distinct = learned.total(), len(learned)
    assert scored.keys() == texts.keys()
    for i, text in texts.items():
        own, r = tokens(text), scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in learned for t in own), n)
        want = sum(math.log10((learned[t] + 0.1) / (n + 0.1 * (distinct + 1))) for t in own)
        assert r.base_score == pytest.approx(want, rel=1e-9)


def test_pairs_help_on_texts_not_learned_from(scored):
    unseen = [r for i, r in scored.items() if i >= 10 and i % 5 == 0]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_weights_maximise_the_likelihood():
    ratios = [(1, 0.0, 30), (1, 4.0, 50), (1, 40.0, 20), (2, 0.0, 10)]
    weights = language_model.learn_weights(ratios)
    value = lambda k: sum(n * math.log(k * r + 1 - k) for b, r, n in ratios if b == 1)
    assert value(weights[1]) >= max(value(k / 1000) for k in range(1000)) - 1e-6
    assert weights[2] < 1e-6


def test_buckets_without_deleted_tokens_take_the_nearest_weight():
    weight = language_model.weight_table({0: 0.5, 3: 0.2, 6: 0.8})
    assert list(weight[:8]) == [0, 0.2, 0.2, 0.2, 0.2, 0.8, 0.8, 0.8] and set(weight[8:]) == {0.8}
    assert not language_model.weight_table({}).any()


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()}
    assert got.keys() == {1, None} and got[1].train_tokens == 0 == got[1].n_known and math.isfinite(got[1].score)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).collect() == []
