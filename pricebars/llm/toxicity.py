"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of words that stand out in toxic texts is learned first.  Each text
is then described by a few rates: lexicon words overall, next to a second
person, and spelled with digits or symbols, capitals, exclamation and other
marks.  Trees turn these into a score, and isotonic regression on texts that
neither step has seen turns the score into a probability.  The three steps use
separate parts of the labelled texts.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.tables import stored

#: About as many labelled texts are learned from, at most.
MAX_LABELLED = 30_000
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros".split())
NEAR = 3
#: Digits and symbols that stand in for letters.
STAND_INS = str.maketrans("013457@$!|", "oieastasil")
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!|*][\w@$!|*]*")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*+/<=>@\\^_`|~"
#: Which tenths of the labelled texts each step learns from.
LEXICON_PART, TREE_PART = range(4), range(4, 8)


class Model(NamedTuple):
    """``trees`` is None when the labels held one class only; every text then
    scores ``share``, the share of toxic labels."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    share: float


def describe(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The features of one text; all zero for one that is null or empty."""
    text = text or ""
    data, lower = text.encode(), text.lower()
    words = WORD.findall(lower)
    n, size = max(1, len(words)), max(1, len(text))
    found = lexicon.keys() & set(words)
    at = [i for i, w in enumerate(words) if w in found] if found else []
    close = sum(1 for i in at if not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]))
    disguised = [w.rstrip("!").translate(STAND_INS) for w in DISGUISED.findall(lower)]
    hidden = sum(1 for w in disguised if w in lexicon)
    weights = [lexicon[w] for w in found]
    return [
        math.log1p(len(words)) * (len(words) > 0), len(at) / n, math.log1p(len(at)), max(weights, default=0.0), sum(weights),
        close / n, hidden / n, len(disguised) / n,
        (len(data) - len(data.translate(None, CAPITALS))) / size, (data.count(b"!") + data.count(b"?")) / size, (len(data) - len(data.translate(None, MARKS))) / size,
    ]


def _described(docs: DataFrame, text_col: str, lexicon: dict[str, float]) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t, held.value) for t in texts])

    return docs.withColumn("_features", array_to_vector(features(F.col(text_col).cast("string"))))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words at least four times as common in toxic texts, beyond chance, with
    the logarithm of that ratio.  ``labelled`` has columns text and toxic; its
    size bounds the lexicon."""
    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).filter("word != ''")
    words = words.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b")).filter("a > 1")
    in_bad, in_good = F.col("a") / max(bad, 1), F.col("b") / max(good, 1)
    share = (F.col("a") + F.col("b")) / max(bad + good, 1)
    chance = F.sqrt(share * (1 - share) * (1 / max(bad, 1) + 1 / max(good, 1)))
    ratio = F.log(((F.col("a") + 0.5) / (bad + 1)) / ((F.col("b") + 0.5) / (good + 1)))
    words = words.select("word", ratio.alias("ratio"), ((in_bad - in_good) / F.greatest(chance, F.lit(1e-9))).alias("z"))
    return {r["word"]: r["ratio"] for r in words.filter((F.col("z") > 4) & (F.col("ratio") > math.log(4))).collect()}


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1.

    Rows whose label or id is null are ignored.  Of more than ``max_labelled``
    labels, about that many are picked by a hash of the id.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"), F.abs(F.xxhash64(id_col) % 1_000_003).alias("pick"))
    share = min(1.0, max_labelled / max(1, known.count()))
    picked = F.broadcast(known.filter(F.col("pick") < share * 1_000_003))
    texts = stored(docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(picked, "_id").select("text", "toxic", (F.col("pick") % 10).alias("part")))
    lexicon = learn_lexicon(texts.filter(F.col("part").isin(*LEXICON_PART)))
    rest = stored(_described(texts.filter(~F.col("part").isin(*LEXICON_PART)), "text", lexicon).select("_features", F.col("toxic").cast("double").alias("toxic"), "part"))
    on_trees = F.col("part").isin(*TREE_PART)
    toxic = texts.agg(F.avg("toxic")).first()[0] or 0.0
    if rest.groupBy(on_trees, "toxic").count().count() < 4:
        return Model(lexicon, None, None, toxic)
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=1).fit(rest.filter(on_trees))
    raw = trees.transform(rest.filter(~on_trees)).select(vector_to_array("probability")[1].alias("_raw"), "toxic")
    return Model(lexicon, trees, IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_score").fit(raw), toxic)


def with_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic in ``score_col``, which
    replaces a column of that name.  Null and empty texts are scored like any
    text without a sign of toxicity; rows repeat as they do in ``docs``."""
    if model.trees is None:
        return docs.withColumn(score_col, F.lit(float(model.share)))
    own = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"))
    raw = model.trees.transform(_described(own, "_text", model.lexicon)).select("_row", vector_to_array("probability")[1].alias("_raw"))
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c.lower() != score_col.lower()]
    return model.curve.transform(raw).select(*kept, F.least(F.lit(1.0), F.greatest(F.lit(0.0), "_score")).alias(score_col))
