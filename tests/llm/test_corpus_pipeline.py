"""The corpus pipeline on the smallest stored tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf_small):
    docs = before = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, sf_small))
        assert after.columns == before.columns
        assert 0.7 * docs.count() < after.count() <= docs.count()
        docs = after
    pieces = corpus_pipeline.pack_sequences(spark, docs, sf_small).collect()
    texts = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
    assert texts == {r.doc_id: r.text for r in docs.collect()}


def test_null_and_repeated_ids(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    item = max((r.text for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()), key=len)
    shared = "\n".join(f"line {i} of both" for i in range(30))
    first, second, copied = (" ".join(f"{name}{i}" for i in range(200)) for name in ("one", "two", "three"))
    # Made up for the test: ids that are missing or stand for several documents.
    made = [(None, first), (None, f"{second}\n{shared}"), (None, f"{copied[::-1]}\n{shared}"), (7, copied), (7, item), (None, item), (8, first), (7, second * 20)]
    rows = spark.createDataFrame(made, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.limit(0).unionByName(rows, allowMissingColumns=True)
    kept = lambda stage: sorted((str(r.doc_id), r.text) for r in stage(spark, docs, sf_small).collect())
    given = sorted((str(i), t) for i, t in made)
    assert kept(corpus_pipeline.drop_near_copies) == [x for x in given if x not in (("None", first), ("None", item))]
    assert kept(corpus_pipeline.drop_benchmark_copies) == [x for x in given if x[1] != item]
    assert sum(shared in text for _, text in kept(corpus_pipeline.drop_repeated_lines)) == 1
    pieces = corpus_pipeline.pack_sequences(spark, docs, sf_small).collect()
    assert sorted((str(r.doc_id), r.text) for r in pieces) == sorted((i, t[at : at + 16_384]) for i, t in given for at in range(0, len(t), 16_384))


def test_clashing_names_and_empty_tables(spark, sf_small, tmp_path):
    tables = {name: spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    for name, rows in tables.items():
        rows.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = tables["documents"].limit(5).withColumns({name: F.lit(1) for name in ("row_number", "toxicity", "_score", "n_lines_removed")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, docs.collect()))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
