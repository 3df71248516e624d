"""The corpus pipeline on small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{sf_small}/labels.parquet").collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {row.doc_id for row in kept.collect()}
        kept = corpus_pipeline.written(stage(spark, kept, sf_small), f"test-{name}")
        after = {row.doc_id for row in kept.collect()}
        assert kept.schema == docs.schema and after <= before
        if name == "quality":
            assert sum(labels.get(i) == 1 for i in after) >= 0.97 * sum(labels.get(i) == 1 for i in before)
            assert sum(labels.get(i) == 0 for i in after) <= 0.1 * sum(labels.get(i) == 0 for i in before)
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, sf_small)
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} == after


def test_rows_delivered_twice_stay_once_and_whole(spark, sf_small):
    # Made-up documents: 1 is delivered three times, 2 has two unrelated texts, one of them a copy of 1's.
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abc"}
    rows = [(1, texts["a"])] * 3 + [(2, texts["a"]), (2, texts["b"]), (3, texts["c"]), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.written(corpus_pipeline.keep_one_of_each_group(spark, docs, sf_small), "test-once")
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, sf_small).collect()
    expected = [(1, texts["a"]), (2, texts["b"]), (3, texts["c"]), (4, None)]
    assert sorted(map(tuple, cut), key=lambda row: row[0]) == expected
