"""Single stages of the corpus pipeline on a few made-up documents."""

import corpus_pipeline

PASSAGE = "which of these rivers flows through four capitals before it reaches the black sea"


def test_short_benchmark_items_drop_no_document(spark, scratch):
    items = [(1, "Paris"), (2, PASSAGE), (3, None), (4, "the weather was")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["We went to Paris last summer, and the weather was fine.", f"Quiz: {PASSAGE}? Think well.", None, ""]
    rows = [(i, t, "k", "s") for i, t in enumerate(texts)] + [(None, texts[0], "k", "s"), (None, texts[1], "k", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, score string")
    kept = corpus_pipeline.decontaminate(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if PASSAGE not in (r[1] or "")), key=str)


def test_odd_rows_in_the_stages_that_change_or_drop_texts(spark, scratch):
    rows = [(1, "a b c", "x", "y"), (1, "a b c", "x", "y"), (2, None, None, None), (3, "", "x", "y"), (None, "a b c", "x", "y"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, rows string")
    lines = corpus_pipeline.lines(spark, docs, scratch)
    assert lines.columns == docs.columns and sorted(map(tuple, lines.collect()), key=str) == sorted(rows, key=str)
    once = corpus_pipeline.near_duplicates(spark, docs, scratch)
    # Null and empty texts are alike; documents without an id stay.
    assert sorted((r.doc_id or 0, r.text) for r in once.filter("text is not null").collect()) == [(0, "a b c"), (1, "a b c")]
    assert once.filter("doc_id = 2").count() == 1 and once.count() == 4
    for stage in (corpus_pipeline.lines, corpus_pipeline.near_duplicates):
        assert stage(spark, docs.limit(0), scratch).count() == 0
