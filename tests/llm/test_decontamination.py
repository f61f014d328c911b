"""Benchmark passages in documents, exact and with words replaced."""

import random
from itertools import combinations

import numpy as np

import corpus_pipeline
from folio.llm.decontamination import find_leaks, masks_for, seeds


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    chance = random.Random(6)
    words = lambda count: ["".join(chance.choices("abcdefghijklmnop", k=7)) for _ in range(count)]
    items = {i: words(30 + i) for i in range(6)} | {6: words(11)}
    changed = [w if i % 7 != 3 else "other" for i, w in enumerate(items[1])]
    docs = [
        (1, " ".join(words(50) + items[0] + words(40))),
        (2, ". ".join(w.upper() for w in changed)),
        (3, " ".join(words(300))),
        (4, " ".join(words(20) + items[2][:9] + words(20))),
        (5, " ".join(items[3] + items[4])),
        (5, " ".join(items[3] + items[4])),
        (None, " ".join(items[5])),
        (7, None),
        (8, ""),
        (9, " ".join(words(5) + items[6] + words(5))),
        (10, " ".join(items[0][:20])),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as words")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "too short"), (0, " ".join(items[0]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in find_leaks(table, benchmark).collect()}
    assert found == {
        (1, 0): (50, 30, 30),
        (2, 1): (4, 27, 24),  # the first three words are worth less than the changed one after them
        (5, 3): (0, 33, 33),
        (5, 4): (33, 34, 34),
        (None, 5): (0, 35, 35),
        (9, 6): (5, 11, 11),
        (10, 0): (0, 20, 20),
    }
    assert find_leaks(table, benchmark.limit(0)).count() == 0
    assert find_leaks(table.limit(0), benchmark).count() == 0


def test_altered_items_are_found_at_every_position(spark):
    sizes = [1, 4, 5, 9, 10, 12, 15, 16, 40]
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in sizes}
    texts, expected = [], set()
    for size, item in items.items():
        changes = [{i} for i in range(size)] if size >= 5 else [set()]
        for changed in [*changes, set(range(4, size, 5))]:
            expected.add((len(texts), size))
            texts.append(" ".join(["before", *("other" if i in changed else w for i, w in enumerate(item)), "after"]))
    texts += [" ".join(items[4][:3]), " ".join(items[9][:7]), " ".join(items[40][:11])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(size, " ".join(item)) for size, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == expected


def test_a_seed_remains_whichever_words_differ():
    for size in range(5, 18):
        item = np.arange(1, size + 1, dtype=np.uint64)
        own = set(zip(*(a.tolist() for a in seeds(item, masks_for(size)))))
        for changed in combinations(range(size), size // 5):
            text = item.copy()
            text[list(changed)] = 99
            assert own & set(zip(*(a.tolist() for a in seeds(text, masks_for(size)))))


def test_documents_without_an_id_are_dropped_by_their_text(spark, scratch):
    item = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, item), (None, "clean"), (None, None), (1, item), (2, "clean")]
    kept = corpus_pipeline.decontaminate(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_typographic_marks_and_texts_without_spaces(spark):
    # Made-up items.
    items = [(1, "The baker's son said \"the bread isn't done\" - and then he left for the old town's market"), (2, "哪一条河流在到达黑海之前流经四个国家的首都")]
    docs = [(1, "Quiz. The baker’s son said “the bread isn’t done” — and then he left for the old town’s market…"), (2, "问题：哪一条河流在到达黑海之前流经四个国家的首都？请回答。"), (3, "这是一个完全不同的句子，没有任何关系。")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.n_equal == r.n_words) for r in found) == [(1, 1, True), (2, 2, True)]
