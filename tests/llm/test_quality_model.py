"""Held-out accuracy of the pairwise quality model, a plain fit to compare with, and its behaviour on odd input."""

import random

import numpy as np

from folio.llm.quality_model import learn, score, text_features


def made_up_documents(count):
    """Plain sentences, and junk of three kinds."""
    chance = random.Random(4)
    vocabulary = ["".join(chance.choices("abcdefghij", k=chance.randint(2, 9))) for _ in range(500)]
    for number in range(count):
        words = chance.choices(vocabulary, k=chance.randint(15, 200))
        kind = number % 6
        junk = {0: " ".join(w + "$$$" for w in words), 1: " ".join(words[:2] * len(words)), 2: " ".join(words).upper().replace(" ", "!! ")}
        yield number, junk.get(kind, " ".join(words).capitalize() + "."), int(kind > 2)


def test_held_out_accuracy(spark):
    rows = list(made_up_documents(900))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    model = learn(docs, labels.filter("doc_id < 600"))
    held_out = {r.doc_id: r.score for r in score(docs, model).filter("doc_id >= 600").collect()}
    right = sum((held_out[number] >= 0.3) == bool(label) for number, _, label in rows[600:])
    assert right >= 0.97 * len(held_out) and all(0 <= s <= 1 for s in held_out.values())


def test_all_pairs_of_all_labelled_documents_count(spark):
    rows = [(number, text, int(number % 100 > 0)) for number, text, _ in made_up_documents(8_500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))

    features, labels = np.array([text_features(text) for _, text, _ in rows]), np.array([label for *_, label in rows])
    assert np.allclose(model.centre, features.mean(axis=0)) and np.allclose(model.scale, features.std(axis=0), atol=1e-5)
    x = np.clip((features - features.mean(axis=0)) / (features.std(axis=0) + 1e-6), -8, 8)
    gaps = (x[labels == 1][:, None] - x[labels == 0]).reshape(-1, x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(15):
        losses = 1 / (1 + np.exp(gaps @ weights))
        curvature = (gaps * (losses * (1 - losses))[:, None]).T @ gaps / len(gaps) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, losses @ gaps / len(gaps) - 1e-3 * weights)
    assert np.allclose(model.weights, weights, rtol=0, atol=1e-3)
    assert np.isclose(model.cut, np.quantile(model.strength(features), (labels == 0).mean()), rtol=0, atol=1e-9)
    assert (model.score(features) < 0.3).sum() == (labels == 0).sum()


def test_odd_input(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "", 5), (3, "word " * 10, 5), (3, "x", 5)], "doc_id long, text string, label int")
    one_class = spark.createDataFrame([(3, 1), (None, 1), (1, None)], "doc_id long, quality int")
    assert {r.score for r in score(docs, learn(docs, one_class)).collect()} == {0.5}
    assert score(docs, learn(docs, one_class.limit(0))).count() == 4
