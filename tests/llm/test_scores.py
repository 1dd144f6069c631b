"""Held-out accuracy of the text classifiers on texts made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from bramble.llm import quality, toxicity
from tests.llm import documents

CURSES = ("zorgle", "blatwick", "frumpox")  # made up for the test


def toxic_texts(seed, n=300):
    rng = random.Random(seed)
    texts = [documents.sentence(rng, rng.randint(5, 90)) for _ in range(n)]
    labels = np.array([i % 3 == 0 for i in range(n)], float)
    return [t + " " + rng.choice(CURSES) + " " + t[:30] if y else t for t, y in zip(texts, labels)], labels


def test_toxicity_learns_from_words_anywhere_in_a_text():
    texts, labels = toxic_texts(1, 1200)
    model = toxicity.fit_texts(texts, labels, np.ones(len(texts)))
    new, truth = toxic_texts(2)
    scores = toxicity.Scorer(model).score(new)
    assert ((scores >= 0.3) == truth).mean() > 0.95
    long = " ".join(t for t, y in zip(new, truth) if not y)
    assert toxicity.Scorer(model).score([long + " zorgle " + long])[0] > 0.3


def test_every_word_is_in_a_window():
    for n in (0, 1, 31, 32, 33, 56, 57, 500):
        assert set(range(n)) <= set(toxicity.windows(n).ravel().tolist())


def test_quality_learns_from_document_labels():
    def texts(seed):
        rng = random.Random(seed)
        good = [documents.sentence(rng, rng.randint(5, 300)) for _ in range(150)]
        return good + [t.upper().replace(" ", "!! ") for t in good], np.repeat([1.0, 0.0], 150)
    model = quality.fit_texts(*texts(1), np.ones(300))
    new, truth = texts(2)
    assert ((quality.score_texts(model, new) >= 0.3) == truth).mean() > 0.95


def test_all_rows_get_a_score(spark):
    docs = documents.table(spark)
    for module, label in ((toxicity, "toxic"), (quality, "quality")):
        labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias(label))
        for known in (labels, labels.limit(0)):
            scored = docs.select(module.score_column(module.fit(docs, known), "text").alias("s"))
            assert scored.where("s between 0 and 1").count() == docs.count()
        assert docs.limit(0).select(module.score_column(module.fit(docs, labels), "text")).count() == 0
