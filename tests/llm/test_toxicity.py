"""Held-out accuracy on made-up texts, and odd rows."""

import random

from hazardgrid.llm.toxicity import best_threshold, toxicity_scores, train, without_toxic
import numpy as np
from pyspark.sql import functions as F


def corpus(n, seed):
    random.seed(seed)
    rows = []
    for k in range(n):
        words = [f"w{random.randrange(500)}" for _ in range(random.randrange(1, 120))]
        toxic = int(k % 4 == 0)
        if toxic:  # Made up: these stand for abusive words.
            for _ in range(3):
                words.insert(random.randrange(len(words) + 1), f"grumbl{random.choice(['e', 'er', 'ing', 'ed'])}")
        rows.append((k, " ".join(words), toxic))
    return rows


def test_held_out_rows(spark, make_docs, odd_rows):
    rows = corpus(900, 1)
    docs = make_docs(*[r[:2] for r in rows])
    labels = spark.createDataFrame([(k, t) for k, _, t in rows] + [(None, 1), (3, None), (10**6, 1)], "doc_id long, toxic int")
    model = train(docs, labels, lambda doc_id: doc_id % 3 != 1)
    scored = {r.doc_id: r for r in toxicity_scores(docs, model).collect()}
    held = [(scored[k], t) for k, _, t in rows if k % 3 == 1]
    assert sum((r.score >= 0.7) == bool(t) for r, t in held) > 0.97 * len(held)
    assert sum(r.rejected == bool(t) for r, t in held) > 0.97 * len(held)
    kept = without_toxic(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {k for k, r in scored.items() if not r.rejected}
    odd = toxicity_scores(make_docs(*odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 and not r.rejected for r in odd)
    assert without_toxic(make_docs(*odd_rows), model).count() == len(odd_rows)
    assert toxicity_scores(docs.limit(0), model).count() == 0


def test_every_labelled_document_counts(spark, make_docs):
    # Made up: "grumble" and "mumble" stand for abusive words. Only a few of many toxic documents hold the second.
    order = [r.id for r in spark.range(5600).orderBy(F.xxhash64("id"), "id").collect()]
    late = set([k for k in order if k % 2][-250:])
    rows = [(k, f"w{k % 97} {('mumble' if k in late else 'grumble') if k % 2 else 'w3'} w{k % 89}") for k in range(5600)]
    model = train(make_docs(*rows), spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity_scores(make_docs((1, "w5 mumble w6"), (2, "w5 grumble w6"), (3, "w5 w3 w6")), model).collect()}
    assert scores[1] > 0.7 and scores[2] > 0.7 and scores[3] < 0.5


def test_model_does_not_depend_on_the_layout(spark, make_docs, monkeypatch):
    monkeypatch.setattr("hazardgrid.llm.toxicity.PART_DOCUMENTS", 100)
    rows = corpus(600, 2)
    docs, labels = make_docs(*[r[:2] for r in rows]), spark.createDataFrame([(k, t) for k, _, t in rows], "doc_id long, toxic int")
    one, other = train(docs, labels), train(docs.orderBy(F.desc("doc_id")).repartition(7), labels)
    assert all((a == b).all() for a, b in zip(one.parameters(), other.parameters())) and one.thresholds == other.thresholds
    scored = {r.doc_id: r.score for r in toxicity_scores(docs, one).collect()}
    assert sum((scored[k] >= 0.7) == bool(t) for k, _, t in rows) > 0.95 * len(rows)


def test_without_labels(spark, make_docs):
    docs = make_docs((1, "a"), (2, None))
    model = train(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert model is None
    assert [tuple(r) for r in toxicity_scores(docs, model).orderBy("doc_id").collect()] == [(1, 0.0, False), (2, 0.0, False)]
    assert without_toxic(docs, model).count() == 2


def test_threshold_parts_the_classes():
    scores, toxic = np.array([0.1, 0.2, 0.4, 0.5]), np.array([0, 0, 1, 1])
    assert 0.2 < best_threshold(scores, toxic) <= 0.4
    assert best_threshold(np.array([0.1, 0.9]), np.array([0, 1])) == 0.7
