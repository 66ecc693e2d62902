"""Ordinal regression on made-up grades, and accuracy on held-out labelled documents."""

import os

import numpy as np
from pyspark.sql import functions as F

from reviewlake.llm import toxicity


def test_fit_orders_grades():
    chance = np.random.default_rng(4)
    rows = [np.flatnonzero(chance.random(6) < 0.4).tolist() for _ in range(3000)]
    score = np.array([sum((2.0, 1.5, 1.0, 0.0, 0.0, -1.0)[f] for f in r) for r in rows])
    grades = (score[:, None] + chance.logistic(size=(3000, 1)) > np.array([1.0, 2.0, 3.5])).sum(axis=1)
    weights, thresholds = toxicity.fit_ordinal(rows, grades, 6)
    assert np.allclose(weights, (2.0, 1.5, 1.0, 0.0, 0.0, -1.0), atol=0.35)
    assert np.allclose(thresholds, (1.0, 2.0, 3.5), atol=0.35)


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn_severity(docs, labels.where(~held_out))
    rows = toxicity.severity(docs, model).drop("grade").withColumnRenamed("toxic", "found").join(labels.where(held_out), "doc_id").collect()
    toxic, clean = ([r["found"] for r in rows if r["toxic"] == t] for t in (1, 0))
    # Several labelled documents hold no toxic word at all.
    assert np.mean(toxic) >= 0.88 and np.mean(clean) <= 0.005
    assert sum(map(bool, model.weights)) > 10


def test_odd_rows(spark):
    docs = spark.createDataFrame([(k, f"plain words {'awful' if k % 3 == 0 else 'fine'} {'x' * k}", "x") for k in range(200)] +
                                 [(900, None, "x"), (901, "", "x"), (None, "awful", "x"), (902, "fine " * 50_000, "x"), (902, "awful", "x")],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)] + [(900, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn_severity(docs, labels)
    got = toxicity.severity(docs, model).collect()
    assert len(got) == 205
    assert {(r["doc_id"], r["toxic"]) for r in got if r["doc_id"] is None or r["doc_id"] >= 900} == {
        (900, False), (901, False), (None, True), (902, False), (902, True)}
    assert all(0 <= r["severity"] <= toxicity.GRADES for r in got)
    clean = toxicity.without_toxic(docs, model)
    assert clean.columns == docs.columns and clean.count() == sum(not r["toxic"] for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "awful")], "doc_id long, text string")
    model = toxicity.learn_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["toxic"] for r in toxicity.severity(docs, model).collect()] == [False]
