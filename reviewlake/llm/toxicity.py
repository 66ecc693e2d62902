"""Severity of toxic language by ordinal regression with cumulative links.

Severity is a grade from 0 (not toxic) upwards. One weight per text feature, shared by all grades, gives
a text's score; ordered thresholds cut the score into grades: P(grade >= k) = sigmoid(score - threshold k).
The sum of these probabilities is the expected severity.

Features are the distinct words of the whole text and their first letters, which catch inflected forms.
Only those that are clearly more common in toxic than in other labelled texts get a weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.shared import written

#: Labelled documents that the model is fitted on, at most, and features that get a weight.
SAMPLE_ROWS, MAX_FEATURES = 20_000, 20_000
#: A feature counts if its log odds ratio is so many standard errors above 0.
EVIDENCE = 3.5
STEMS = (4, 5, 6)
GRADES = 3
_WORD = re.compile(r"[^\W\d_]+")


def features(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return words.union(*({f"{w[:n]}*" for w in words if len(w) >= n} for n in STEMS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SeverityModel:
    weights: dict[str, float] = field(default_factory=dict)
    thresholds: np.ndarray = field(default_factory=lambda: np.full(GRADES, 30.0))

    def at_least(self, text: str) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..."""
        weights, words = self.weights, set(_WORD.findall(text.lower()))
        stems = set().union(*({w[:n] for w in words if len(w) >= n} for n in STEMS))
        score = sum(weights[w] for w in words if w in weights) + sum(weights[s] for s in (f"{s}*" for s in stems) if s in weights)
        return _sigmoid(score - self.thresholds)


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, n_features: int, n_grades: int = GRADES,
                rounds: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of ``grades`` given each row's features."""
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.fromiter((f for r in rows for f in r), dtype=np.int64, count=len(doc))
    # The thresholds are the first one plus positive steps, so they stay in order.
    params = np.concatenate([np.full(n_features, 0.1), [1.0], np.zeros(n_grades - 1)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    each = np.arange(len(rows))
    for t in range(1, rounds + 1):
        weights, first, steps = params[:n_features], params[n_features], np.exp(params[n_features + 1 :])
        thresholds = first + np.concatenate([[0.0], np.cumsum(steps)])
        score = np.bincount(doc, weights[feature], minlength=len(rows))
        # P(grade >= k) for k = 0 .. n_grades + 1, the ends being certain.
        above = np.hstack([np.ones((len(rows), 1)), _sigmoid(score[:, None] - thresholds), np.zeros((len(rows), 1))])
        slope = above * (1 - above)
        chance = np.maximum(above[each, grades] - above[each, grades + 1], 1e-12)
        low, high = slope[each, grades] / chance, slope[each, grades + 1] / chance
        by_threshold = np.bincount(grades, low, n_grades + 2) - np.bincount(grades + 1, high, n_grades + 2)
        by_threshold = by_threshold[1 : n_grades + 1]
        gradient = np.concatenate([
            -np.bincount(feature, (low - high)[doc], minlength=n_features), [by_threshold.sum()],
            steps * np.cumsum(by_threshold[::-1])[::-1][1:]]) / len(rows)
        gradient[:n_features] += decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        params -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    steps = np.exp(params[n_features + 1 :])
    return params[:n_features], params[n_features] + np.concatenate([[0.0], np.cumsum(steps)])


def learn_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Model from at most ``sample_rows`` labelled documents, picked by a hash of their id.

    ``labels`` (doc_id, toxic) only tells toxic documents from others, so toxic ones are graded 1 to
    GRADES by how many distinct signs of toxicity they hold, in parts of equal size. Without documents of
    both kinds nothing is learned, and every text then has severity 0.
    """
    picked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("id"), (F.col("toxic") > 0).cast("int").alias("toxic")
    ).dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "features": [sorted(features(t)) for t in batch["text"]]})

    # sample_rows bounds the broadcast side.
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(picked), F.col("doc_id") == F.col("id")).select(picked["toxic"], "text")
    # Copies of a text would make its rare words look like evidence.
    sample = written(texts.mapInPandas(extract, "toxic int, features array<string>").dropDuplicates(["features"]), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return SeverityModel()
    with_, without = F.col("bad") + 0.5, F.col("n") - F.col("bad") + 0.5
    odds = F.log(with_ / (sizes[1] + 1 - with_)) - F.log(without / (sizes[0] + 1 - without))
    error = F.sqrt(1 / with_ + 1 / without)
    chosen = (
        sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
        .select("feature", (odds / error).alias("z")).where(F.col("z") > EVIDENCE)
        .orderBy(F.desc("z"), "feature").limit(MAX_FEATURES)
    )
    names = [r["feature"] for r in chosen.collect()]
    number = {name: k for k, name in enumerate(names)}

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(features=[[number[f] for f in fs if f in number] for fs in batch["features"]])

    rows = sample.mapInPandas(project, "toxic int, features array<int>").collect()
    found = [r["features"] for r in rows]
    toxic, signs = np.array([r["toxic"] for r in rows]), np.array([len(f) for f in found])
    cuts = np.quantile(signs[toxic > 0], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic > 0, 1 + np.searchsorted(cuts, signs, side="left"), 0)
    weights, thresholds = fit_ordinal(found, grades, len(names))
    return SeverityModel(dict(zip(names, weights.tolist(), strict=True)), thresholds)


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, severity (expected grade), grade and toxic.

    ``toxic`` is whether a grade of 1 or more is likelier than not; ``grade`` is the highest one of which
    the same holds. A null or empty text shows no signs, and so is not toxic.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # MAX_FEATURES bounds its size

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chance = np.array([sent.value.at_least(t) for t in batch["text"]]).reshape(len(batch), -1)
            grade = (chance >= 0.5).sum(axis=1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "severity": chance.sum(axis=1), "grade": grade, "toxic": grade > 0})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(score, "doc_id long, severity double, grade int, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` isn't toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # MAX_FEATURES bounds its size

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(sent.value.at_least(t or "")[0] < 0.5) for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
