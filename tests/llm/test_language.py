"""Language mixtures: accuracy on held-out documents, and texts without letters."""

import os

import numpy as np
import pytest

from reviewlake.llm import language


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def model(documents):
    return language.learn_languages(documents.where(~language.held_out()))


def test_held_out_accuracy(documents, model):
    test = documents.where(language.held_out() & documents["lang"].isNotNull())
    rows = language.identify(test, model).join(test.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.97 * len(rows) > 0


def test_mixed_text_has_both_languages(documents, model):
    text = {lang: " ".join(r["text"] for r in documents.where(f"lang = '{lang}' AND length(text) > 500").limit(3).collect())[:3000] for lang in ("en", "de")}
    mixed, single = model.mixtures([text["en"][:2000] + " " + text["de"][:1000], text["de"]])
    share = dict(zip(model.languages, mixed, strict=True))
    assert share["en"] == pytest.approx(2 / 3, abs=0.1) and share["de"] == pytest.approx(1 / 3, abs=0.1)
    assert single.max() == 1.0 and model.languages[single.argmax()] == "de"


def test_odd_rows(spark, model):
    rows = [(1, None, "z"), (2, "", "z"), (3, "12 !? \n", "z"), (4, "é", "z"), (None, "the", "z"), (6, "the and of " * 30_000, "z"), (6, "the", "z")]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert len(got) == len(rows)
    assert all((r["lang_pred"], r["score"], r["shares"]) == ("und", 0.0, {}) for r in got if r["doc_id"] in (1, 2, 3))
    assert all(r["lang_pred"] != "und" and 0 < r["score"] <= 1 for r in got if r["doc_id"] not in (1, 2, 3))


def test_one_letter_counts_whatever_its_neighbours():
    chance = np.random.default_rng(1).random((language.BUCKETS, 3))
    model = language.LanguageModel(["a", "b", "c"], chance / chance.sum(axis=0))
    texts = ["A.", "some words", "", "é", " b", "12", "to", "z"]
    together = model.mixtures(texts)
    assert together.sum(axis=1).round(6).tolist() == [1, 1, 0, 1, 1, 0, 1, 1]
    assert np.allclose(together, np.concatenate([model.mixtures([t]) for t in texts]))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r["lang_pred"] for r in language.identify(docs, language.learn_languages(docs)).collect()] == ["und"]
