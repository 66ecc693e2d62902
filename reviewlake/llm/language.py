"""Which languages a document is written in, and in what proportions.

Each language is a distribution over letter trigrams, counted over all labelled documents. A document
is taken as a mixture of languages: expectation-maximisation finds the proportions that make its
trigrams most likely. More languages always fit a little better, so each one beyond the first must
raise the log-likelihood by a penalty that grows with the logarithm of the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.chars import folded, groups

BUCKETS = 1 << 14
SMOOTHING = 0.5
#: Times the logarithm of a document's trigrams; neighbouring trigrams overlap, so their evidence counts less.
PENALTY = 3.0
ROUNDS = 12
UNKNOWN = "und"


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every letter trigram."""
    code, number, _ = folded(texts, digits=False)
    # A single letter and the space after it are no trigram yet, so such a text gets another space.
    single = np.flatnonzero(np.bincount(number, minlength=1) == 2)
    ends = np.searchsorted(number, single, side="right")
    code, number = np.insert(code, ends, 32), np.insert(number, ends, single)
    code = code.astype(np.uint64)
    mixed = (code[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (code[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (
        code[2:] * np.uint64(0x165667B19E3779F9))
    inside = number[:-2] == number[2:]
    return number[:-2][inside], (mixed[inside] >> np.uint64(50)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    #: Probability of each trigram bucket, by bucket and language.
    likelihood: np.ndarray

    def mixtures(self, texts: list[str]) -> np.ndarray:
        """Proportion of each language in each text; all zero for texts without letters."""
        shares = np.zeros((len(texts), len(self.languages)))
        for first, some in groups(texts):
            lettered = [k for k, t in enumerate(some) if any(map(str.isalpha, t))]
            if lettered and self.languages:
                shares[[first + k for k in lettered]] = self._mixtures([some[k] for k in lettered])
        return shares

    def _mixtures(self, texts: list[str]) -> np.ndarray:
        number, bucket = _trigrams(texts)
        times = np.bincount(number * BUCKETS + bucket, minlength=len(texts) * BUCKETS)
        seen = np.flatnonzero(times)
        text, times, like = seen // BUCKETS, times[seen].astype(float), self.likelihood[seen % BUCKETS]
        some, starts = np.unique(text, return_index=True)
        total = np.add.reduceat(times, starts)
        alone = np.add.reduceat(times[:, None] * np.log(like), starts)
        best = alone.argmax(axis=1)
        chosen = np.zeros((len(some), like.shape[1]))
        chosen[np.arange(len(some)), best] = 1
        score, price = alone.max(axis=1), PENALTY * np.log(total + 1)

        def fit(allowed: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Proportions over the allowed languages, and log-likelihoods, of the texts ``which``."""
            rows = np.isin(text, some[which]) if len(which) < len(some) else slice(None)
            own_like, own_times = like[rows], times[rows]
            _, own_starts, place = np.unique(text[rows], return_index=True, return_inverse=True)
            share = allowed / allowed.sum(axis=1, keepdims=True)
            for _ in range(ROUNDS):
                part = own_like * share[place]
                part *= (own_times / part.sum(axis=1))[:, None]
                share = np.add.reduceat(part, own_starts) / total[which, None]
            return share, np.add.reduceat(own_times * np.log((own_like * share[place]).sum(axis=1)), own_starts)

        every = np.arange(len(some))
        share, most = fit(np.ones_like(chosen), every)
        order = np.argsort(-share, axis=1)
        for size in range(2, like.shape[1] + 1):
            # No set of languages can beat the fit over all of them.
            open_ = every[most - (size - 1) * price > score]
            if not len(open_):
                break
            allowed = np.zeros((len(open_), like.shape[1]))
            np.put_along_axis(allowed, order[open_, :size], 1.0, axis=1)
            found, value = fit(allowed, open_)
            value -= (size - 1) * price[open_]
            better = value > score[open_]
            chosen[open_[better]], score[open_[better]] = found[better], value[better]
        out = np.zeros((len(texts), like.shape[1]))
        out[some] = chosen
        return out


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Model from every row of ``docs`` (text, lang) that has both.

    Tasks send counts per language and trigram bucket, so the driver receives BUCKETS numbers for each
    language, whatever the size of the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                own = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                for _, some in groups(texts.tolist(), most=10_000):
                    own += np.bincount(_trigrams(some)[1], minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})

    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    found = labelled.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    np.add.at(counts, (found["bucket"].to_numpy(dtype=int), np.searchsorted(languages, found["lang"].to_numpy(dtype=str)) if languages else []), found["n"].to_numpy(dtype=float))
    return LanguageModel(languages, counts / counts.sum(axis=0))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, lang_pred, score and shares (language to proportion).

    ``lang_pred`` has the largest proportion, which is the score. Texts that are null or have no letter
    get ``und``, score 0 and no shares, as does every text if nothing was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers for each language

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sent.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            shares = model.mixtures(batch["text"].tolist())
            top = shares.max(axis=1, initial=0)
            which = np.where(top > 0, shares.argmax(axis=1) if model.languages else 0, len(model.languages))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "lang_pred": names[which], "score": np.minimum(top, 1.0),
                "shares": [{names[k]: float(s[k]) for k in np.flatnonzero(s)} for s in shares]})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(predict, "doc_id long, lang_pred string, score double, shares map<string,double>")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
