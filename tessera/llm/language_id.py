"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and every run of other characters than letters becomes
one space; the n-grams of one to three characters are hashed into a fixed
number of buckets.  Training counts buckets by language; scoring adds up the
log-probabilities of a text's buckets from a matrix of buckets x languages, which
is broadcast.  With many languages it is cut, and texts are scored part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.token_counts import LETTER, character_classes, slices
from tessera.session import require_checkpoint_dir

BUCKET_BITS = 16
LONGEST_GRAM = 3
# Languages scored at a time; bounds the broadcast matrix to 16 MB.
LANGUAGES_AT_ONCE = 64
# Characters scored at a time; bounds the memory of a worker.
SLICE_CHARS = 250_000
# Texts learned from per language, about; a hash of the text chooses them, so reruns agree.
TEXTS_PER_LANGUAGE = 3000
UNDETERMINED = "und"


def gram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the buckets of all n-grams and the text that each is from."""
    lower = [t.lower() for t in texts]
    points = np.frombuffer(("\0".join(lower) + "\0").encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lower]) - 1
    letter = character_classes()[points] == LETTER
    keep = letter | np.append(True, letter[:-1])  # the first of a run of others stands for the run
    keep[ends] = True
    where = np.flatnonzero(keep)
    owner = np.repeat(np.arange(len(lower), dtype=np.int32), np.diff(np.searchsorted(where, ends, "right"), prepend=0))
    inside = np.ones(len(points), bool)
    inside[ends] = False
    points, inside = np.where(letter, points, np.uint32(32))[where], inside[where]
    whole, hashed = inside, np.zeros(len(points), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        count = max(0, len(points) - n + 1)
        whole = whole[:count] & inside[n - 1:]
        hashed = (hashed[:count] ^ points[n - 1:]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        yield (hashed[whole] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS), owner[:count][whole]


@dataclass
class LanguageModel:
    """Log-probabilities of buckets, one row a language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def parts(self) -> list[LanguageModel]:
        """The model in groups of languages, one at least."""
        cuts = range(0, max(1, len(self.languages)), LANGUAGES_AT_ONCE)
        return [LanguageModel(*(x[k:k + LANGUAGES_AT_ONCE] for x in (self.languages, self.prior, self.weights))) for k in cuts]

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Most likely language, its log-probability and that of all; ``und`` for texts without letters."""
        n = len(texts)
        has_letters = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        if not self.languages:
            return np.full(n, UNDETERMINED, object), np.zeros(n), np.zeros(n)
        total = np.tile(self.prior, (n, 1))
        for buckets, owner in gram_buckets(texts):
            for k, row in enumerate(self.weights):
                total[:, k] += np.bincount(owner, row[buckets], n)
        best = total.max(1)
        names = np.array(self.languages, object)[total.argmax(1)]
        return np.where(has_letters, names, UNDETERMINED), best, best + np.log(np.exp(total - best[:, None]).sum(1))


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from a bounded sample of labelled rows; rows without text or label are left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = sorted(((r.lang, r.n) for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
                    .collect()))
    languages = [name for name, _ in counts]
    if not languages:
        return LanguageModel([], np.empty(0), np.empty((0, 1 << BUCKET_BITS), np.float32))
    number = {name: k for k, name in enumerate(languages)}
    share = F.create_map(*(F.lit(x) for name, n in counts for x in (name, min(1.0, texts_per_language / n))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a, b in slices(frame.text):
                part = frame.iloc[a:b]
                codes = part.lang.map(number).to_numpy(np.int64)
                places = [codes[owner] << BUCKET_BITS | buckets for buckets, owner in gram_buckets(part.text.tolist())]
                place, n = np.unique(np.concatenate(places), return_counts=True)
                yield pd.DataFrame({"lang": place >> BUCKET_BITS, "bucket": place & (1 << BUCKET_BITS) - 1, "n": n})

    found = (sample.mapInPandas(count, "lang int, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    weights = np.ones((len(languages), 1 << BUCKET_BITS))
    np.add.at(weights, (found.lang.to_numpy(), found.bucket.to_numpy()), found.n.to_numpy())
    weights = (np.log(weights) - np.log(weights.sum(1, keepdims=True))).astype(np.float32)
    sizes = np.array([n for _, n in counts], float)
    return LanguageModel(languages, np.log(sizes / sizes.sum()), weights)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (0 to 1) from each whole text.

    A null text or one without letters gets ``und`` and score 0.  All rows and
    columns stay, columns of these two names are replaced.
    """
    def scored(part: LanguageModel) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(part)

        @F.pandas_udf("lang string, best double, total double")
        def score(texts: pd.Series) -> pd.DataFrame:
            texts = texts.fillna("")
            found = [shared.value.score(texts.iloc[a:b].tolist()) for a, b in slices(texts, SLICE_CHARS)]
            return pd.DataFrame({c: np.concatenate([[], *(f[k] for f in found)]) for k, c in enumerate(("lang", "best", "total"))})

        return score(F.col(text))

    name = max([*docs.columns, "language"], key=len) + "_"  # no column of docs has it
    first, *others = model.parts()
    found = docs.withColumn(name, scored(first))
    for part in others:
        require_checkpoint_dir(docs.sparkSession)
        found = found.withColumn(f"{name}_", scored(part)).checkpoint()
        old, new = F.col(name), F.col(f"{name}_")
        high, low = F.greatest(old.total, new.total), F.least(old.total, new.total)
        found = found.withColumn(name, F.struct(F.when(new.best > old.best, new.lang).otherwise(old.lang).alias("lang"),
                                                F.greatest(old.best, new.best).alias("best"),
                                                (high + F.log1p(F.exp(low - high))).alias("total"))).drop(f"{name}_")
    told = F.col(name).lang != UNDETERMINED
    return (found.withColumns({"lang_pred": F.col(name).lang, "score": F.when(told, F.exp(F.col(name).best - F.col(name).total)).otherwise(0.0)})
            .drop(name))
