"""Tells the language of a text by rank-order profiles.

A profile lists a language's most frequent character n-grams by rank.  A document's own most
frequent n-grams are compared with each profile: every n-gram is out of place by the difference
of its two ranks, or by the length of a profile if the language lacks it.  The language with the
smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longpanel.llm.shared import crc32_of_id
from longpanel.sources.tables import read_table

UNKNOWN = "und"

#: N-grams in a profile.
PROFILE_SIZE = 400

#: Texts whose n-grams are counted at once, which bounds the memory of a task.
COUNTED_TEXTS = 200

_EDGE = 1  # stands for the edge of a word; no letter has this code


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Letters, pairs and triples of letters and word edges, each coded as one integer."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = np.where(_is_letter()[codes], codes, _EDGE)
    if not (codes != _EDGE).any():
        return np.zeros(0, np.int64)
    codes = np.concatenate([[_EDGE], codes, [_EDGE]])
    codes = codes[np.r_[True, (codes[1:] != _EDGE) | (codes[:-1] != _EDGE)]]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != _EDGE]
    return np.concatenate([codes[codes != _EDGE], pairs, triples])


def most_frequent(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by code."""
    kinds, counts = np.unique(grams, return_counts=True)
    return kinds[np.argsort(-counts, kind="stable")[:size]]


class Profiles:
    """Ranks of n-grams in every language's profile."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.languages = sorted(ranked)
        self.size = size
        self.grams = np.unique(np.array([g for grams in ranked.values() for g in grams] or [0], np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams)), -1, np.int64)
        for row, language in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.grams, ranked[language])] = np.arange(len(ranked[language]))

    def judge(self, text: str) -> tuple[str, float]:
        """The closest language, and 1 less the distance as a share of the largest possible."""
        own = most_frequent(ngrams(text), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], -1)
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def learn_profiles(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    size: int = PROFILE_SIZE,
) -> Profiles:
    """Learns a profile of each language in ``language_column`` from all of its texts.

    Rows without a language or a text are ignored.  Without labelled rows there are no profiles.
    """
    labelled = documents.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), COUNTED_TEXTS):
                    grams = np.concatenate([ngrams(text) for text in texts.iloc[start : start + COUNTED_TEXTS]])
                    kinds, counts = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": kinds, "n": counts})

    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        labelled.where("lang is not null and text is not null")
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(by_rank))
        .where(F.col("rank") <= size)
        .orderBy("lang", "rank")
        .collect()
    )
    profiles: dict[str, list[int]] = {}
    for row in ranked:
        profiles.setdefault(row.lang, []).append(row.gram)
    return Profiles(profiles, size)


def predicted(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang_pred`` and ``score``; ``und`` and 0 for texts without a letter."""

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = [(UNKNOWN, 0.0) if text is None else profiles.judge(text) for text in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return run(text)


def least_score(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> float:
    """The score that texts in a learned language exceed, judged on all texts held out of the learning.

    It lies below the median three times as far as the lowest twentieth of the scores begins,
    so a few wrong labels don't move it.  Without held-out texts it is 0.
    """
    labelled = documents.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    labelled = labelled.where("lang is not null and text is not null")
    held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 1
    profiles = learn_profiles(labelled.where(~held_out))
    held = labelled.where(held_out & F.col("lang").isin(profiles.languages))
    found = held.select(predicted(F.col("text"), profiles).alias("found"))
    # Rounded scores take few values, so exact quantiles of any number of them need little memory.
    score = F.when(F.col("found.lang_pred") != UNKNOWN, F.round("found.score", 5))
    scores = found.agg(F.percentile(score, F.array(F.lit(0.05), F.lit(0.5)))).first()[0]
    if scores is None:
        return 0.0
    low, middle = scores
    return max(0.0, float(middle - 3 * (middle - low)))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out of the learning."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.pmod(crc32_of_id("doc_id"), F.lit(3)) == 1
    profiles = learn_profiles(documents.where(~held_out))
    judged = documents.select(
        "doc_id", held_out.alias("held_out"), predicted(F.col("text"), profiles).alias("found")
    )
    return judged.select("doc_id", "held_out", "found.*")
