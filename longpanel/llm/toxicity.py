"""Scores the toxicity of texts by compression distance.

There are two zstandard dictionaries, one trained on windows of toxic text and one on ordinary
text.  A window that the toxic dictionary compresses much better than the ordinary one, and nearly
to the length of a single reference, speaks for toxicity.

* A window is a word with its edges, or two or three words in a row.  Each distinct window is
  compressed once per worker, and only if the toxic dictionary was taught all of its words.
* Each letter is written as four mixed bytes.  A single word is too short to compress
  otherwise, and this makes the length count the letters that a dictionary doesn't explain.
* What toxic and ordinary texts share equally says nothing, so the toxic dictionary is trained on
  the windows that toxic texts hold more often than chance explains.  Copied texts and passages
  count once.

The thresholds are calibrated on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain, compress
from math import lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.llm.shared import Memo, crc32_of_id
from longpanel.sources.tables import read_table

#: About how many labelled documents of each class the scorer learns from.
LEARNED_DOCUMENTS = 5000

#: About how many characters of each class it learns from.  No text has more than a hundredth.
LEARNED_CHARACTERS = 20_000_000

#: Size of the ordinary dictionary.  The toxic one is as large as its windows need.
ORDINARY_BYTES = 131_072

#: Gains in bytes over the ordinary dictionary, and lengths under the toxic one, that split
#: windows into cells.
GAINS = np.array([4, 7, 10, 13, 16])
LENGTHS = np.array([13, 15, 18, 21])
CELLS = (len(GAINS) + 1) * (len(LENGTHS) + 1)

#: Words in the longest window.
LONGEST = 3

#: The share of the windows taught to the toxic dictionary that chance alone may explain.
SPURIOUS = 0.1

#: A text is a copy if earlier ones hold half of its runs of this many words.
COPIED_RUN = 8

#: Words in a row that make a passage; passages of earlier texts are no evidence either.
PASSAGE = 25

#: Anything but ASCII characters that are no letters.
_WORD = re.compile(r"[^\x00-@\[-`{-\x7F\s]+")


def windows(text: str) -> list[str]:
    """The words of a text in lower case."""
    return _WORD.findall(text.lower())


def phrases(words: list[str], length: int, parts: Container[str]) -> list[str]:
    """The runs of ``length`` words that are all among ``parts``."""
    known = [word in parts for word in words]
    return [
        " ".join(words[at : at + length])
        for at in compress(range(len(words) - length + 1), map(all, zip(*(known[i:] for i in range(length)))))
    ]


def _spread(word: str) -> bytes:
    codes = np.frombuffer(f" {word} ".encode("utf-32-le", "surrogatepass"), "<u4")
    # Mixed in another way, the words of a phrase don't match single words.
    return (codes * np.uint32(2246822519 if " " in word else 2654435761)).tobytes()


@dataclass(frozen=True)
class Scorer:
    """Both dictionaries and the weights of the calibrated score."""

    toxic: bytes
    ordinary: bytes
    #: The words of the longer windows that the toxic dictionary was taught.
    parts: frozenset[str] = frozenset()
    weights: tuple[float, ...] = ()

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold."""
        if not self.toxic:
            return np.zeros(len(texts))
        return _logistic(self.features(texts) @ np.array(self.weights))

    def features(self, texts: list[str]) -> np.ndarray:
        """Per text: 1, the logarithmic number of windows in each cell, and their number for each word."""
        size = 2 * CELLS
        counts = np.zeros((len(texts), size))
        # The windows of a text take many times its memory, so few texts are taken apart at a time.
        for start in range(0, len(texts), 100):
            words = [self._windows(text) for text in texts[start : start + 100]]
            cells = _cells(self.toxic, self.ordinary).learn(chain.from_iterable(words))
            for row, found in enumerate(words, start):
                counts[row] = np.bincount(list(map(cells.__getitem__, found)), minlength=size)[:size]
        total = np.maximum(counts[:, :CELLS].sum(axis=1, keepdims=True), 1)
        # Each first row of cells holds windows without a gain, which say nothing.
        told = counts[:, np.arange(size) % CELLS > len(LENGTHS)]
        return np.hstack([np.ones((len(texts), 1)), np.log1p(told), 30 * told / total])

    def _windows(self, text: str) -> list[str]:
        words = windows(text)
        if not self.parts:
            return words
        return words + [phrase for length in range(2, LONGEST + 1) for phrase in phrases(words, length, self.parts)]


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


@lru_cache(maxsize=2)
def _cells(toxic: bytes, ordinary: bytes) -> Memo:
    """The cell of each window, by its lengths under both dictionaries; phrases have their own."""
    import zstandard

    parameters = zstandard.ZstdCompressionParameters.from_level(
        12, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )

    def packer(content: bytes):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress

    short, long = packer(toxic), packer(ordinary)

    def cells(words: list[str]) -> list[int]:
        spread = list(map(_spread, words))
        under_toxic = np.array([len(short(window)) for window in spread])
        gain = np.array([len(long(window)) for window in spread]) - under_toxic
        found = np.digitize(gain, GAINS) * (len(LENGTHS) + 1) + np.digitize(under_toxic, LENGTHS)
        return (found + [CELLS * (" " in word) for word in words]).tolist()

    return Memo(cells)


def _dictionary(found: list[str], size: int, whole: bool = False) -> bytes:
    """A dictionary trained on windows; if ``whole``, it holds each of them in one piece."""
    import zstandard

    spread = list(map(_spread, found))
    # Training needs a good many samples; repeating all of them changes no frequency.
    samples = spread * -(-2000 // len(spread))
    # It also sets the last samples aside for tests, so their order must not follow the alphabet.
    samples = [samples[i] for i in np.random.default_rng(3).permutation(len(samples))]
    trained = zstandard.train_dictionary(size, samples).as_bytes()
    # The end of a dictionary is plain content, which can be continued.
    return trained + b"".join(window for window in spread if window not in trained) if whole else trained


def _numbered(texts: list[str], numbers: dict[str, int]) -> list[np.ndarray]:
    """The words of texts as numbers; new words are added to ``numbers``."""
    found = []
    for text in texts:
        words = windows(text)
        for word in set(words).difference(numbers):
            numbers[word] = len(numbers)
        found.append(np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words)))
    return found


#: Stands for a word that was cut out.
_CUT = np.uint64(2**64 - 1)


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    rolled = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(rolled)]
    return rolled


def _parts(runs: np.ndarray) -> Iterator[np.ndarray]:
    """The places of ``runs`` in eight parts by value, as sorting all at once takes much memory."""
    for part in range(8):
        yield np.flatnonzero(runs >> np.uint64(61) == part)


def _first_places(runs: np.ndarray) -> np.ndarray:
    """Where each run comes up first."""
    found = np.empty(len(runs), np.int32)
    for inside in _parts(runs):
        _, first, place = np.unique(runs[inside], return_index=True, return_inverse=True)
        found[inside] = inside[first][place]
    return found


def _without_copies(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Cuts what earlier texts hold, since copies are no evidence of their own.

    Texts that mostly repeat earlier ones are left out, and copied passages become ``_CUT``.
    """
    if not texts:
        return []
    runs = [np.unique(_runs(words, min(COPIED_RUN, len(words)))) for words in texts]
    distinct = np.array([*map(len, runs)])
    places = _first_places(np.concatenate(runs))
    first = places == np.arange(len(places))
    new = np.bincount(np.repeat(np.arange(len(texts)), distinct)[first], minlength=len(texts))
    kept = [words for words, own in zip(texts, 2 * new > distinct) if own]
    del runs, places, first

    passages = [_runs(words, PASSAGE) for words in kept]
    text = np.repeat(np.arange(len(kept), dtype=np.int32), [*map(len, passages)])
    copied = np.flatnonzero(text[_first_places(np.concatenate(passages))] < text)
    starts = np.cumsum([0, *map(len, passages)])
    for number in np.unique(text[copied]).tolist():
        kept[number] = kept[number].copy()
        inside = copied[(copied >= starts[number]) & (copied < starts[number + 1])] - starts[number]
        kept[number][(inside[:, None] + np.arange(PASSAGE)).ravel()] = _CUT
    return kept


def _holders(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``length`` words, where each starts in the joined texts, and how many texts hold it."""
    found, places, start = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], 0
    for words in texts:
        runs, at = np.unique(_runs(words, length), return_index=True)
        whole = np.all([words[at + i] != _CUT for i in range(length)], axis=0)
        found.append(runs[whole])
        places.append((at[whole] + start).astype(np.int32))
        start += len(words)
    joined, starts = np.concatenate(found), np.concatenate(places)
    del found, places
    parts = []
    for inside in _parts(joined):
        runs, first, held = np.unique(joined[inside], return_index=True, return_counts=True)
        parts.append((runs, starts[inside[first]], held.astype(np.int32)))
    return tuple(map(np.concatenate, zip(*parts)))


def _explained(
    toxic: list[np.ndarray], ordinary: list[np.ndarray], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """The runs of ``length`` words in toxic texts, where each starts, and what ``unlikely`` tells of them."""
    runs, at, held = _holders(toxic, length)
    others, held_there = _holders(ordinary, length)[::2]
    if not len(runs) or not len(others):
        return runs[:0], at[:0], np.zeros(0), 0.0
    place = np.minimum(np.searchsorted(others, runs), len(others) - 1)
    shared = others[place] == runs
    there, elsewhere = np.where(shared, held_there[place], 0), np.delete(held_there, place[shared])
    del others, held_there, place, shared
    return runs, at, *unlikely(held, there, elsewhere)


def _tail(trials: int, chance: float) -> np.ndarray:
    """The probabilities of at least 0, 1, 2 ... successes."""
    k = np.arange(trials + 1)
    factorial = np.array([lgamma(i + 1) for i in k])
    each = np.exp(factorial[-1] - factorial - factorial[::-1] + k * log(chance) + k[::-1] * log1p(-chance))
    return np.minimum(np.cumsum(each[::-1])[::-1], 1)


def unlikely(toxic: np.ndarray, ordinary: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, float]:
    """How likely chance alone puts each window into that many toxic texts, and the level that tells.

    ``toxic`` and ``ordinary`` count the texts with each window, and ``others`` those with each
    window that no toxic text holds.  At the level, chance alone would give at most the share
    ``SPURIOUS`` of the windows found.  This adapts to any number of texts and windows.
    """
    total = toxic + ordinary
    chance = toxic.sum() / (total.sum() + others.sum())
    sizes = np.bincount(total) + np.bincount(others, minlength=total.max() + 1)[: total.max() + 1]
    likely = np.ones(len(total))
    order = np.argsort(total, kind="stable")
    ends = np.cumsum(np.bincount(total))
    tails = {}
    for size in np.unique(total).tolist():
        tails[size] = _tail(size, chance)
        of = order[ends[size - 1] : ends[size]]
        likely[of] = tails[size][toxic[of]]
    levels = np.unique(likely)
    expected = np.zeros(len(levels))
    for size, tail in tails.items():
        reached = np.append(0, tail[::-1])[np.searchsorted(tail[::-1], levels, side="right")]
        expected += sizes[size] * reached
    found = np.searchsorted(np.sort(likely), levels, side="right")
    return likely, max(levels[expected <= SPURIOUS * found], default=0.0)


def telling_windows(toxic: list[np.ndarray], ordinary: list[np.ndarray], names: list[str]) -> list[str]:
    """The windows that toxic texts hold more often than chance explains.

    The texts are given as numbers of words in ``names``.

    A longer window counts only if chance explains it less than each window inside it.
    """
    texts = [_without_copies(each) for each in (toxic, ordinary)]
    joined = np.concatenate([np.zeros(0, np.uint64), *texts[0]])
    telling: list[str] = []
    inner, chance = np.zeros(1, np.uint64), np.ones(1)
    for length in range(1, LONGEST + 1):
        runs, at, likely, level = _explained(*texts, length)
        if not len(runs):
            break
        for i in np.flatnonzero(likely <= level).tolist():
            words = joined[at[i] : at[i] + length]
            parts = _runs(words, length - 1)
            place = np.minimum(np.searchsorted(inner, parts), len(inner) - 1)
            if length == 1 or np.all(likely[i] < np.where(inner[place] == parts, chance[place], 1.0)):
                telling.append(" ".join(names[int(word)] for word in words))
        inner, chance = runs, likely
    return telling


def train_scorer(toxic: list[str], ordinary: list[str]) -> Scorer:
    """Learns from texts of both classes; without texts of one of them all scores are 0.

    The ordinary dictionary is trained on every other text.  A toxic dictionary of every other text
    calibrates the score on the rest, and the final one is trained on all texts.
    """
    numbers: dict[str, int] = {}
    marked, unmarked = _numbered(toxic, numbers), _numbered(ordinary, numbers)
    names = list(numbers)
    found = [telling_windows(marked[::step], unmarked[::step], names) for step in (2, 1)]
    others = {names[word] for word in set(chain.from_iterable(words.tolist() for words in unmarked[::2]))}
    others = sorted(others.difference(*found))
    if not all(found) or not others:
        return Scorer(b"", b"")
    content = _dictionary(others, ORDINARY_BYTES)
    trial, final = (
        Scorer(
            _dictionary(telling, 1024 + sum(len(_spread(window)) for window in telling), whole=True),
            content,
            frozenset(chain.from_iterable(window.split() for window in telling if " " in window)),
        )
        for telling in found
    )
    del numbers, names, marked, unmarked, others
    held = toxic[1::2] + ordinary[1::2]
    truth = np.r_[np.ones(len(toxic[1::2])), np.zeros(len(ordinary[1::2]))]
    table = trial.features(held)
    weights = np.zeros(table.shape[1])
    penalty = np.r_[1e-6, np.full(len(weights) - 1, 0.1)]
    for _ in range(40):
        likely = _logistic(table @ weights)
        slope = table.T @ (likely - truth) + penalty * weights
        curve = (table * (likely * (1 - likely) + 1e-6)[:, None]).T @ table + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    _cells.cache_clear()  # what the trial remembers of each window is of no more use
    return replace(final, weights=tuple(weights.tolist()))


def drawn_texts(texts: DataFrame, marked: DataFrame, shares: dict[int, float]) -> DataFrame:
    """The texts of a random share of the ids of each label.

    Only the drawn ids travel, so the many texts that are not drawn stay where they are.
    """
    drawn = marked.sampleBy("label", shares, seed=3)
    # Ids without a text may be many, and ``shares`` doesn't bound them.
    return texts.join(F.broadcast(drawn.join(texts.select("id"), "id", "left_semi")), "id")


def learn_scorer(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    learned_documents: int = LEARNED_DOCUMENTS,
    learned_characters: int = LEARNED_CHARACTERS,
) -> Scorer:
    """Learns from documents labelled 1 (toxic) or 0, within about the given bounds for each class.

    The documents are drawn from all labelled rows but those with a null text or one longer than a
    hundredth of ``learned_characters``.  Other labels are ignored, and repeated ones count once.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    ).distinct()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.where(F.length("text") <= learned_characters // 100)
    sizes = texts.select("id", F.length("text").alias("size")).join(marked, "id")
    held = sizes.groupBy("label").agg(F.count("*").alias("rows"), F.sum("size").alias("size")).collect()
    if len(held) < 2:
        return Scorer(b"", b"")
    shares = {
        row.label: min(1.0, learned_documents / row.rows, learned_characters / max(row.size, 1)) for row in held
    }
    rows = drawn_texts(texts, marked, shares).orderBy(F.xxhash64("id"), "text").collect()
    return train_scorer([row.text for row in rows if row.label == 1], [row.text for row in rows if row.label == 0])


def scored(text: Column, scorer: Scorer) -> Column:
    """The toxicity of a text from 0 to 1; null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.score(["" if text is None else text for text in texts]))

    return run(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out of the learning."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.pmod(crc32_of_id("doc_id"), F.lit(5)) == 0
    scorer = learn_scorer(documents, read_table(spark, sf_dir, "labels").where(~held_out))
    judged = documents.select("doc_id", held_out.alias("held_out"), scored(F.col("text"), scorer).alias("score"))
    return judged.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
