"""Quality rules whose cutoffs keep false rejections under control.

Each document is measured once.  Two fixed rules come first: too few words, and too many words
in passages that the text repeats.  The other rules compare a measure with a cutoff, which is
chosen on labelled documents separately for short, medium and long texts:

* cutoffs are tried from the loosest to the strictest, and the trial ends at the first one
  that an exact binomial test can't certify to reject at most the allowed share of good texts;
* the allowed share is divided among the measures, and the error of the tests among all
  measures and strata, so that the guarantee holds for all of them together;
* among the certified cutoffs the one that best tells poor from good texts is taken, and
  where none of them rejects any poor text, the rule stays silent.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.llm.shared import stored
from longpanel.sources.tables import read_table

MIN_WORDS = 20
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

#: Word counts at which the next stratum begins.
STRATA = (0, 150, 500)

#: Cutoffs are multiples of one part in this many.
STEPS = 200

MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
}

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_marks long, n_capitals long"
)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Per character: 0 letter, digit or ASCII blank, 1 capital, 2 anything else."""
    kinds = np.fromiter(
        (1 if c.isupper() else 0 if c.isalnum() else 2 for c in map(chr, range(0x110000))), np.uint8, 0x110000
    )
    kinds[[0x20, *range(0x09, 0x0E)]] = 0
    return kinds


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words in windows of ``window`` words that occur twice or more, the first time included."""
    if len(words) <= window:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(rolled)]
    _, where, counts = np.unique(rolled, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[where] > 1)
    if not len(starts):
        return 0
    return int(window + np.minimum(np.diff(starts), window).sum())


def measured(text: str) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text; words are runs without ASCII white space."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.split()] if b"\n" in raw else []
    kinds = np.bincount(_kinds()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")], minlength=3)
    blanks = len(raw) - len(raw.translate(None, b" \t\n\v\f\r"))
    return (
        len(words),
        len(text) - blanks,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        int(kinds[2]),
        int(kinds[1]),
    )


def measure(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns ``id_column`` and the counts of every text; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in COUNTS.split(", ")]
        for batch in batches:
            table = pd.DataFrame([measured(text) for text in batch["text"]], columns=names)
            table.insert(0, "key", batch["key"])
            yield table

    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(
        F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    return source.mapInPandas(run, f"key {kind}, {COUNTS}").withColumnRenamed("key", id_column)


def fixed_rules_fail() -> Column:
    """Whether a measured document has too few words or repeats too many of them."""
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 30 * n_words")


def _stratum() -> Column:
    found = F.lit(0)
    for number, words in enumerate(STRATA[1:], 1):
        found = F.when(F.col("n_words") >= words, number).otherwise(found)
    return found


def at_most(successes: int, trials: int, chance: float) -> float:
    """The exact probability of at most ``successes`` among ``trials`` of the given chance."""
    log = [
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        + k * math.log(chance) + (trials - k) * math.log1p(-chance)
        for k in range(successes + 1)
    ]
    return min(1.0, math.fsum(map(math.exp, log)))


def certified_cutoff(good: np.ndarray, poor: np.ndarray, allowed: float, error: float) -> int | None:
    """The chosen cutoff, given how many good and poor texts have each value; None for none.

    A cutoff rejects all larger values.  Each certified cutoff rejects more than ``allowed`` of
    all good texts with a probability of at most ``error``.
    """
    n_good, n_poor = int(good.sum()), int(poor.sum())
    best, chosen = 0.0, None
    lost = caught = 0
    for cutoff in range(len(good) - 2, -1, -1):
        lost += int(good[cutoff + 1])
        caught += int(poor[cutoff + 1])
        if not n_good or lost >= allowed * n_good or at_most(lost, n_good, allowed) > error:
            break
        gain = caught / max(n_poor, 1) - 10 * lost / n_good
        if gain > best:
            best, chosen = gain, cutoff
    return chosen


def choose_cutoffs(
    measures: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    allowed: float = 0.01,
    error: float = 0.05,
) -> dict[tuple[str, int], float]:
    """Cutoffs by measure and stratum, from labels 1 (good) and 0 (poor); others are ignored.

    Documents that the fixed rules reject take no part.  Only counts per value reach the driver.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).alias("label"))
    values = F.array(
        *[F.least(F.floor(F.expr(f"{STEPS} * {rule}")), F.lit(STEPS)) for rule in MEASURES.values()]
    )
    counts = (
        measures.where(~fixed_rules_fail())
        .join(marked, id_column)
        .select("label", _stratum().alias("stratum"), F.posexplode(values).alias("measure", "value"))
        .groupBy("label", "stratum", "measure", "value")
        .count()
        .collect()
    )
    tables: dict = defaultdict(lambda: np.zeros((2, STEPS + 1), np.int64))
    for row in counts:
        tables[row.measure, row.stratum][row.label, row.value] += row["count"]
    tests = len(MEASURES) * len(STRATA)
    chosen = {}
    for (measure_no, stratum), (poor, good) in sorted(tables.items()):
        cutoff = certified_cutoff(good, poor, allowed / len(MEASURES), error / tests)
        if cutoff is not None:
            chosen[list(MEASURES)[measure_no], stratum] = (cutoff + 1) / STEPS
    return chosen


def judge(measures: DataFrame, cutoffs: dict[tuple[str, int], float]) -> DataFrame:
    """Adds ``base_failed`` (by the fixed rules) and ``kept`` (by all rules)."""
    broken = F.lit(False)
    for (name, stratum), cutoff in cutoffs.items():
        broken = broken | ((_stratum() == stratum) & (F.expr(MEASURES[name]) >= cutoff))
    return measures.withColumn("base_failed", fixed_rules_fail()).withColumn("kept", ~F.col("base_failed") & ~broken)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    measures = stored(measure(read_table(spark, sf_dir, "documents")), "quality-measures")
    judged = judge(measures, choose_cutoffs(measures, read_table(spark, sf_dir, "labels")))
    return judged.drop("n_marks", "n_capitals")
