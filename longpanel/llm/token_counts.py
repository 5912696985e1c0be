"""Counts the tokens of each section of a document without encoding any section by itself.

The whole document is encoded once.  Each token covers a span of the text, found from the
lengths of its bytes, and is credited to the section that it overlaps.  A token that crosses a
boundary goes to the section that holds most of its characters, or to the earlier one if they
are equal, so the counts of a document always add up to its tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.llm.bpe_codec import RANK_FILE, SPLIT_PATTERN, read_ranks
from longpanel.sources.tables import read_table


@lru_cache(maxsize=2)
def _encoding(rank_file: str):
    import tiktoken

    tokens = read_ranks(rank_file)
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={token: rank for rank, token in enumerate(tokens)},
        special_tokens={},
    )
    return encoding, np.array([len(token) for token in tokens], np.int64)


def token_spans(text: str, rank_file: str) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of each token of ``text``.

    A token that holds only a part of a character covers the whole of it.
    """
    encoding, sizes = _encoding(rank_file)
    ends = np.cumsum(sizes[encoding.encode_ordinary(text)]) if text else np.zeros(0, np.int64)
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1  # the character that each byte belongs to
    if not len(ends):
        return ends, ends
    return character[np.r_[0, ends[:-1]]], character[ends - 1] + 1


def attributed(starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Number of tokens per section, given each section's end; sections follow one another."""
    first = np.searchsorted(cuts, starts, side="right")
    last = np.searchsorted(cuts, ends - 1, side="right")
    owner = np.minimum(first, len(cuts) - 1)
    for token in np.flatnonzero(last > first):
        own = np.arange(first[token], min(last[token], len(cuts) - 1) + 1)
        left = np.maximum(np.r_[0, cuts][own], starts[token])
        owner[token] = own[np.argmax(np.minimum(cuts[own], ends[token]) - left)]
    return np.bincount(owner, minlength=len(cuts))


def count_tokens(
    documents: DataFrame,
    rank_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    section_ends: str | None = None,
) -> DataFrame:
    """One row per section: the document's id, the section's number, its span and its tokens.

    ``section_ends`` names a column with each section's end in characters, in rising order,
    the last one at or behind the end of the text; without it, sections are lines.  A null or
    empty text is one empty section.  Repeated rows and rows without an id are kept.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, parts = [], []
            for row in batch.itertuples(index=False):
                if row.cuts is None:
                    lines = row.text.split("\n")
                    cuts = np.cumsum([len(line) + 1 for line in lines])
                else:
                    cuts = np.asarray(row.cuts, np.int64)
                cuts = np.minimum(cuts, len(row.text)) if len(cuts) else np.zeros(1, np.int64)
                cuts[-1] = len(row.text)
                counts = attributed(*token_spans(row.text, rank_file), cuts)
                keys.append(np.full(len(cuts), len(keys)))
                parts.append(np.stack([np.arange(len(cuts)), np.r_[0, cuts[:-1]], cuts, counts], 1))
            if parts:
                table = pd.DataFrame(np.concatenate(parts), columns=["section", "start", "end", "n_tokens"])
                table.insert(0, "key", batch["key"].take(np.concatenate(keys)).reset_index(drop=True))
                yield table

    kind = documents.schema[id_column].dataType.simpleString()
    cuts = F.col(section_ends) if section_ends else F.lit(None)
    source = documents.select(
        F.col(id_column).alias("key"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        cuts.cast("array<long>").alias("cuts"),
    )
    schema = f"key {kind}, section int, start long, end long, n_tokens long"
    return source.mapInPandas(run, schema).withColumnRenamed("key", id_column)


def line_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return count_tokens(read_table(spark, sf_dir, "documents"), rank_file)
