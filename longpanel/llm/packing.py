"""Packs tokenised documents into training sequences of a fixed length.

Documents are tokenised once and cut only where they exceed the sequence length.  The pieces
are then dealt into blocks of bounded size by a hash, and each block is a bin-packing problem
of its own, solved by a grouping genetic algorithm:

* an individual is a set of bins; the first one is made by best fit in decreasing order,
  the others by best fit in random order;
* crossover injects whole well-filled bins of one parent into the other, removes the bins
  that now hold duplicates, and puts their displaced pieces back by best fit;
* several islands evolve each block apart, as separate Spark rows, and pass their elite on
  to the next island between epochs.

A block whose packing reaches the fewest possible bins stops early.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.llm.shared import RepeatMemo, stored
from longpanel.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# --- tokens -------------------------------------------------------------------------------


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> RepeatMemo:
    """Token ids, as packed unsigned 32-bit integers, of text without blanks."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    # Composed letters need no splitting or composing, which takes half of the time.
    for_letters = normalizers.Lowercase(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    for_all = tokenizer.normalizer, tokenizer.pre_tokenizer

    def plain(word: str) -> bool:
        return word.isalpha() and (word.isascii() or word.lower().isalpha() and is_normalized("NFC", word))

    def ids(words: list[str], steps: tuple) -> dict[str, bytes]:
        found = {}
        tokenizer.normalizer, tokenizer.pre_tokenizer = steps
        # The library's results take far more memory than the ids, so few are held at a time.
        for start in range(0, len(words), 2000):
            part = words[start : start + 2000]
            for word, one in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                found[word] = array("I", one.ids).tobytes()
        return found

    def encode(words: list[str]) -> Iterator[bytes]:
        # A full stop or comma behind a letter is a token of its own.
        bare = [word[:-1] if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha() else word for word in words]
        new = set(bare).difference(memo.known)
        letters = {word for word in new if plain(word)}
        found = ids(list(letters), for_letters) | ids([".", ",", *new.difference(letters)], for_all)
        for word, stem in zip(words, bare, strict=True):
            whole = found.get(stem) or memo.known.get(stem, b"")
            yield whole if word is stem else whole + found[word[-1]]

    memo = RepeatMemo(encode)
    return memo


def token_bytes(texts: list[str], tokenizer_file: str) -> Iterator[bytes]:
    """Each text's token ids as packed unsigned 32-bit integers.

    For lower-casing tokenizers whose tokens never span white space, nor a letter and the stop
    behind it, so that each blank-separated word can be encoded once and remembered.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    memo = _word_ids(tokenizer_file)
    for start in range(0, len(texts), 500):
        split = [text.replace("\n", " ").split(" ") for text in texts[start : start + 500]]
        known = memo.learn(chain.from_iterable(split))
        yield from (b"".join(map(known.__getitem__, words)) for words in split)


def tokenised_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """One row per piece: the document's id, the piece's number, start, length and checksum.

    Every document ends in ``end_id``; a null text counts as empty.  Repeated rows and rows
    without an id are documents of their own.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts take less memory in Arrow than in Python, where only some are held at a time.
        for part in (batch.slice(start, 500) for batch in batches for start in range(0, batch.num_rows, 500)):
            rows = []
            doc_ids, texts = (column.to_pylist() for column in part.columns)
            for doc_id, ids in zip(doc_ids, token_bytes(texts, tokenizer_file), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids), step)):
                    cut_ids = ids[start : start + step]
                    rows.append((doc_id, piece, start // 4, len(cut_ids) // 4, zlib.crc32(cut_ids)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types)], names)

    source = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    return source.mapInArrow(cut, PIECES)


# --- packing of one block -----------------------------------------------------------------


def _best_fit(bins: list[list[int]], room: list[int], items, lengths, capacity: int) -> None:
    """Puts each item into the bin with the least room that still holds it, or a new one."""
    order = sorted((free, b) for b, free in enumerate(room))
    for item in items:
        need = int(lengths[item])
        at = bisect_left(order, (need, -1))
        if at == len(order):
            bins.append([item])
            room.append(capacity - need)
            b = len(bins) - 1
        else:
            b = order.pop(at)[1]
            bins[b].append(item)
            room[b] -= need
        insort(order, (room[b], b))


def _packed(items, lengths, capacity: int) -> list[list[int]]:
    bins: list[list[int]] = []
    _best_fit(bins, [], items, lengths, capacity)
    return bins


def _fitness(bins: list[list[int]], lengths, capacity: int) -> tuple[int, float]:
    """Fewer bins win; among equals, the one whose bins are filled least evenly."""
    full = np.array([lengths[b].sum() for b in bins], float) / capacity
    return -len(bins), float((full**2).mean()) if len(bins) else 0.0


def _crossover(one: list[list[int]], two: list[list[int]], lengths, capacity: int, rng) -> list[list[int]]:
    """Injects well-filled bins of ``two`` into ``one`` and repairs the result by best fit."""
    fill = np.array([lengths[b].sum() for b in two])
    best = np.argsort(-fill, kind="stable")[: max(1, len(two) // 2)]
    taken = [two[b] for b in rng.choice(best, size=max(1, len(best) // 2), replace=False)]
    inside = set(chain.from_iterable(taken))
    kept = [b for b in one if inside.isdisjoint(b)]
    displaced = [i for b in one if not inside.isdisjoint(b) for i in b if i not in inside]
    bins = [list(b) for b in chain(taken, kept)]
    # The emptiest bins are opened again, so that their pieces can fill gaps elsewhere.
    bins.sort(key=lambda b: lengths[b].sum(), reverse=True)
    for _ in range(min(3, len(bins) - 1)):
        displaced += bins.pop()
    displaced.sort(key=lambda i: -lengths[i])
    room = [capacity - int(lengths[b].sum()) for b in bins]
    _best_fit(bins, room, displaced, lengths, capacity)
    return bins


def evolve(
    lengths: np.ndarray,
    capacity: int,
    elites: list[np.ndarray],
    seed: int,
    population: int = 4,
    generations: int = 6,
) -> np.ndarray:
    """The best packing found for ``lengths``, as each piece's bin number.

    ``elites`` are packings to start from, in the same form.
    """
    lengths = np.asarray(lengths, np.int64)
    rng = np.random.default_rng(seed)
    fewest = -(-int(lengths.sum()) // capacity)
    people = [_groups(elite) for elite in elites]
    if not people:
        people.append(_packed(np.argsort(-lengths, kind="stable").tolist(), lengths, capacity))
    best = max(people, key=lambda bins: _fitness(bins, lengths, capacity))
    if len(best) > fewest:
        while len(people) < population:
            people.append(_packed(rng.permutation(len(lengths)).tolist(), lengths, capacity))
        for _ in range(generations):
            one, two = rng.choice(len(people), 2, replace=False)
            people.append(_crossover(people[one], people[two], lengths, capacity, rng))
            people.sort(key=lambda bins: _fitness(bins, lengths, capacity), reverse=True)
            people.pop()
            if len(people[0]) == fewest:
                break
        best = people[0]
    out = np.empty(len(lengths), np.int32)
    for number, members in enumerate(best):
        out[members] = number
    return out


def _groups(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    cuts = np.flatnonzero(np.diff(numbers[order])) + 1
    return [part.tolist() for part in np.split(order, cuts)]


# --- packing at large ---------------------------------------------------------------------


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    block_pieces: int = 8000,
    islands: int = 3,
    epochs: int = 2,
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces of at most ``capacity`` tokens.

    ``block_pieces`` is the expected number of pieces in a block, which bounds the memory and
    time of one task whatever the size of the input.  An empty input gives no rows.
    """
    blocks = max(1, -(-pieces.count() // block_pieces))
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    # Copies of a document differ in nothing, so a random number deals them out as well.
    dealt = pieces.withColumn("block", F.floor(F.rand(7) * blocks))
    problems = stored(
        dealt.groupBy("block").agg(F.sort_array(F.collect_list(item)).alias("items")), "packing-blocks"
    )

    def step(epoch: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [
                    evolve(
                        np.asarray(row.lengths),
                        capacity,
                        [np.frombuffer(e, np.int32) for e in row.elites],
                        seed=(int(row.block) * islands + int(row.island)) * epochs + epoch,
                    ).tobytes()
                    for row in batch.itertuples()
                ]
                yield pd.DataFrame({"block": batch["block"], "island": batch["island"], "elite": found})

        return run

    lengths = problems.select("block", F.col("items.length").alias("lengths"))
    places = lengths.select("*", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
    people = places.withColumn("elites", F.array().cast("array<binary>"))
    for epoch in range(epochs):
        # One row per block and island, spread over all tasks.
        elites = people.repartition("block", "island").mapInPandas(
            step(epoch), "block long, island int, elite binary"
        )
        if epoch + 1 < epochs:
            moved = F.array(F.col("island"), (F.col("island") + 1) % islands)
            joined = (
                elites.select("block", "elite", F.explode(moved).alias("island"))
                .groupBy("block", "island")
                .agg(F.collect_list("elite").alias("elites"))
            )
            people = places.join(joined, ["block", "island"])

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes = np.asarray(row.lengths, np.int64)
                packings = [np.frombuffer(e, np.int32) for e in row.elites]
                numbers = min(packings, key=lambda p: int(p.max()))
                order = np.argsort(numbers, kind="stable")
                ends = np.cumsum(sizes[order])
                first = np.r_[True, np.diff(numbers[order]) > 0]
                base = np.maximum.accumulate(np.where(first, ends - sizes[order], 0))
                offsets = np.empty(len(sizes), np.int64)
                offsets[order] = ends - sizes[order] - base
                yield pd.DataFrame({"block": [row.block], "numbers": [numbers], "offsets": [offsets]})

    best = elites.groupBy("block").agg(F.collect_list("elite").alias("elites"))
    laid = lengths.join(best, "block").mapInPandas(
        lay_out, "block long, numbers array<int>, offsets array<long>"
    )
    return (
        problems.join(laid, "block")
        .select("block", F.inline(F.arrays_zip("items", "numbers", "offsets")))
        .select(
            "items.*",
            (F.col("block") * F.lit(1 << 24) + F.col("numbers")).alias("sequence_id"),
            F.col("offsets").alias("offset"),
        )
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenises ``documents`` and packs them into sequences of at most ``capacity`` tokens."""
    pieces = tokenised_pieces(documents, tokenizer_file, id_column, text_column, capacity)
    return pack_pieces(stored(pieces, "packing-pieces"), capacity)


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens, one row per piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, sf_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
