"""Encodes text to byte-level BPE tokens and decodes them again.

The rank file of a byte-level vocabulary is serialised as a sentencepiece BPE model: each byte
becomes one printable character, each piece scores its negative rank, and normalisation is
switched off.  Texts are cut into pre-tokens by the vocabulary's split pattern, which the model
then encodes one by one; decoding maps each id back to its bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.llm.shared import Memo
from longpanel.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Runs between white space.  The split pattern never crosses their ends, so they can be
#: split and encoded one at a time and remembered.
_RUNS = r" ?\S+|\s+(?!\S)|\s+"

#: Distinct runs whose tokens a worker remembers, at about 200 bytes each.
REMEMBERED_RUNS = 300_000

#: Texts that a worker encodes at a time.
TEXTS_AT_A_TIME = 250

#: Bytes are written as the characters from here on, which sentencepiece leaves alone.
_FIRST_CHARACTER = 0x4E00


def read_ranks(rank_file: str) -> list[bytes]:
    """The tokens of a rank file in order of rank; ranks must run from 0 without gaps."""
    with open(rank_file, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [tokens[rank] for rank in range(len(tokens))]


def _mapped(token: bytes) -> str:
    return "".join(chr(_FIRST_CHARACTER + byte) for byte in token)


def _field(number: int, payload: bytes) -> bytes:
    """A length-delimited protocol buffer field."""
    size, out = len(payload), bytearray([number << 3 | 2])
    while size > 127:
        out.append(size & 127 | 128)
        size >>= 7
    out.append(size)
    return bytes(out) + payload


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks of ``tokens``."""
    normal, unknown = b"\x18\x01", b"\x18\x02"
    pieces = [
        _field(1, _field(1, _mapped(token).encode()) + b"\x15" + struct.pack("<f", -rank) + normal)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + b"\x15" + struct.pack("<f", 0.0) + unknown))
    trainer = _field(2, b"\x18\x02")  # model_type: BPE
    # identity; no dummy prefix, no removal of extra blanks, no escaping of blanks
    normalizer = _field(3, _field(1, b"identity") + b"\x18\x00\x20\x00\x28\x00")
    return b"".join(pieces) + trainer + normalizer


@lru_cache(maxsize=2)
def _encoder(rank_file: str):
    """The pattern that finds runs, and the memo of each run's packed token ids."""
    import regex
    import sentencepiece

    tokens = read_ranks(rank_file)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
    split = regex.compile(SPLIT_PATTERN).findall
    mapping = {byte: _FIRST_CHARACTER + byte for byte in range(256)}

    def encode(runs: list[str]) -> Iterator[bytes]:
        words = [[word.encode() for word in split(run)] for run in runs]
        # A pre-token that is itself in the vocabulary is that one token.
        rare = list({w for run in words for w in run if w not in ranks})
        found = model.encode([w.decode("latin-1").translate(mapping) for w in rare], num_threads=1)
        ids = dict(zip(rare, found, strict=True))
        for run in words:
            flat = chain.from_iterable([ranks[w]] if w in ranks else ids[w] for w in run)
            yield np.fromiter(flat, "<i4").tobytes()

    return regex.compile(_RUNS).findall, Memo(encode, limit=REMEMBERED_RUNS)


def encode_texts(texts: list[str], rank_file: str) -> list[np.ndarray]:
    """Token ids of each text."""
    runs_of, memo = _encoder(rank_file)
    split = [runs_of(text) for text in texts]
    known = memo.learn(chain.from_iterable(split))
    return [np.frombuffer(b"".join(map(known.__getitem__, runs)), "<i4") for runs in split]


@lru_cache(maxsize=2)
def _tokens(rank_file: str) -> list[bytes]:
    return read_ranks(rank_file)


def decode_ids(ids, rank_file: str) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(_tokens(rank_file).__getitem__, np.asarray(ids).tolist()))


def encode(
    documents: DataFrame,
    rank_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Returns ``id_column`` and ``ids``, the token ids of the whole text.

    With ``decode``, the column ``decoded`` holds the bytes that those ids stand for.  A null or
    empty text has no tokens.  Rows without an id and repeated rows are kept.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_A_TIME):
                some = batch.iloc[start : start + TEXTS_AT_A_TIME]
                ids = encode_texts(some["text"].tolist(), rank_file)
                table = pd.DataFrame({"key": some["key"].array, "ids": ids})
                if decode:
                    table["decoded"] = [decode_ids(found, rank_file) for found in ids]
                yield table

    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(
        F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    schema = f"key {kind}, ids array<int>" + (", decoded binary" if decode else "")
    return source.mapInPandas(run, schema).withColumnRenamed("key", id_column)


def decoded(ids: F.Column, rank_file: str) -> F.Column:
    """The bytes that a column of token ids stands for; null ids give null."""

    @F.pandas_udf("binary")
    def run(batch: pd.Series) -> pd.Series:
        return batch.map(lambda ids: None if ids is None else decode_ids(ids, rank_file))

    return run(ids)


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes and decodes every document and returns the digests of both results."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode(read_table(spark, sf_dir, "documents"), rank_file, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
