"""Small helpers that several text operators use."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longpanel.sources.storage import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a new folder on the cluster's shared storage and reads it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc32_of_id(column: str) -> Column:
    """CRC-32 of an id written as decimal text, the rule that deals rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Memo:
    """Remembers results per distinct key inside one Python worker.

    ``compute`` gets a list of new keys and returns their values in order.  When more than
    ``limit`` keys are held, the memo starts afresh, which bounds its memory and changes no
    result.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 1_500_000):
        self.known: dict = {}
        self.compute = compute
        self.limit = limit

    def learn(self, keys: Iterable) -> dict:
        """The values of all known keys, which include every one of ``keys``."""
        if len(self.known) > self.limit:
            self.known.clear()
        new = list(set(keys).difference(self.known))
        if new:
            self.known.update(zip(new, self.compute(new), strict=True))
        return self.known


class RepeatMemo(Memo):
    """Remembers only keys that more than one call of ``learn`` asked for.

    Most distinct words of a corpus are rare, so this takes far less memory.  A key's first call
    is noted by its hash alone; a clash only means that a key is remembered early.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 1_500_000):
        super().__init__(compute, limit)
        self.asked = bytearray(1 << 23)
        self.first_asked: list = []

    def learn(self, keys: Iterable) -> dict:
        for key in self.first_asked:
            self.known.pop(key, None)
        self.first_asked = []
        if len(self.known) > self.limit:
            self.known.clear()
        new = list(set(keys).difference(self.known))
        if new:
            self.known.update(zip(new, self.compute(new), strict=True))
        for key in new:
            place = hash(key) % len(self.asked)
            if not self.asked[place]:
                self.asked[place] = 1
                self.first_asked.append(key)
        return self.known
