"""Finds the nearest vectors by largest inner product.

Vectors are dealt into lists around centroids, and a query scans the lists closest to it.
Within a list the vectors are rotated at random and read in blocks of columns.  After each block
the distance so far estimates the whole distance, and a hypothesis test abandons a candidate as
soon as it is almost surely farther than a bound.  The bound is the distance at which a sample
of the same lists already holds enough neighbours.  Survivors are scored on the original
vectors.

Lists are cut into chunks and queries into blocks, so a list that holds a large share of all
vectors is scanned by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longpanel.llm.shared import stored
from longpanel.sources.tables import read_table

#: Vectors from which centroids and bounds are learned, at about this number.
SAMPLE_VECTORS = 20_000
LIST_VECTORS = 1000
MAX_LISTS = 256
CHUNK_VECTORS = 4096
BLOCK_QUERIES = 2048
BLOCK_COLUMNS = 16

#: Strictness of the test; larger values abandon fewer candidates wrongly.
CERTAINTY = 2.1


@dataclass(frozen=True)
class Lists:
    """Centroids, a random rotation, and a sample of vectors with the list of each."""

    centroids: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray
    sample_lists: np.ndarray

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each vector, by distance to the centroids."""
        near = vectors @ self.centroids.T - (self.centroids**2).sum(axis=1) / 2
        return near.argmax(axis=1)

    def probed(self, query: np.ndarray, k: int, share: float) -> tuple[np.ndarray, float]:
        """The lists to scan, and a score that ``k`` neighbours in them reach at least.

        More lists than ``share`` are scanned where they hold too few vectors of the sample.
        """
        order = np.argsort(-(self.centroids @ query), kind="stable")
        held = np.cumsum(np.bincount(self.sample_lists, minlength=len(order))[order])
        number = max(int(np.ceil(share * len(order))), int(np.searchsorted(held, k + 1)) + 1)
        lists = order[:number]
        scores = self.sample[np.isin(self.sample_lists, lists)] @ query
        # One more than k, as the query itself may be in the sample.
        bound = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
        return lists, float(bound)


def learn_lists(sample: np.ndarray, lists: int) -> Lists:
    """Places centroids by k-means on a sample."""
    rng = np.random.default_rng(17)
    centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    found = Lists(centroids, rotation, sample, np.zeros(len(sample), int))
    for _ in range(10):
        near = found.nearest(sample)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, sample)
        held = np.bincount(near, minlength=len(centroids))[:, None]
        centroids = np.where(held > 0, sums / np.maximum(held, 1), centroids)
        found = Lists(centroids, rotation, sample, near)
    return Lists(centroids, rotation, sample, found.nearest(sample))


def surviving(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector that no test abandons; both are rotated alike."""
    width = vectors.shape[1]
    sizes = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    # A score above the bound means a squared distance below this; the rest allows for rounding.
    radius = np.maximum(sizes - 2 * bounds[:, None], 0)
    slack = 1e-9 * sizes
    left = np.arange(len(vectors))
    apart = np.zeros(radius.shape)
    for start in range(0, width, BLOCK_COLUMNS):
        end = min(start + BLOCK_COLUMNS, width)
        a, b = queries[:, start:end], vectors[left, start:end]
        apart += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
        wide = (1 + CERTAINTY / np.sqrt(end)) ** 2 if end < width else 1.0
        alive = apart * (width / end) <= wide * radius + slack
        # Vectors that every query has abandoned are read no further.
        some = alive.any(axis=0)
        left, apart, radius, slack = left[some], apart[:, some], radius[:, some], slack[:, some]
        apart[~alive[:, some]] = np.inf
    query, vector = np.nonzero(np.isfinite(apart))
    return query, left[vector]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of all rows but null, zero or partly null or non-finite vectors."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where("id is not null").where(finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 20,
    share: float = 0.85,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows with the query's own id are no candidates, and ties go to the smaller id.  ``share`` is
    the part of all lists that a query scans: vectors without clusters need most of them, others
    far less.  Unusable vectors take no part, nor do those whose length isn't the usual one.
    """
    vectors = usable(vectors, id_column, vector_column)
    queries = usable(queries, id_column, vector_column)
    found = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    output = "query_id long, vec_id long, score double"
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, total = found.width, found["count"]
    vectors, queries = (rows.where(F.size("vector") == width) for rows in (vectors, queries))
    part = min(1.0, SAMPLE_VECTORS / total)
    sample = (vectors.sample(part, seed=13) if part < 1 else vectors).select("vector").collect()
    lists = learn_lists(np.array([row.vector for row in sample]), min(MAX_LISTS, max(1, total // LIST_VECTORS)))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=lists.nearest(np.stack(batch["vector"])))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = [lists.probed(query, k, share) for query in batch["vector"]]
            yield batch.assign(lists=[c[0] for c in chosen], bound=[c[1] for c in chosen])

    index = stored(vectors.mapInPandas(assign, "id long, vector array<double>, list int"), "vector-lists")
    asked = stored(
        queries.mapInPandas(probe, "id long, vector array<double>, lists array<int>, bound double"), "queries"
    )
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    # At most MAX_LISTS rows.
    chunks = index.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_VECTORS).cast("int").alias("chunks"))
    every = lambda number: F.explode(F.sequence(F.lit(0), number - 1))
    candidates = (
        index.join(F.broadcast(chunks), "list")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
        .withColumn("block", every(F.lit(blocks)))
    )
    searching = (
        asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .withColumn("list", F.explode("lists"))
        .join(F.broadcast(chunks), "list")
        .withColumn("chunk", every(F.col("chunks")))
        .select("list", "chunk", "block", "id", "vector", "bound")
    )

    def scan(near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        tables = []
        if len(near) and len(asking):
            own = np.stack(near["vector"])
            turned, ids = own @ lists.rotation, near["id"].to_numpy()
            for start in range(0, len(asking), 256):
                some = asking.iloc[start : start + 256]
                wanted = np.stack(some["vector"])
                query, vector = surviving(wanted @ lists.rotation, some["bound"].to_numpy(), turned)
                tables.append(
                    pd.DataFrame(
                        {
                            "query_id": some["id"].to_numpy()[query],
                            "vec_id": ids[vector],
                            "score": np.einsum("ij,ij->i", wanted[query], own[vector]),
                        }
                    )
                )
        if not tables:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        table = pd.concat(tables)
        table = table[table["query_id"] != table["vec_id"]]
        table = table.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return table.groupby("query_id").head(k)

    place = ["list", "chunk", "block"]
    scores = candidates.groupBy(place).cogroup(searching.groupBy(place)).applyInPandas(scan, output)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scores.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
