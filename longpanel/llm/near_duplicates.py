"""Groups near-duplicate documents.

Documents are linked when their sets of word shingles are similar enough, and a group is all
that links connect.  Copies with equal sets become one class first.  Similar classes are found
by a chosen-path join: each of several independent trees sends a class to the node named by
its smallest shingle under the tree's next hash function; nodes with many members branch again
by the next function, and nodes with few are compared exhaustively by sketch.  The candidates
form clusters, and within those the full sets decide.

A crowded node has a leader, its member with the smallest id.  Members close to the leader branch
no further, so a large group of near copies leaves a tree early.  No link gets lost: one minus the
similarity is a distance, so whatever is similar to such a member is still fairly near the leader,
and all members fairly near the leader join its cluster.

A cluster too large for one task is cut into blocks, and every pair of blocks is a task of its
own, so no link is lost and no task grows with the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.llm.components import connected
from longpanel.llm.shared import stored
from longpanel.sources.tables import read_table

TREES = 12
DEPTH = 6

#: Members from which on a node branches again.
NODE_MEMBERS = 100

#: How far below the wanted similarity the estimate from a sketch may lie.
SKETCH_MARGIN = 0.2

#: How similar a member of a crowded node must be to the node's leader to branch no further.
LEADER_LIKENESS = 0.7

#: Shingles that one block of a cluster may hold.
BLOCK_SHINGLES = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, width: int) -> np.ndarray:
    """Hashes of the distinct runs of ``width`` words, in rising order.

    Words are lower-cased in A-Z and separated by ASCII white space.  A text with fewer words is
    one shingle, a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = (rolled ^ (rolled >> np.uint64(31))) * _MIX + codes[i : i + len(rolled)]
    return np.unique(rolled ^ (rolled >> np.uint64(32)))


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    draw = rng.integers(0, 1 << 63, (2, TREES * DEPTH), np.uint64)
    return draw[0] << np.uint64(1) | np.uint64(1), draw[1]


def smallest_hashes(found: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of every hash function over a set, in 32 bits."""
    factor, shift = functions
    low = np.full(len(factor), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        part = found[start : start + 4096, None] * factor + shift
        np.minimum(low, part.min(axis=0), out=low)
    return (low >> np.uint64(32)).astype("<u4")


def sketched(documents: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """Each document's set size, the digest of its set, and its smallest hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        functions = _hash_functions()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                found = shingles(text, width)
                if len(found):
                    low = smallest_hashes(found, functions)
                    digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, len(found), digest, low.tobytes(), low.astype(np.uint8).tobytes()))
                else:
                    rows.append((doc_id, 0, None, None, None))
            table = pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "path", "sketch"])
            yield table.astype({"id": "Int64"})

    source = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    return source.mapInPandas(run, "id long, n_shingles long, digest binary, path binary, sketch binary")


def _likeness(sketch: pd.Series, other: pd.Series) -> pd.Series:
    """The similarity of two sets as their sketches tell it."""
    one, two = (np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1) for column in (sketch, other))
    return pd.Series((one == two).mean(axis=1))


def similar_in_node(sketches: list[bytes], least: float) -> list[tuple[int, int]]:
    """Compares all members of a node and returns links that connect the similar ones."""
    table = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    links, waiting = [], set(range(len(sketches)))
    while waiting:
        reached = [waiting.pop()]
        for one in reached:
            rest = np.fromiter(waiting, int, len(waiting))
            near = rest[(table[rest] == table[one]).mean(axis=1) >= least] if len(rest) else rest
            links += [(one, other) for other in near.tolist()]
            reached += near.tolist()
            waiting.difference_update(near.tolist())
    return links


def candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``-``b`` that connect all classes which may be similar.

    ``classes`` is a stored table with the columns ``id``, ``path`` and ``sketch``.
    """
    least = similarity - SKETCH_MARGIN
    likeness = F.pandas_udf(_likeness, "double")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (ids[one], ids[other])
                for ids, sketches in zip(batch["ids"], batch["sketches"], strict=True)
                for one, other in similar_in_node(list(sketches), least)
            ]
            yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    trees = F.array(
        *[
            F.struct(F.lit(tree).alias("tree"), F.substring("path", 4 * DEPTH * tree + 1, 4 * DEPTH).alias("path"))
            for tree in range(TREES)
        ]
    )
    members = classes.select("id", "sketch", F.explode(trees).alias("at")).select("id", "sketch", "at.*")
    links = classes.sparkSession.createDataFrame([], "a long, b long")
    for depth in range(1, DEPTH + 1):
        # A node is named by the smallest hashes on the way to it.
        members = members.withColumn("node", F.xxhash64("tree", F.substring("path", 1, 4 * depth)))
        sizes = members.groupBy("node").agg(F.count("*").alias("n"), F.min(F.struct("id", "sketch")).alias("leader"))
        crowded = stored(sizes.where(F.col("n") > NODE_MEMBERS).select("node", "leader"), "nodes")
        small = (
            members.join(crowded, "node", "left_anti")
            .groupBy("node")
            .agg(F.collect_list("id").alias("ids"), F.collect_list("sketch").alias("sketches"))
            .where(F.size("ids") > 1)
            .select("ids", "sketches")
        )
        links = links.union(small.mapInPandas(compare, "a long, b long"))
        if crowded.isEmpty():
            return links
        led = members.join(crowded, "node").withColumn("likeness", likeness("sketch", "leader.sketch"))
        led = stored(led.select("id", "sketch", "tree", "path", "likeness", F.col("leader.id").alias("first")), "led")
        # Members that still share a node after the last branching go to one cluster unseen.
        loose = LEADER_LIKENESS - (1 - similarity) - SKETCH_MARGIN if depth < DEPTH else 0
        links = links.union(led.where(F.col("likeness") >= loose).select("id", "first"))
        members = led.where(F.col("likeness") < LEADER_LIKENESS).drop("likeness", "first")
    return links


def linked_sets(sets: list[np.ndarray], blocks: np.ndarray, similarity_pct: int) -> list[tuple[int, int]]:
    """Links that connect the similar sets, by exact comparison.

    With two kinds of ``blocks`` only pairs from different ones are compared.
    """
    sizes = np.array([len(found) for found in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    group = np.arange(len(sets))
    across = blocks.min() != blocks.max()
    links = []
    inside = np.zeros(int(flat.max()) + 1, bool)
    for one in range(len(sets)):
        own = flat[starts[one] : starts[one] + sizes[one]]
        inside[own] = True
        shared = np.add.reduceat(inside[flat], starts, dtype=np.int64)
        inside[own] = False
        near = 100 * shared >= similarity_pct * (sizes[one] + sizes - shared)
        if across:
            near &= blocks != blocks[one]
        for other in np.flatnonzero(near & (group != group[one])).tolist():
            if group[other] != group[one]:
                links.append((one, other))
                group[group == group[other]] = group[one]
    return links


def confirmed_links(
    documents: DataFrame, clusters: DataFrame, id_column: str, text_column: str, width: int, similarity_pct: int
) -> DataFrame:
    """Links ``a``-``b`` between classes of one cluster whose full sets are similar enough.

    ``clusters`` has the columns ``id``, ``n_shingles`` and ``root``.
    """
    totals = clusters.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = clusters.join(totals, "root").select("id", "root", block.alias("block"), "blocks")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pairs = (
        dealt.join(texts.where("text is not null"), "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "text", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles(text, width) for text in group["text"]]
        ids = group["id"].tolist()
        found = linked_sets(sets, group["block"].to_numpy(), similarity_pct)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"]).astype("int64")

    return pairs.groupBy("root", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    similarity_pct: int = 80,
) -> DataFrame:
    """Returns ``id_column``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id that links reach, and the document with that id is kept.
    Documents without words are linked with nothing.  Rows with a null id take no part: their
    component is null and they are kept.  Rows that repeat an id count as one document.
    """
    sketches = stored(sketched(documents, id_column, text_column, width), "sketches")
    named = sketches.where("id is not null and digest is not null")
    first = F.min(F.struct("id", "n_shingles", "path", "sketch")).alias("first")
    classes = stored(named.groupBy("digest").agg(first).select("digest", "first.*"), "classes")

    clusters = connected(candidate_links(classes, similarity_pct / 100))
    members = classes.select("id", "n_shingles").join(clusters, F.col("id") == F.col("member"))
    roots = connected(
        confirmed_links(documents, members.drop("member"), id_column, text_column, width, similarity_pct)
    )
    groups = (
        classes.select("digest", F.col("id").alias("class_id"))
        .join(roots, F.col("class_id") == F.col("member"), "left")
        .select("digest", F.coalesce("root", "class_id").alias("component"))
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sketches.select("id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by runs of four words."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=4)
