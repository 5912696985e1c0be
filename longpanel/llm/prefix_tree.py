"""Finds what conversations have in common from their first turn on.

Conversations are sorted by their turns, so those that begin alike stand side by side.  The number
of turns that neighbours share gives all members of a prefix: from any conversation with it, they
reach left and right as long as neighbours share at least as many turns.  A sparse table holds the
smallest number over every run of 1, 2, 4, 8 ... neighbours, and each prefix searches both ends
in it by halving, on its own.

The sorted conversations are cut into blocks that are searched side by side.  A prefix that
reaches over the edge of its block gives one part in each block, and the parts are added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longpanel.llm.shared import stored

#: About how many turns are searched in one task.
BLOCK_TURNS = 200_000

#: Characters of a turn's fingerprint.  A path is the fingerprints of all turns in a row.
TURN = 32

WORD = r"[^\x20\x09-\x0D]+"

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = (
    "key string, parent_key string, block int, depth long, conv_id long, parent_conv_id long, "
    + ", ".join(f"{name} long" for name in _SUMS)
    + ", ends string"
)


def _shared_turns(one: str | None, other: str | None) -> int:
    """How many turns two paths share; -1 without a neighbour."""
    if one is None or other is None:
        return -1
    most = min(len(one), len(other)) // TURN
    if one[: most * TURN] == other[: most * TURN]:
        return most
    return next(n for n in range(most) if one[n * TURN : (n + 1) * TURN] != other[n * TURN : (n + 1) * TURN])


def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """The smallest value of each run of 1, 2, 4, 8 ... values, by where the run starts."""
    table = [values]
    while len(table[-1]) > 1 << len(table) - 1:
        last, half = table[-1], 1 << len(table) - 1
        table.append(np.minimum(last[:-half], last[half:]))
    return table


def _extents(shared: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last conversation that share ``depth`` turns with the one ``at`` a place."""
    first, last = at.copy(), at.copy()
    for level in range(len(shared) - 1, -1, -1):
        least, run = shared[level], 1 << level
        if not len(least):
            continue
        fits = last < len(least)
        fits &= least[np.minimum(last, len(least) - 1)] >= depth
        last[fits] += run
        fits = first >= run
        fits &= least[np.clip(first - run, 0, len(least) - 1)] >= depth
        first[fits] -= run
    return first, last


def _least(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest value from ``first`` to ``last``, from two runs that cover them."""
    level = np.frexp(last - first + 1)[1] - 1
    found = np.empty(len(first), dtype=np.int64)
    for k in np.unique(level):
        of = level == k
        found[of] = np.minimum(table[k][first[of]], table[k][last[of] - (1 << k) + 1])
    return found


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def search_block(rows: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """All prefixes of the conversations of a block.

    ``edges`` holds the paths just ``before`` and ``after`` the block.  Prefixes that they share
    get a ``key``, and their ``ends`` are the ids themselves instead of a checksum.
    """
    rows = rows.sort_values(["path", "id"])
    paths, ids = rows["path"].tolist(), rows["id"].to_numpy(np.int64)
    before, after = edges["before"].iloc[0], edges["after"].iloc[0]
    n = len(paths)
    size = np.array([len(path) // TURN for path in paths])
    # shared[i] is what conversation i shares with the one before it.
    shared = np.array([_shared_turns(a, b) for a, b in zip([before, *paths], [*paths, after])])

    # Every prefix of every conversation, the empty one included, searches its members.
    start = _running(size + 1)
    at = np.repeat(np.arange(n), size + 1)
    depth = np.arange(start[-1]) - start[at]
    first, last = _extents(_sparse_table(shared[1:n]), at, depth)
    node = np.flatnonzero(first == at)  # one for each distinct prefix
    parent = np.where(depth[node] > 0, start[first[node - 1]] + depth[node] - 1, -1)

    from_before = (first == 0) & (depth <= shared[0])
    is_open = from_before | ((last == n - 1) & (depth <= shared[n]))
    begun = node[(depth[node] > 0) & ~from_before[node]]
    children = np.bincount(start[first[begun - 1]] + depth[begun] - 1, minlength=start[-1])

    # Words of all members' turns from the prefix's last one on, less those of distinct prefixes.
    words = _running(np.concatenate([np.asarray(w, dtype=np.int64) for w in rows["words"]]))
    said = _running(size)

    def up_to(conversation, turns):
        return words[said[conversation] + turns] - words[said[conversation]]

    everyone = np.arange(n)
    new = _running(up_to(everyone, size) - up_to(everyone, np.maximum(shared[:n], 0)))
    leaves = _running(shared[1:] < size)
    low, high, deep = first[node], last[node], depth[node]
    above = np.maximum(deep - 1, 0)
    spoken = words[said[high + 1]] - words[said[low]] - (high - low + 1) * up_to(low, above)
    distinct = up_to(low, size[low]) - up_to(low, np.maximum(above, shared[low])) + new[high + 1] - new[low + 1]

    # Conversations that end with a prefix come first among its members.
    copies = _extents(_sparse_table(np.where(size[1:] == size[:-1], shared[1:n], -1)), everyone, size)[1]
    ends = [
        ",".join(map(str, ids[a : copies[a] + 1])) if size[a] == d else "" for a, d in zip(low.tolist(), deep.tolist())
    ]
    smallest = _least(_sparse_table(ids), first, last)

    def key(of: int) -> str:
        return md5(paths[at[of]][: depth[of] * TURN].encode()).hexdigest()

    opened = is_open[node]
    open_parent = (parent >= 0) & is_open[parent]
    return pd.DataFrame(
        {
            "key": [key(k) if o else None for k, o in zip(node, opened)],
            "parent_key": [key(k) if o else None for k, o in zip(parent, open_parent)],
            "block": rows["block"].iloc[0],
            "depth": deep,
            "conv_id": smallest[node],
            "parent_conv_id": pd.array(smallest[parent], dtype="Int64").copy() if n else [],
            "n_convs": high - low + 1,
            "n_children": children[node],
            "n_leaves": leaves[high + 1] - leaves[low],
            "saved_tokens": spoken - distinct,
            "ends": [text if o else sha256(text.encode()).hexdigest() for text, o in zip(ends, opened)],
        }
    ).assign(parent_conv_id=lambda found: found["parent_conv_id"].mask(parent < 0))


def _added_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up the parts of each prefix, which come in a row and in the order of the blocks."""
    node, digest = None, None

    def finished() -> pd.DataFrame:
        return pd.DataFrame([node | {"ends": digest.hexdigest()}]).astype({"parent_conv_id": "Int64"})

    for batch in batches:
        for part in batch.astype(object).to_dict("records"):
            if node is None or part["key"] != node["key"]:
                if node is not None:
                    yield finished()
                node, digest = part | {"parent_conv_id": None}, sha256(part["ends"].encode())
                any_ends = bool(part["ends"])
                continue
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for name in _SUMS:
                node[name] += part[name]
            if part["ends"]:
                digest.update(("," if any_ends else "").encode() + part["ends"].encode())
                any_ends = True
    if node is not None:
        yield finished()


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    * ``conv_id`` is the smallest id of its members, the conversations that begin with it, and
      ``parent_conv_id`` that of the sequence without its last turn.  ``depth`` counts its turns.
    * ``n_convs`` counts members, ``n_children`` the sequences with one more turn, and
      ``n_leaves`` the sequences that begin with it and that no conversation continues.
    * ``saved_tokens`` are the words that need not be read again if each sequence that begins with
      it is read once instead of once for each member.
    * ``ends_sha256`` is a checksum of the members that end with it, as ascending ids with commas.

    Turns are taken by number, null first; turns with one number by role and fingerprint.  A null
    role or text counts as empty.  Ids must be whole numbers; rows without one are left out.  Ids
    listed in ``conversations`` that have no turns are members of the empty sequence.  Without any
    conversation there are no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    said = F.struct(
        F.col(turn_column).alias("turn"),
        role.alias("role"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("print"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    rows = turns.select(F.col(id_column).cast("long").alias("id"), said.alias("said"))
    if conversations is not None:
        nothing = F.lit(None).cast(rows.schema["said"].dataType)
        rows = rows.union(conversations.select(F.col(id_column).cast("long"), nothing))
    whole = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = stored(
        whole.select("id", F.array_join("said.print", "").alias("path"), F.col("said.words").alias("words")), "paths"
    )
    blocks = (paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0) // block_turns + 1
    # The id keeps equal conversations apart, so a crowd of copies is cut into blocks as well.
    ordered = stored(
        paths.repartitionByRange(blocks, "path", "id").withColumn("block", F.spark_partition_id()), "ordered-paths"
    )
    # One row for each block.
    by_block = Window.orderBy("block")
    edges = (
        ordered.groupBy("block")
        .agg(F.min("path").alias("low"), F.max("path").alias("high"))
        .select("block", F.lag("high").over(by_block).alias("before"), F.lead("low").over(by_block).alias("after"))
    )

    nodes = stored(
        ordered.groupBy("block").cogroup(edges.groupBy("block")).applyInPandas(search_block, _NODES), "prefixes"
    )
    parts = nodes.where("key is not null").repartition("key").sortWithinPartitions("key", "block")
    opened = stored(parts.mapInPandas(_added_up, _NODES), "open-prefixes")
    found = nodes.where("key is null").union(opened)
    # Only children of prefixes that reach over an edge still lack their parent's id.
    parents = opened.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    late = found.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, F.col("ends").alias("ends_sha256")]
    return found.where("parent_key is null").select(*columns).union(late.select(*columns))
