"""Conversation repair, prefix trees and sharding against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from longpanel.llm import conversation_repair as cr
from longpanel.llm.prefix_tree import prefix_tree
from longpanel.llm.sharding import deal, write_shards

TURNS = "conv_id long, turn long, role string, text string, audit string"


def _allowed(initials: str) -> bool:
    pairs = initials.removeprefix("s") if initials != "s" else "?"
    return pairs == "ua" * (len(pairs) // 2) and (pairs != "" or initials == "")


def _all_repairs(initials, faults):
    """Every audit with at most one insert before each turn and at the end, with its cost."""
    for inserts in product(("", "u", "a"), repeat=len(initials) + 1):
        for edits in product("Kua-", repeat=len(initials)):
            cost, audit, left = 0, "", ""
            for i in range(len(initials) + 1):
                if inserts[i]:
                    cost, audit, left = cost + 5, audit + "I", left + inserts[i]
                if i == len(initials):
                    break
                if edits[i] == "-":
                    cost, audit = cost + 2, audit + "D"
                elif faults[i] in ("blank", "duplicate"):
                    break
                else:
                    cost += 5 * (faults[i] == "truncated") + (edits[i] != "K")
                    audit += "K" if edits[i] == "K" else "R"
                    left += initials[i] if edits[i] == "K" else edits[i]
            else:
                continue
            if i == len(initials) and _allowed(left):
                yield cost, audit


def test_edits_are_the_cheapest_and_first():
    draw = random.Random(1)
    for _ in range(60):
        size = draw.randint(0, 4)
        initials = tuple(draw.choice(["s", "u", "a", "x"]) for _ in range(size))
        faults = tuple(draw.choice(["", "", "blank", "duplicate", "truncated"]) for _ in range(size))
        assert cr.cheapest_edits(initials, faults) == min(_all_repairs(initials, faults)), (initials, faults)


def test_inserts_when_they_are_cheap(monkeypatch):
    monkeypatch.setattr(cr, "INSERT", 1)
    cr.cheapest_edits.cache_clear()
    assert cr.cheapest_edits(("s", "u"), ("", "")) == (1, "KKI")
    assert cr.cheapest_edits(("u", "a", "u", "u"), ("",) * 4) == (1, "KKKR")
    assert cr.cheapest_edits(("a",), ("",)) == (1, "IK")
    cr.cheapest_edits.cache_clear()


def test_repaired_conversations(spark):
    # Made-up turns: out of order, repeated, blank, broken off, null, and an unlisted extra column.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello.", "x"), (1, 3, "assistant", "Yes", "x"),
        (1, 4, "user", "Why?", "x"), (1, 5, "assistant", "So.", "x"),
        (2, 1, "user", "One.", "x"), (2, 1, "user", "One.", "x"), (2, 2, "user", "Two.", "x"), (2, None, None, None, "x"),
        (3, None, "user", " \t\n", "x"),
        (None, 1, "user", "A.", "x"), (None, 2, "assistant", "B.", "x"),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(1,), (4,)], "conv_id long")
    found = {row.conv_id: row for row in cr.repair_conversations(turns, ids).collect()}
    assert found.keys() == {1, 2, 3, 4, None}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 0, 0, 1, 0)
    assert (one.cost, one.audit) == (4, "KDDKK")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")]
    assert (found[2].blank, found[2].duplicate, found[2].illegal, found[2].audit) == (1, 1, 3, "DKDR")
    assert [t.role for t in found[2].turns] == ["user", "assistant"]
    assert (found[3].gaps, found[3].audit, found[3].turns) == (0, "D", [])
    assert (found[4].cost, found[4].audit, found[4].turns) == (0, "", [])
    assert found[None].audit == "KK"
    assert cr.repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation_is_repaired(spark):
    # Made up: 3,000 turns of one conversation, every tenth with the wrong role.
    turns = spark.range(3000).select(
        F.lit("c").alias("conv_id"), F.col("id").alias("turn"),
        F.expr("if((id % 2 = 0) != (id % 10 = 3), 'user', 'assistant')").alias("role"),
        F.concat("id", F.lit(".")).alias("text"),
    )
    row = cr.repair_conversations(turns).first()
    assert row.cost == 300 and Counter(row.audit) == {"K": 2700, "R": 300} and len(row.turns) == 3000


def tree_by_hand(conversations: dict[int, list[tuple[str, str]]]):
    """Every prefix with its figures, from lists of turns."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    found = set()
    for prefix, convs in members.items():
        below = [other for other in members if other[: len(prefix)] == prefix]
        children = [other for other in below if len(other) == len(prefix) + 1]
        leaves = sum(not any(o[: len(b)] == b and len(o) > len(b) for o in below) for b in below)
        saved = sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below if b)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        found.add((min(convs), len(prefix), parent, len(convs), len(children), leaves, saved, sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("block_turns", [7, 60, 100_000])
def test_prefix_tree(spark, block_turns):
    draw = random.Random(5)
    said = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("", ""), ("user", "d e f")]
    conversations = {c: draw.choices(said, [9, 2, 2, 1, 1], k=draw.randint(0, 5)) for c in range(1, 90)}
    conversations |= {c: [said[0]] * 3 for c in range(200, 260)}  # one large group of copies
    rows = [
        (c, d if d else None, role or None, text or None, "x") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)
    ]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(row) for row in prefix_tree(turns, ids, block_turns=block_turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == tree_by_hand(conversations)


def test_prefix_tree_of_little(spark):
    turns = spark.createDataFrame([(None, 1, "user", "a", "x")], TURNS)
    assert prefix_tree(turns).count() == 0
    ids = spark.createDataFrame([(3,), (1,)], "conv_id long")
    assert [tuple(r) for r in prefix_tree(turns, ids).collect()] == list(tree_by_hand({3: [], 1: []}))


def test_shards(spark):
    odd = [(None, "n"), (None, "n"), (7, "a"), (7, "a"), (7, None)]
    rows = spark.range(20_000).select("id", F.lit("x").alias("shard")).union(spark.createDataFrame(odd, "id long, shard string"))
    dealt = deal(rows.withColumnRenamed("shard", "range"), ["id"], 24, ranges=8)
    found = dealt.collect()
    assert len(found) == 20_005 and dealt.columns == ["id", "range", "shard", "slot", "grown_shard"]
    slots, home = defaultdict(list), defaultdict(set)
    for row in found:
        slots[row.shard].append(row.slot)
        home[row.id].add((row.shard, row.grown_shard))
    assert all(len(places) == 1 for places in home.values())
    assert slots.keys() == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.2 * 20_000 / 24
    moved = [row for row in found if row.shard != row.grown_shard]
    assert {row.grown_shard for row in moved} == {24} and 0.8 < len(moved) * 25 / 20_000 < 1.2
    # With one shard more, rows are where they were said to go; with one shard, all are in it.
    grown = {row.id: row.shard for row in deal(rows, ["id"], 25).collect()}
    assert all(grown[row.id] == row.grown_shard for row in found)
    assert {row.shard for row in deal(rows, ["id"], 1).collect()} == {0}
    assert deal(rows.limit(0), ["id"], 24).count() == 0


def test_many_shards_are_filled_evenly(spark):
    counts = deal(spark.range(50_000), ["id"], 1000).groupBy("shard").count().collect()
    assert len(counts) == 1000 and max(row["count"] for row in counts) < 100


def test_written_shards(spark, tmp_path):
    rows = spark.range(500).select("id", F.concat(F.lit("text "), "id").alias("text"))
    write_shards(rows, ["id"], 5, str(tmp_path / "shards"), files_per_shard=2)
    back = {row.id: (row.text, row.shard) for row in spark.read.parquet(str(tmp_path / "shards")).collect()}
    assert back == {row.id: (row.text, row.shard) for row in deal(rows, ["id"], 5).collect()}
