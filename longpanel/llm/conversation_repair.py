"""Repairs the structure of conversations with the fewest and cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Each turn is kept (K), given another role (R) or deleted (D), and empty turns can
be inserted (I).  The letters of the edits in order are the audit of the repair.

Every way through a conversation has one whole number as its weight.  The high digits hold the
cost.  The low digits hold the letters, each at the place of its edit, and zeros after the last
one.  So the smallest number is the cheapest way, and among equally cheap ones that with the
alphabetically first audit.  The audit is read off the number in the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Costs of the edits, and of each turn that stays though it breaks off.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5

#: The digits of the letters; 0 stands for no letter.
LETTERS = " DIKR"
LETTER_BITS = 3

#: By the initial of the last turn: the initials that may follow.  "" is the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}

#: Initials after which a conversation may end.
COMPLETE = ("", "a")

ROLES = {"u": "user", "a": "assistant"}

#: The only neighbours that are in order.
NEIGHBOURS = ("su", "ua", "au")

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_SPACES = " \t\n\v\f\r"

_REPORT = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    + [
        T.StructField("audit", T.StringType()),
        T.StructField("turns", T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ("role", "text")]))),
    ]
)


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn, or an empty text."""
    seen, faults = set(), []
    for turn in turns:
        words = turn[1].rstrip(_SPACES)
        faults.append(
            BLANK if not words else DUPLICATE if turn in seen else "" if words[-1] in ".!?" else TRUNCATED
        )
        seen.add(turn)
    return faults


@cache
def _edits(last: str, initial: str, fault: str) -> list[tuple[int, int, str]]:
    """Cost, letter and next state of each edit of a turn after one with the initial ``last``."""
    edits = [(DELETE, LETTERS.index("D"), last)]
    if fault in (BLANK, DUPLICATE):
        return edits
    extra = BROKEN_OFF if fault == TRUNCATED else 0
    if initial and initial in FOLLOWS[last]:
        edits.append((KEEP + extra, LETTERS.index("K"), initial))
    return edits + [(REROLE + extra, LETTERS.index("R"), r) for r in FOLLOWS[last] if r in ROLES]


@lru_cache(maxsize=10_000)
def cheapest_edits(initials: tuple[str, ...], faults: tuple[str, ...]) -> tuple[int, str]:
    """The cost and the audit of the cheapest repair of turns with these initials and faults."""
    # A third turn inserted in one place would lead back to where the first one led.
    places = len(initials) + 2 * (len(initials) + 1)
    unit = 1 << LETTER_BITS * places

    def step(way: tuple[int, int], cost: int, letter: int) -> tuple[int, int]:
        weight, place = way
        return weight + cost * unit + (letter << LETTER_BITS * (places - 1 - place)), place + 1

    def with_inserts(ways: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
        for _ in range(2):
            for last, way in list(ways.items()):
                for role in ROLES.keys() & FOLLOWS[last]:
                    found = step(way, INSERT, LETTERS.index("I"))
                    ways[role] = min(found, ways.get(role, found))
        return ways

    ways = with_inserts({"": (0, 0)})
    for initial, fault in zip(initials, faults, strict=True):
        after: dict[str, tuple[int, int]] = {}
        for last, way in ways.items():
            for cost, letter, state in _edits(last, initial, fault):
                found = step(way, cost, letter)
                if state not in after or found < after[state]:
                    after[state] = found
        ways = with_inserts(after)
    cost, letters = divmod(min(ways[state] for state in COMPLETE if state in ways)[0], unit)
    digits = (letters >> LETTER_BITS * (places - 1 - at) & (1 << LETTER_BITS) - 1 for at in range(places))
    return cost, "".join(LETTERS[digit] for digit in digits).rstrip()


def apply_edits(turns: list[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The turns that the edits of an audit leave."""
    left, last = iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = next(ROLES[r] for r in FOLLOWS[last] if r in ROLES)
        last = role[:1]
        yield role, text


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """The faults of a conversation, the cheapest repair, and the repaired turns."""
    known = {number for number in numbers if number is not None}
    initials = tuple(role[:1] for role, _ in turns)
    faults = tuple(find_faults(turns))
    cost, audit = cheapest_edits(initials, faults)
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in NEIGHBOURS for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row for each conversation: its id, the numbers of its faults, the ``cost`` and the
    ``audit`` of the cheapest repair, and the repaired ``turns``.

    Turns are taken by number, null first; turns with one number by role and text.  A null role
    or text counts as empty.  ``gaps`` counts the numbers missing between the first and the last.
    ``illegal`` counts neighbours whose roles are out of order.  Ids listed in ``conversations``
    that have no turns get a row without faults and turns.

    A conversation becomes one row, so one task holds all of its turns, but never those of others
    with the same content.
    """
    kind = turns.schema[id_column].dataType
    said = F.struct(
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    rows = turns.select(F.col(id_column).alias("id"), said.alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(id_column), F.lit(None).cast(rows.schema["said"].dataType)))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    schema = T.StructType([T.StructField(id_column, kind), *_REPORT])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for said in batch.column(1).to_pylist():
                found.append(repair([t["turn"] for t in said], [(t["role"], t["text"]) for t in said]))
            columns = [pa.array([row[field.name] for row in found], arrow[field.name]) for field in _REPORT]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    said_kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    arrow = {f.name: pa.int64() for f in _REPORT} | {"audit": pa.string(), "turns": said_kind}
    return whole.mapInArrow(run, schema)
