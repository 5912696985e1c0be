"""Reducing household files to one record per household.

Several household members may report the same household section, and their answers can
disagree.  One whole record is kept per household: the first by ascending respondent numbers
(as numbers, missing last) in a chosen order, then the earliest line.  The choice is a ``min``
over a struct, an aggregate that Spark combines map-side, so a household with a very large
number of lines never has to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longpanel.config import CODE_ORDER
from longpanel.functions.text import parse_number


def nulls_last_key(col: Column) -> list[Column]:
    """Sort key parts that order text ascending as a number, with all other text last."""
    num = parse_number(col)
    return [num.isNull(), num]


def pick_column(order_by=CODE_ORDER, payload=(), tie_breaker: str = "line_no", where: Column | None = None):
    """Aggregate expression picking the payload of the first row by ``order_by`` (ascending
    as numbers, nulls last) then ``tie_breaker``, among the rows for which ``where`` holds; read
    fields with ``result["_v"][name]``."""
    sort_parts = []
    for c in order_by:
        sort_parts += nulls_last_key(F.col(c).cast("string"))
    sort_parts.append(F.col(tie_breaker))
    fields = [p.alias(f"_k{i}") for i, p in enumerate(sort_parts)]
    row = F.struct(*fields, F.struct(*[F.col(c) for c in payload]).alias("_v"))
    return F.min(row if where is None else F.when(where, row))


def pick_household_record(
    df: DataFrame,
    keys=("hhid",),
    order_by=CODE_ORDER,
    tie_breaker: str = "line_no",
    payload=None,
) -> DataFrame:
    """Keeps one row per ``keys``: the first by ``order_by`` (each ascending as a number,
    nulls last), then by ``tie_breaker`` ascending.

    ``payload`` lists the columns carried along (default: every other column).  The result
    has ``keys`` followed by ``payload`` and does not depend on how input rows are split or
    ordered.
    """
    keys = list(keys)
    payload = [c for c in (payload or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(pick_column(order_by, payload, tie_breaker).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick._v")[c].alias(c) for c in payload])
