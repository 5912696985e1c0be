"""Person keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def person_key(hhid, pn) -> Column:
    """Household id followed by person number; null when either part is null."""
    return F.concat(_col(hhid), _col(pn))


def pad_key(key, width: int = 9) -> Column:
    """A numeric person id as text, zero-padded to at least ``width`` characters.

    The id is cast to a whole number first, so a fractional type never leaks a ``.0`` into
    the key, and longer ids are never truncated.
    """
    s = _col(key).cast("long").cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), F.lit("0"))
