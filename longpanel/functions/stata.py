"""Stata missing values as they are stored in the wide files.

Stata keeps ``.`` and the 26 extended codes ``.a``..``.z`` above the valid range of each
storage type: bytes above 100, ints above 32740, longs above 2147483620, and floating
values at or above 2**127 (float) or 2**1023 (double).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from longpanel.functions.keys import _col

# First missing code of each storage type, and the step between successive extended codes.
MISSING_START = {
    "byte": 101,
    "int": 32741,
    "long": 2147483621,
    "float": 2.0**127,
    "double": 2.0**1023,
}
MISSING_STEP = {"byte": 1, "int": 1, "long": 1, "float": 2.0**127 * 2.0**-12, "double": 2.0**1023 * 2.0**-12}

SPARK_TO_STATA = {
    "tinyint": "byte",
    "smallint": "int",
    "int": "long",
    "float": "float",
    "double": "double",
}

MISSING_NAMES = ["."] + ["." + chr(ord("a") + k) for k in range(26)]


def stata_type_of(spark_type: str) -> str:
    try:
        return SPARK_TO_STATA[spark_type]
    except KeyError as exc:
        raise ValueError(f"no Stata missing codes for type {spark_type}") from exc


def is_stata_missing(value, stata_type: str) -> Column:
    """True when the stored value is one of Stata's missing codes."""
    return _col(value) >= F.lit(MISSING_START[stata_type])


def without_stata_missing(value, stata_type: str) -> Column:
    """The value, or null where it holds a Stata missing code (the type is kept)."""
    v = _col(value)
    return F.when(~is_stata_missing(v, stata_type) | v.isNull(), v)


def stata_missing_code(value, stata_type: str) -> Column:
    """``.``, ``.a``..``.z`` for missing codes, null for ordinary values."""
    v = _col(value)
    start = F.lit(MISSING_START[stata_type])
    step = F.lit(MISSING_STEP[stata_type])
    k = F.floor((v.cast("double") - start) / step).cast("int")
    names = F.array(*[F.lit(n) for n in MISSING_NAMES])
    return F.when(is_stata_missing(v, stata_type) & (k <= 26), F.element_at(names, k + 1))
