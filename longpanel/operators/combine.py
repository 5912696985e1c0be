"""Joining, stacking, de-duplicating and counting panel frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Prefix of stand-in values for null string keys; real keys never start with it.
NULL_KEY_PREFIX = "\u0000"


def salt_null_key(df: DataFrame, key: str, side: str) -> DataFrame:
    """Replaces a null string key by a stand-in unique to ``side`` and the row.

    Rows with a null key never match in a join, but hashing them all to one value would send
    every one of them to the same task.  The stand-ins spread them over all tasks and, as no
    two inputs share a prefix, still match nothing.  :func:`unsalt_key` restores the nulls.
    """
    stand_in = F.concat(F.lit(NULL_KEY_PREFIX + side + ":"), F.xxhash64(*df.columns).cast("string"))
    return df.withColumn(key, F.when(F.col(key).isNull(), stand_in).otherwise(F.col(key)))


def unsalt_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(key, F.when(~F.col(key).startswith(NULL_KEY_PREFIX), F.col(key)))


def merge_sections(frames: list[DataFrame], keys=("hhid", "pn"), null_safe: bool = False,
                   assume_unique: bool = False) -> DataFrame:
    """Full outer joins of section frames on ``keys``: a person found in any frame is kept,
    with nulls for frames that lack them.  Null keys never match unless ``null_safe``, and a
    key on k rows of one frame and m of another gives k x m rows.  Non-key columns must be
    distinct.

    With ``assume_unique`` (every key unique and non-null in each frame) the frames are
    stacked and grouped once instead of joined one after another: one shuffle in all.
    """
    keys = list(keys)
    if assume_unique:
        return union_by_key(frames, keys)
    if null_safe:
        return reduce(lambda a, b: null_safe_full_join(a, b, keys), frames)
    return reduce(lambda a, b: a.join(b, keys, "full"), frames)


def union_by_key(frames: list[DataFrame], keys) -> DataFrame:
    """The full outer join of frames whose keys are unique and non-null, as one stack and one
    grouping: each column takes the value of the one frame that has the key."""
    keys = list(keys)
    stacked = stack_waves(frames)
    others = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.first(c, ignorenulls=True).alias(c) for c in others])


def null_safe_full_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Full outer join in which null keys match each other."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"{k}__r")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"{k}__r"]) for k in keys])
    joined = left.join(r, cond, "full")
    for k in keys:
        joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"{k}__r"))).drop(f"{k}__r")
    return joined.select(*keys, *[c for c in joined.columns if c not in keys])


def attach_household(persons: DataFrame, households: DataFrame, keys=("hhid",)) -> DataFrame:
    """Copies each household's record onto its members (households reduced to one row per key
    beforehand).  A household with no member gives one row with null person columns."""
    return persons.join(households, list(keys), "full")


def join_sources(frames: list[DataFrame], keys=("hhidpn", "wave"), shared=("hhid", "pn"),
                 salt: str | None = "hhidpn", assume_unique: bool = False) -> DataFrame:
    """Full outer joins of sources on ``keys``, in order; null keys never match.  Columns named
    in ``shared`` that several sources carry are taken from the first source that has a value.
    Null values of the string key ``salt`` are spread over all tasks (see
    :func:`salt_null_key`).  With ``assume_unique`` (keys unique and non-null in every source)
    the sources are stacked and grouped in one shuffle; shared columns then take the first
    non-null value."""
    if assume_unique:
        return union_by_key(frames, keys)
    if salt:
        frames = [salt_null_key(f, salt, str(i)) for i, f in enumerate(frames)]
    out = frames[0]
    for i, right in enumerate(frames[1:], start=1):
        clash = [c for c in shared if c in out.columns and c in right.columns]
        renamed = right
        for c in clash:
            renamed = renamed.withColumnRenamed(c, f"{c}__{i}")
        out = out.join(renamed, list(keys), "full")
        for c in clash:
            out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"{c}__{i}"))).drop(f"{c}__{i}")
    return unsalt_key(out, salt) if salt else out


NUMERIC_WIDTH = ["tinyint", "smallint", "int", "bigint", "float", "double"]


def common_types(frames: list[DataFrame]) -> dict[str, str]:
    """One type per column over all frames: text when any frame holds text (or types cannot
    be ordered), otherwise the widest numeric type."""
    out: dict[str, str] = {}
    for df in frames:
        for f in df.schema.fields:
            t = f.dataType.simpleString()
            seen = out.get(f.name)
            if seen is None or seen == t:
                out[f.name] = t
            elif seen in NUMERIC_WIDTH and t in NUMERIC_WIDTH:
                out[f.name] = max(seen, t, key=NUMERIC_WIDTH.index)
            else:
                out[f.name] = "string"
    return out


def as_type(df: DataFrame, name: str, kind: str) -> Column:
    """A column cast to ``kind``; whole numbers become text without a fraction, so 10 stays 10."""
    value = F.col(name)
    if kind == "string" and dict(df.dtypes)[name] in ("float", "double"):
        whole = (value == F.floor(value)) & (F.abs(value) < 1e15)
        return F.when(whole, value.try_cast("long").cast("string")).otherwise(value.cast("string"))
    return value.cast(kind)


def stack_waves(frames: list[DataFrame]) -> DataFrame:
    """Stacks frames by column name, columns in first-seen order; a column absent from a frame
    is null there, and a column whose type differs between frames takes one common type."""
    types = common_types(frames)
    cast = [
        df.select(*[as_type(df, c, types[c]).alias(c) for c in df.columns]) for df in frames
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cast)


def distinct_rows(df: DataFrame, columns=None) -> DataFrame:
    """Exact duplicates removed (nulls compare equal); with ``columns``, the distinct values
    of those columns only."""
    return (df.select(*columns) if columns else df).distinct()


def wave_coverage(df: DataFrame, by: str = "wave") -> DataFrame:
    """Per non-null ``by`` value, the number of non-missing values of every other column
    (NaN counts as missing), ordered by ``by``."""
    aggs = []
    for f in df.schema.fields:
        if f.name == by:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        aggs.append(F.count(c).alias(f.name))
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(*aggs).orderBy(by)
