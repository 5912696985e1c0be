"""Wide-to-long reshaping of person-level files whose column names carry the wave.

A wide file has one row per person and a column per (feature, wave), such as ``r3mstat``.
The wave is the first run of one or two digits of the name and the feature is the name with
every digit removed.  :func:`wide_to_long` turns every person row into one row per wave with
one column per feature in a single ``inline`` over an array of structs: no shuffle and no join
per feature, and each feature keeps its own type.
"""

from __future__ import annotations

import fnmatch
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longpanel.functions.waves import feature_from_name, wave_from_name


def split_name(name: str, strip: str = "all") -> tuple[str, float | None]:
    """(feature, wave) of a wide column name: the wave is the first run of one or two digits;
    the feature is the name without every digit (``strip="all"``, the files' rule) or without
    only the wave's digits (``strip="wave"``, which keeps ``r1adl5a`` and ``r1adl6a`` apart)."""
    m = re.search(r"[0-9]{1,2}", name)
    wave = float(m.group(0)) if m else None
    if strip == "wave":
        return (name[: m.start()] + name[m.end():] if m else name), wave
    return re.sub(r"[0-9]+", "", name), wave


def match_columns(columns, patterns) -> list[str]:
    """Columns matching shell-style ``patterns`` (case-sensitive), in pattern order and then
    column order, each column once."""
    out: list[str] = []
    for pat in patterns:
        for c in columns:
            if fnmatch.fnmatchcase(c, pat) and c not in out:
                out.append(c)
    return out


def select_by_pattern(df: DataFrame, patterns, ids=("hhidpn",)) -> DataFrame:
    """The id columns followed by the columns matching ``patterns``."""
    cols = [c for c in match_columns(df.columns, patterns) if c not in ids]
    return df.select(*ids, *cols)


def check_collisions(columns, strip: str = "all") -> None:
    """Raises when two columns map to the same (feature, wave)."""
    seen: dict[tuple, str] = {}
    for c in columns:
        key = split_name(c, strip)
        if key in seen:
            raise ValueError(f"columns {seen[key]} and {c} both map to feature {key[0]}, wave {key[1]}")
        seen[key] = c


def melt(df: DataFrame, columns, ids=("hhidpn",), value=None) -> DataFrame:
    """One row per (row, column), missing cells kept: ``ids``, ``feature``, ``wave``, ``value``.

    ``value`` maps a column name to the Column giving its value (default: cast to double).
    """
    value = value or (lambda c: F.col(c).cast("double"))
    cells = F.array(
        *[
            F.struct(
                feature_from_name(F.lit(c)).alias("feature"),
                wave_from_name(F.lit(c)).alias("wave"),
                value(c).alias("value"),
            )
            for c in columns
        ]
    )
    return df.select(*ids, F.inline(cells))


def pivot_features(long: DataFrame, features, keys=("hhidpn", "wave")) -> DataFrame:
    """One row per distinct ``keys`` with a column per feature: the value of that feature's
    cell, null where it has none.  Input keys are unique per (keys, feature)."""
    return long.groupBy(*keys).agg(
        *[F.max(F.when(F.col("feature") == f, F.col("value"))).alias(f) for f in features]
    )


def wide_to_long(df: DataFrame, columns, ids=("hhidpn",), value=None, types=None,
                 strip: str = "all") -> DataFrame:
    """Every row turned into one row per wave found among ``columns``, with one column per
    feature (in first-seen order).  A feature absent from a wave is null there; rows are
    produced even when every value is null.  Columns without a wave give one extra row with a
    null wave.  ``value`` maps a column name to its decoded Column; ``types`` gives each
    feature's output type (default: the first column's type).  ``strip`` chooses how feature
    names are formed (see :func:`split_name`)."""
    check_collisions(columns, strip)
    value = value or (lambda c: F.col(c))
    features: list[str] = []
    by_wave: dict[float | None, dict[str, str]] = {}
    for c in columns:
        feat, wave = split_name(c, strip)
        if feat not in features:
            features.append(feat)
        by_wave.setdefault(wave, {})[feat] = c
    types = dict(types or {})
    schema = {f.name: f.dataType for f in df.schema.fields}
    for feat in features:
        if feat not in types:
            first = next(c for c in columns if split_name(c, strip)[0] == feat)
            types[feat] = schema[first]
    waves = sorted(by_wave, key=lambda w: (w is None, w))
    rows = []
    for w in waves:
        fields = [F.lit(w).cast("double").alias("wave")]
        for feat in features:
            c = by_wave[w].get(feat)
            v = value(c) if c is not None else F.lit(None)
            fields.append(v.cast(types[feat]).alias(feat))
        rows.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*rows)))
