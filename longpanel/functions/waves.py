"""Wave arithmetic and wide-file column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from longpanel.functions.keys import _col


def wave_from_year(year, origin: int = 1990, step: int = 2) -> Column:
    """``(year - origin) / step`` as a double: 1992 is wave 1.0, 2001 is 5.5."""
    return ((_col(year) - F.lit(origin)) / F.lit(step)).cast("double")


def align_wave(wave, offset: float = -0.5) -> Column:
    """Moves an off-year wave onto the preceding core wave: 5.5 becomes 5.0."""
    return (_col(wave) + F.lit(offset)).cast("double")


def survey_year_of_wave(wave, origin: int = 1990, step: int = 2) -> Column:
    return F.lit(origin) + F.lit(step) * _col(wave)


def wave_from_name(name) -> Column:
    """The first run of one or two digits in a column name as a double; null without digits."""
    return F.nullif(F.regexp_extract(_col(name), r"([0-9]{1,2})", 1), F.lit("")).cast("double")


def feature_from_name(name) -> Column:
    """The column name with every digit removed: ``r10agey_b`` gives ``ragey_b``."""
    return F.regexp_replace(_col(name), r"[0-9]+", "")
