"""Layout programs: the SAS statements that describe each fixed-width data file.

Each program holds an ``INPUT`` block listing the fields (``NAME [$] START[-END]``, 1-based and
inclusive, ``$`` marking text) and a ``LABEL`` block with a description per field.  Both
catalogs below are computed per program text with array functions, so parsing never shuffles:
a text is split into lines, the block bounds are found inside the same row, and only the
block's lines are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field line: name, an optional "$" (possibly joined to the start), start, optional end.
FIELD_PATTERN = r"^[ \t-]*([^ \t$-]+)[ \t-]+(\$?)[ \t-]*([0-9]+)(?:[ \t-]+([0-9]+))?"
# A label line: NAME = "text".
LABEL_PATTERN = r'^[ \t]*([^ \t=]+)[ \t]*=[ \t]*"(.*)"'


def _lines(text: Column) -> Column:
    """The program's lines with carriage returns removed."""
    return F.split(F.regexp_replace(text, "\r", ""), "\n")


def _block_bounds(df: DataFrame, keyword: str) -> DataFrame:
    """Adds ``start`` (index of the last line containing ``keyword``) and ``end`` (index of the
    first later line holding ``;``) to a frame with a ``lines`` array column.  Each bound is a
    column of its own, so it is computed once per program."""
    starts = F.filter(
        F.transform("lines", lambda ln, i: F.when(F.instr(ln, keyword) > 0, i)),
        lambda x: x.isNotNull(),
    )
    with_start = df.withColumn("start", F.array_max(starts))
    ends = F.filter(
        F.transform("lines", lambda ln, i: F.when((F.instr(ln, ";") > 0) & (i > F.col("start")), i)),
        lambda x: x.isNotNull(),
    )
    return with_start.withColumn("end", F.array_min(ends))


def _block_lines(layout_files: DataFrame, keyword: str, skip_blank: bool = False) -> DataFrame:
    """One row per line of each program's ``keyword`` block: ``path``, ``pos`` (0-based
    among the block's lines, blank lines left out first with ``skip_blank``) and ``line``.
    Empty when the keyword or the closing ``;`` is missing."""
    bounded = _block_bounds(layout_files.select("path", _lines(F.col("text")).alias("lines")), keyword)
    length = F.col("end") - F.col("start") - 1
    block = F.when(
        F.col("start").isNotNull() & F.col("end").isNotNull() & (length > 0),
        F.slice("lines", F.col("start") + 2, length),
    ).otherwise(F.array().cast("array<string>"))
    if skip_blank:
        block = F.filter(block, lambda ln: F.trim(ln) != "")
    return bounded.select("path", F.posexplode(block).alias("pos", "line"))


def layout_catalog(layout_files: DataFrame) -> DataFrame:
    """One row per field of every layout program.

    Columns: ``path``, ``ordinal`` (1-based position among the block's non-blank lines),
    ``name`` (upper case), ``kind`` (``string`` or ``numeric``), ``start_pos`` and ``end_pos``
    (1-based, inclusive; a single position gives ``end_pos = start_pos``).
    """
    lines = _block_lines(layout_files, "INPUT", skip_blank=True)
    ordinal = F.col("pos") + 1
    parts = [F.regexp_extract("line", FIELD_PATTERN, i) for i in range(1, 5)]
    start = F.nullif(parts[2], F.lit("")).cast("int")
    end = F.coalesce(F.nullif(parts[3], F.lit("")).cast("int"), start)
    return lines.select(
        "path",
        ordinal.cast("int").alias("ordinal"),
        F.upper(parts[0]).alias("name"),
        F.when(parts[1] == "$", F.lit("string")).otherwise(F.lit("numeric")).alias("kind"),
        start.alias("start_pos"),
        end.alias("end_pos"),
        parts[0].alias("_name"),
    ).where(F.col("_name") != "").drop("_name")


def label_catalog(layout_files: DataFrame) -> DataFrame:
    """One row per entry of every program's ``LABEL`` block: ``path``, ``name`` (as written)
    and ``label`` (the quoted text, trimmed)."""
    lines = _block_lines(layout_files, "LABEL")
    name = F.regexp_extract("line", LABEL_PATTERN, 1)
    label = F.trim(F.regexp_extract("line", LABEL_PATTERN, 2))
    return lines.where(F.col("line").rlike(LABEL_PATTERN)).select(
        "path", name.alias("name"), label.alias("label")
    )


def record_length(layout_fields: DataFrame) -> DataFrame:
    """Largest end position per layout: the length a complete record must reach."""
    return layout_fields.groupBy("path").agg(F.max("end_pos").alias("record_length"))
