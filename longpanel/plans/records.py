"""Checks and reads at the level of single record lines.

Each job reads ``data_lines`` once and joins it map-side with a small table derived from the
layout programs (field positions per file).  Aggregations are keyed by file and record and
are combined before the shuffle, so repeated records or very large households cost no more
than one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.config import CORE, CORE_REQUEST, CORE_YEARS, LEGACY_REQUEST
from longpanel.functions.text import (
    RAW_NUMERIC_OK,
    clean_field,
    is_decimal,
    is_sentinel,
    parse_number,
    parse_text,
    raw_field,
    record_bytes,
)
from longpanel.plans.metadata import path_stem, path_study, path_year
from longpanel.sources import layouts
from longpanel.sources import tables as tb
from longpanel.sources.catalog import file_catalog
from longpanel.sources.fixed_width import Field, parse_fields, plan_files
from longpanel.sources.local import literal_frame
from longpanel.sources.storage import run_dir

BLANK_LINE = r"^[ \t\r]*\z"


def without_cr(line) -> F.Column:
    """The record text without a trailing carriage return."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, r"\r\z", "")


def file_key(path) -> list[F.Column]:
    """(study, year, stem) of a layout or data path; stems compare ignoring case."""
    return [
        path_study(path).alias("study"),
        path_year(path).alias("year"),
        F.upper(path_stem(path)).alias("stem"),
    ]


def layout_fields_by_file(layout_files: DataFrame) -> DataFrame:
    """Every layout field with the (study, year, stem) key that data files are matched on."""
    fields = layouts.layout_catalog(layout_files)
    return fields.select(*file_key("path"), "path", "name", "kind", "start_pos", "end_pos")


def lines_with_layout(data_lines: DataFrame, per_file: DataFrame) -> DataFrame:
    """Data lines joined to one row per layout (keyed by study, year and stem).

    The per-layout side has one row per layout program, a few hundred rows that do not grow
    with the data, so it is broadcast.
    """
    keyed = data_lines.select("*", record_bytes("line").alias("_record"), *file_key("path"))
    return keyed.join(per_file, ["study", "year", "stem"])


def read_section(spark: SparkSession, base_dir: str, layout_path: str, data_path: str,
                 names, drop_blank: bool = True) -> DataFrame:
    """One data file read with its layout: ``hhid``, ``pn`` and the requested fields (names
    matched ignoring case), in layout order, typed by the layout."""
    layout_files = tb.read_table(spark, base_dir, tb.LAYOUT_FILES).where(F.col("path") == layout_path)
    wanted = {"HHID", "PN", *[n.upper() for n in names]}
    rows = (
        layouts.layout_catalog(layout_files)
        .where(F.col("name").isin(sorted(wanted)))
        .orderBy("ordinal")
        .collect()
    )
    fields = [Field(r["name"].lower(), r["kind"], r["start_pos"], r["end_pos"], r["name"]) for r in rows]
    lines = tb.read_table(spark, base_dir, tb.DATA_LINES).where(F.col("path") == data_path)
    return parse_fields(lines, fields, drop_blank=drop_blank, keep=())


def parse_section_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2016 interview-date section read with its layout: ids plus interview month and year."""
    return read_section(
        spark, base_dir, "core/h16sas/H16A_R.sas", "core/h16da/H16A_R.da", ["pa500", "pa501"]
    )


def fields_of_files(layout_files: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per layout program, keyed by study, year and stem: its ``layout`` path and an array
    of its ``fields`` with their positions."""
    fields = layout_fields_by_file(layout_files)
    fields = fields if where is None else fields.where(where)
    field = F.struct("name", "kind", F.col("start_pos").alias("start"), (F.col("end_pos") - F.col("start_pos") + 1).alias("length"))
    return fields.groupBy("study", "year", "stem", F.col("path").alias("layout")).agg(F.collect_list(field).alias("fields"))


def malformed_fields(layout_files: DataFrame, data_lines: DataFrame) -> DataFrame:
    """Numeric fields whose text is neither blank nor a decimal number, one row per line and
    field: ``path, line_no, name, raw``.

    A line meets one row with all numeric fields of its layout.  They are taken apart and checked
    in generated code, so only offending fields leave the task.
    """
    numeric = fields_of_files(layout_files, F.col("kind") == "numeric")
    joined = lines_with_layout(data_lines.select("path", "line_no", "line"), numeric)
    fields = joined.select("path", "line_no", "_record", F.inline("fields"))
    cells = fields.select("path", "line_no", "name", raw_field(F.col("_record"), F.col("start"), F.col("length")).alias("raw"))
    bad = cells.where(~F.col("raw").rlike(RAW_NUMERIC_OK))
    return bad.select("path", "line_no", "name", clean_field("raw").alias("raw"))


def answer_codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """A codebook of every variable in every file, from the records themselves.

    Per layout path and name: the ``label``, the number of ``records``, ``answers`` and
    ``distinct_answers``, the ``minimum`` and ``maximum`` of numbers, and the ``commonest`` answer
    as written (the first by code points among equally frequent ones).  Blank fields, numeric
    fields without a number, and text that stands for a missing value are no answers.

    Equal answers are counted before anything else, so the rest works on distinct ones.
    """
    layout_files = tb.read_table(spark, base_dir, tb.LAYOUT_FILES)
    lines = lines_with_layout(tb.read_table(spark, base_dir, tb.DATA_LINES).select("path", "line"), fields_of_files(layout_files))
    cells = lines.select("layout", "_record", F.explode("fields").alias("field"))
    text = clean_field(raw_field(F.col("_record"), F.col("field.start"), F.col("field.length")))
    numeric = F.col("field.kind") == "numeric"
    answer = F.when(numeric, F.when(is_decimal(text), text)).otherwise(parse_text(text))
    counts = cells.groupBy("layout", F.col("field.name").alias("name"), numeric.alias("numeric"), answer.alias("answer")).agg(
        F.count("*").alias("times")
    )
    given = F.col("answer").isNotNull()
    number = F.when(F.col("numeric"), parse_number("answer"))
    profile = counts.groupBy("layout", "name").agg(
        F.sum("times").alias("records"),
        F.sum(F.when(given, F.col("times")).otherwise(0)).alias("answers"),
        F.count("answer").alias("distinct_answers"),
        F.min(number).alias("minimum"),
        F.max(number).alias("maximum"),
        F.min(F.when(given, F.struct(-F.col("times"), "answer"))).alias("top"),
    )
    labels = layouts.label_catalog(layout_files).groupBy("path", F.upper("name").alias("name")).agg(F.first("label").alias("label"))
    fields = layouts.layout_catalog(layout_files).select("path", "name").distinct()
    found = fields.join(labels, ["path", "name"], "left").join(profile.withColumnRenamed("layout", "path"), ["path", "name"], "left")
    return found.select(
        "path", "name", "label",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "answers", "distinct_answers")],
        "minimum", "maximum", F.col("top.answer").alias("commonest"),
    )


def malformed_field_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets aside numeric fields holding non-numeric text: the offending (line, field) rows are
    written to a quarantine table, which is returned.  Readers parse those fields as null."""
    bad = malformed_fields(
        tb.read_table(spark, base_dir, tb.LAYOUT_FILES), tb.read_table(spark, base_dir, tb.DATA_LINES)
    )
    out = run_dir(spark, "malformed_field_quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def duplicate_record_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data file, the record texts that occur more than once and the surplus lines."""
    lines = tb.read_table(spark, base_dir, tb.DATA_LINES)
    text = without_cr("line")
    counts = (
        lines.where(~F.col("line").rlike(BLANK_LINE))
        .groupBy("path", F.sha2(text, 256).alias("text"))
        .count()
        .where(F.col("count") > 1)
    )
    return counts.groupBy("path").agg(
        F.count("*").alias("repeated_texts"), F.sum(F.col("count") - 1).alias("extra_lines")
    )


def _id_positions(layout_files: DataFrame) -> DataFrame:
    """Per layout: positions of HHID and PN (null when the layout has none)."""
    fields = layout_fields_by_file(layout_files)
    return fields.groupBy("study", "year", "stem").agg(
        F.max(F.when(F.col("name") == "HHID", F.col("start_pos"))).alias("hhid_s"),
        F.max(F.when(F.col("name") == "HHID", F.col("end_pos") - F.col("start_pos") + 1)).alias("hhid_l"),
        F.max(F.when(F.col("name") == "PN", F.col("start_pos"))).alias("pn_s"),
        F.max(F.when(F.col("name") == "PN", F.col("end_pos") - F.col("start_pos") + 1)).alias("pn_l"),
        F.max("end_pos").alias("record_length"),
    )


def _ids(record="_record") -> list[F.Column]:
    return [
        clean_field(raw_field(F.col(record), F.col("hhid_s"), F.col("hhid_l"))).alias("hhid"),
        clean_field(raw_field(F.col(record), F.col("pn_s"), F.col("pn_l"))).alias("pn"),
    ]


def conflicting_records(layout_files: DataFrame, data_lines: DataFrame) -> DataFrame:
    """Persons with several differing records in one person-level file:
    ``path, hhid, pn, lines, versions``."""
    ids = _id_positions(layout_files).where(
        F.col("pn_s").isNotNull() & ~F.col("stem").endswith("_MC")
    )
    joined = lines_with_layout(data_lines, ids)
    rows = joined.select("path", *_ids(), F.sha2(without_cr("line"), 256).alias("text")).where(
        F.col("hhid").isNotNull() & F.col("pn").isNotNull()
    )
    per_text = rows.groupBy("path", "hhid", "pn", "text").count()
    per_person = per_text.groupBy("path", "hhid", "pn").agg(
        F.sum("count").alias("lines"), F.count("*").alias("versions")
    )
    return per_person.where(F.col("versions") >= 2).select(
        "path", "hhid", "pn", F.col("lines").cast("long"), F.col("versions").cast("long")
    )


def conflicting_person_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantines persons with several differing records in one file (such as re-delivered
    corrections): the conflicting records are written to a quarantine table and the
    per-person summary is returned."""
    layout_files = tb.read_table(spark, base_dir, tb.LAYOUT_FILES)
    data_lines = tb.read_table(spark, base_dir, tb.DATA_LINES)
    root = run_dir(spark, "conflicting_person_records")
    # The summary is written once and read back, so the quarantine and the result share it.
    conflicting_records(layout_files, data_lines).write.parquet(f"{root}/persons")
    summary = spark.read.parquet(f"{root}/persons")
    ids = _id_positions(layout_files).where(F.col("pn_s").isNotNull())
    records = (
        lines_with_layout(data_lines, ids)
        .select("path", "line_no", "line", *_ids())
        .join(summary.select("path", "hhid", "pn"), ["path", "hhid", "pn"], "left_semi")
    )
    records.write.parquet(f"{root}/records")
    return summary


def household_file_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per household file: households, lines, and the heaviest household with its lines."""
    listing = tb.read_table(spark, base_dir, tb.FILE_LISTING)
    hh_files = (
        file_catalog(listing, [CORE])
        .where((F.col("level") == "H") & F.col("data_path").isNotNull())
        .select("data_path")
        .collect()
    )
    ids = _id_positions(tb.read_table(spark, base_dir, tb.LAYOUT_FILES))
    lines = tb.read_table(spark, base_dir, tb.DATA_LINES).where(
        F.col("path").isin([row.data_path for row in hh_files])
    )
    rows = lines_with_layout(lines, ids).select("path", _ids()[0]).where(F.col("hhid").isNotNull())
    per_hh = rows.groupBy("path", "hhid").count()
    top = F.min(F.struct((-F.col("count")).alias("neg"), F.col("hhid").alias("hhid")))
    agg = per_hh.groupBy("path").agg(
        F.count("*").alias("households"), F.sum("count").alias("lines"), top.alias("top")
    )
    return agg.select(
        "path",
        F.col("households").cast("long"),
        F.col("lines").cast("long"),
        (-F.col("top.neg")).cast("long").alias("max_lines"),
        F.col("top.hhid").alias("top_hhid"),
    )


def sentinel_code_profile(spark: SparkSession, base_dir: str, years=CORE_YEARS,
                          request=CORE_REQUEST, legacy=LEGACY_REQUEST) -> DataFrame:
    """How often each requested core field holds don't-know or refused codes (98, 99, 998,
    9999998 ...), per year and physical name, over every line of the files the core panel
    reads."""
    specs = plan_files(
        spark,
        tb.read_table(spark, base_dir, tb.LAYOUT_FILES),
        tb.read_table(spark, base_dir, tb.FILE_LISTING),
        CORE, years, request, legacy,
    )
    rows = []
    for s in specs:
        for f in s.requested:
            rows.append((s.data_path, s.year, f.name, f.kind, f.start, f.length))
    fields = literal_frame(spark, rows, "path string, year int, name string, kind string, start int, len int")
    names = fields.select("year", "name").distinct()
    lines = tb.read_table(spark, base_dir, tb.DATA_LINES).where(
        F.col("path").isin(sorted({r[0] for r in rows}))
    )
    text = clean_field(raw_field(record_bytes("line"), F.col("start"), F.col("len")))
    value = parse_number(text)
    parsed = F.when(F.col("kind") == "numeric", value.cast("string")).otherwise(parse_text(text))
    cells = lines.join(fields, "path").select(
        "year", "name", parsed.alias("parsed"), value.alias("value")
    )
    agg = cells.groupBy("year", "name").agg(
        F.count("parsed").alias("values"), F.count(F.when(is_sentinel("value"), 1)).alias("sentinels")
    )
    return names.join(agg, ["year", "name"], "left").select(
        "year",
        "name",
        F.coalesce("values", F.lit(0)).cast("long").alias("values"),
        F.coalesce("sentinels", F.lit(0)).cast("long").alias("sentinels"),
    )




# SQL stating what the report returns (DuckDB, tables registered as views by name).
DUPLICATE_RECORD_REPORT_SQL = """
SELECT path, count(*) AS repeated_texts, CAST(sum(n - 1) AS BIGINT) AS extra_lines
FROM (
  SELECT path, regexp_replace(line, '\\r$', '') AS text, count(*) AS n
  FROM data_lines
  WHERE NOT regexp_matches(line, '^[ \\t\\r]*$')
  GROUP BY 1, 2
  HAVING count(*) > 1
)
GROUP BY path
"""
