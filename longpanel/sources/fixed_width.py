"""Fixed-width records read through their layout programs.

Two readers share the same field rules (characters START..END of the line, stripped of blanks,
tabs and line ends; blank or past the end of a short line is null; numbers are doubles, null
when the text is not a decimal number; text fields turn the usual NA tokens into null):

* :func:`parse_fields` reads one file with a fixed list of fields, as literal positions.
* :func:`read_files` reads many files at once, each with its own layout.  The positions of
  every file travel in a small broadcast table keyed by path, so all selected files are parsed
  by one scan of the record lines and a join with their positions, whatever the number of files.

:func:`plan_files` builds that small table: it runs the file and layout catalogs as Spark
jobs and brings only the requested fields of the selected files to the driver.
"""

from __future__ import annotations

import warnings
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longpanel.config import HOUSEHOLD_SECTIONS, TIEBREAKERS, Study, wanted_sections
from longpanel.functions.text import (
    clean_field,
    parse_number,
    parse_text,
    raw_field,
    record_bytes,
    tiebreak_text,
)
from longpanel.sources.catalog import file_catalog
from longpanel.sources.layouts import layout_catalog
from longpanel.sources.local import literal_frame


RESPONDENT = "R"
HOUSEHOLD = "H"


@dataclass(frozen=True)
class Field:
    """A field to read: output column, kind (``numeric`` or ``string``), 1-based positions."""

    alias: str
    kind: str
    start: int
    end: int
    name: str = ""

    @property
    def length(self) -> int:
        return self.end - self.start + 1


@dataclass
class FileSpec:
    """One selected data file and the requested fields its layout declares."""

    study: str
    year: int
    stem: str
    level: str | None
    section: str | None
    layout_path: str | None
    data_path: str | None
    hhid: Field | None = None
    pn: Field | None = None
    fields: dict[str, Field] = field(default_factory=dict)
    requested: list[Field] = field(default_factory=list)
    role: str | None = None
    slot: int = 0

    def has_all(self, aliases) -> bool:
        return all(a in self.fields for a in aliases)


def any_present(columns) -> F.Column:
    """True when at least one of ``columns`` is not null (columns may differ in type)."""
    return reduce(lambda a, b: a | b, [column.isNotNull() for column in columns])


def field_text(record, start, length):
    """Cleaned text of characters ``start`` .. ``start + length - 1`` of a record given as
    bytes (see :func:`longpanel.functions.text.record_bytes`)."""
    return clean_field(raw_field(record, start, length))


def fills_field_with_code(value, length):
    """Whether a number is the don't-know (99..98) or refused (99..99) code of a field of
    ``length`` characters.  Fields of one character have no such code."""
    full = F.pow(F.lit(10.0), length)
    return (length >= 2) & value.isin(full - 1, full - 2)


def parse_fields(lines: DataFrame, fields: list[Field], drop_blank: bool = True,
                 keep=("path", "line_no")) -> DataFrame:
    """Reads one file's records with literal positions.

    ``lines`` has a ``line`` column.  Returns the ``keep`` columns present in ``lines`` and
    one column per field: doubles for numeric fields, text otherwise.  With ``drop_blank``,
    records whose fields are all blank are left out.
    """
    cols, texts = [], []
    for f in fields:
        text = field_text(F.col("_record"), F.lit(f.start), F.lit(f.length))
        value = parse_number(text) if f.kind == "numeric" else parse_text(text)
        cols.append(value.alias(f.alias))
        texts.append(text)
    kept = [c for c in keep if c in lines.columns]
    out = lines.select(*kept, record_bytes("line").alias("_record"))
    if drop_blank and fields:
        out = out.where(any_present(texts))
    return out.select(*kept, *cols)


# ------------------------------------------------------------------------------------------
# Planning: which files, which fields
# ------------------------------------------------------------------------------------------


def crosswalk_rows(study: Study, years, request: dict, legacy: dict | None = None):
    """(year, code, physical, alias, order) for every requested code in every year."""
    rows = []
    for year in years:
        for order, (code, alias) in enumerate(study.request_for_year(year, request, legacy).items()):
            rows.append((int(year), code, study.physical_name(year, code), alias, order))
    return rows


def _select_files(catalog: DataFrame, study: Study, years, request: dict,
                  household_codes=TIEBREAKERS, prune: bool = True) -> DataFrame:
    """Catalog rows of the files read for ``request``.

    Where the study prunes by section, respondent files are kept when their section may hold
    a requested code, and household files when, in addition, the section is one of the
    household sections.  Elsewhere every eligible file is read.
    """
    cat = catalog.where((F.col("study") == study.name) & F.col("year").isin([int(y) for y in years]))
    if not prune:
        return cat
    sections = sorted(wanted_sections(request.keys()))
    hh_sections = [s for s in sections if s in HOUSEHOLD_SECTIONS]
    pruned_years = [int(y) for y in years if study.prunes_sections(int(y))]
    keep = (
        ~F.col("year").isin(pruned_years)
        | ((F.col("level") == "R") & F.col("section").isin(sections))
        | ((F.col("level") == "H") & F.col("section").isin(hh_sections))
    )
    return cat.where(keep)


def plan_files(
    spark: SparkSession,
    layout_files: DataFrame,
    file_listing: DataFrame,
    study: Study,
    years,
    request: dict,
    legacy: dict | None = None,
    household_codes=TIEBREAKERS,
    prune: bool = True,
    stems=None,
    require_data: bool = True,
    skip_households_without=TIEBREAKERS,
) -> list[FileSpec]:
    """Selects the files of ``years`` that a request reads and the fields each one supplies.

    Files come from the file catalog of ``study``; ``stems`` optionally restricts them.  Each
    file gets the layout's ``HHID`` and ``PN`` fields plus the requested physical names it
    declares (matched ignoring case).  From 2002 the household tiebreakers are read from
    household files even when not requested.  Files are given a role: respondent when the
    layout has ``PN``; household when it has every code of ``skip_households_without``;
    otherwise the file is skipped with a warning.  Its slot is its place among the year's files.

    Raises ``ValueError`` naming the year when a year has no selected file, and naming the
    year and sections when a selected layout has no data file (an incomplete download).
    """
    years = [int(y) for y in years]
    catalog = file_catalog(file_listing, [study])
    selected = _select_files(catalog, study, years, request, household_codes, prune)
    if stems is not None:
        selected = selected.where(F.col("stem").isin([s.upper() for s in stems]))

    xwalk = crosswalk_rows(study, years, request, legacy)
    for year in years:
        if study.kind == "core" and year >= 2002:
            have = {alias for (y, _, _, alias, _) in xwalk if y == year}
            base = len(xwalk)
            for k, code in enumerate(household_codes):
                if code not in have:
                    xwalk.append((year, code, study.physical_name(year, code), code, base + k))
    # physical name -> the columns that it fills, with their request order, per year
    wanted: dict[int, dict[str, dict[str, int]]] = {}
    for year, _code, physical, alias, order in xwalk:
        wanted.setdefault(year, {}).setdefault(physical.upper(), {}).setdefault(alias, order)
    names = sorted({"HHID", "PN", *[n for w in wanted.values() for n in w]})

    # Two small, independent reads of metadata run side by side: the selected files, and the
    # requested fields of every layout (filtered by name in the scan's projection).
    files_df = selected.select(
        "study", "year", "stem", "level", "section", "layout_path", "data_path"
    )
    fields_df = (
        layout_catalog(layout_files)
        .where(F.col("name").isin(names))
        .select("path", "name", "kind", "start_pos", "end_pos")
    )
    with ThreadPoolExecutor(max_workers=2) as pool:
        files_job = pool.submit(files_df.collect)
        fields_job = pool.submit(fields_df.collect)
        files, fields = files_job.result(), fields_job.result()
    by_layout: dict[str, list] = {}
    for f in fields:
        by_layout.setdefault(f["path"], []).append(f)

    specs: dict[tuple, FileSpec] = {}
    for r in files:
        spec = FileSpec(r["study"], r["year"], r["stem"], r["level"], r["section"],
                        r["layout_path"], r["data_path"])
        specs[(r["year"], r["stem"])] = spec
        matches = []
        for f in by_layout.get(r["layout_path"], []):
            if f["name"] == "HHID":
                spec.hhid = spec.hhid or Field("hhid", f["kind"], f["start_pos"], f["end_pos"], "HHID")
            elif f["name"] == "PN":
                spec.pn = spec.pn or Field("pn", f["kind"], f["start_pos"], f["end_pos"], "PN")
            for alias, order in wanted.get(r["year"], {}).get(f["name"], {}).items():
                matches.append((order, Field(alias, f["kind"], f["start_pos"], f["end_pos"], f["name"])))
        for _, fld in sorted(matches, key=lambda m: m[0]):
            spec.requested.append(fld)
            # Several codes may name one column (the legacy map); the first in request order wins.
            spec.fields.setdefault(fld.alias, fld)

    out: list[FileSpec] = []
    for year in years:
        year_specs = sorted((s for s in specs.values() if s.year == year), key=lambda s: s.stem)
        if not year_specs:
            raise ValueError(f"no {study.name} file matches the request in survey year {year}")
        missing = [s for s in year_specs if s.data_path is None or s.layout_path is None]
        if missing and require_data:
            secs = ", ".join(s.section or s.stem for s in missing)
            raise ValueError(
                f"survey year {year}: selected layouts have no data file (sections {secs}); "
                "the download looks incomplete"
            )
        slot = 0
        for s in year_specs:
            if s.data_path is None or s.hhid is None:
                continue
            if s.pn is not None:
                s.role = RESPONDENT
            elif s.has_all(skip_households_without):
                s.role = HOUSEHOLD
            else:
                warnings.warn(
                    f"survey year {year}: household file {s.stem} has no "
                    f"{', '.join(skip_households_without)} and is skipped",
                    stacklevel=2,
                )
                continue
            s.slot = slot
            slot += 1
            out.append(s)
    return out


# ------------------------------------------------------------------------------------------
# Reading many files at once
# ------------------------------------------------------------------------------------------


def output_types(specs: list[FileSpec], text_aliases=TIEBREAKERS) -> dict[str, str]:
    """One type per alias: text when any file stores it as text (or it is a tiebreaker),
    otherwise double."""
    types: dict[str, str] = {}
    for s in specs:
        for a, f in s.fields.items():
            if a in text_aliases or f.kind == "string":
                types[a] = "string"
            else:
                types.setdefault(a, "double")
    return types


def _spec_frame(spark: SparkSession, specs: list[FileSpec], aliases: list[str]) -> DataFrame:
    cols = [
        T.StructField("path", T.StringType()),
        T.StructField("study", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("stem", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("hhid__s", T.IntegerType()),
        T.StructField("hhid__l", T.IntegerType()),
        T.StructField("pn__s", T.IntegerType()),
        T.StructField("pn__l", T.IntegerType()),
    ]
    for i, _ in enumerate(aliases):
        cols += [
            T.StructField(f"f{i}__s", T.IntegerType()),
            T.StructField(f"f{i}__l", T.IntegerType()),
            T.StructField(f"f{i}__k", T.StringType()),
        ]
    rows = []
    for s in specs:
        row = [s.data_path, s.study, s.year, s.stem, s.role, s.slot,
               s.hhid.start, s.hhid.length,
               s.pn.start if s.pn else None, s.pn.length if s.pn else None]
        for a in aliases:
            f = s.fields.get(a)
            row += [f.start, f.length, f.kind] if f else [None, None, None]
        rows.append(tuple(row))
    frame = literal_frame(spark, rows, T.StructType(cols))
    # All fields of a file in one array, to ask whether a record holds anything at all.
    names = ["hhid", "pn", *[f"f{i}" for i, _ in enumerate(aliases)]]
    spans = F.array(*[F.struct(F.col(f"{n}__s").alias("start"), F.col(f"{n}__l").alias("length")) for n in names])
    return frame.withColumn("spans", F.filter(spans, lambda span: span["start"].isNotNull()))


def read_files(
    spark: SparkSession,
    data_lines: DataFrame,
    specs: list[FileSpec],
    aliases: list[str] | None = None,
    types: dict[str, str] | None = None,
    drop_blank: bool = True,
    keep_line: bool = False,
    mark_unanswered: bool = False,
) -> DataFrame:
    """Parses the records of every file in ``specs`` in one pass.

    Returns ``path, study, year, stem, role, slot, line_no, hhid, pn`` and one column per alias
    (null where a file lacks the field).  With ``drop_blank``, records whose ids and fields are
    all blank are left out.  With ``mark_unanswered``, numbers that fill their field with a
    don't-know or refused code become NaN.
    """
    if not specs:
        raise ValueError("no files to read")
    types = types or output_types(specs)
    aliases = list(aliases) if aliases is not None else list(types)
    spec_df = _spec_frame(spark, specs, aliases)
    paths = [s.data_path for s in specs]
    lines = data_lines.where(F.col("path").isin(paths)).select(
        "path", "line_no", "line", record_bytes("line").alias("_record")
    )
    joined = lines.join(spec_df, "path")
    line = F.col("_record")
    ids = [field_text(line, F.col(f"{name}__s"), F.col(f"{name}__l")) for name in ("hhid", "pn")]
    hhid, pn = map(parse_text, ids)
    values = []
    for i, a in enumerate(aliases):
        text = field_text(line, F.col(f"f{i}__s"), F.col(f"f{i}__l"))
        kind = F.col(f"f{i}__k")
        if types.get(a, "double") == "string":
            # Respondent numbers have three digits; other numbers stay as short as they are.
            v = tiebreak_text(text, kind, 3 if a in TIEBREAKERS else 1)
        else:
            # A double column only comes from files that declare the field numeric.
            v = parse_number(text)
            if mark_unanswered:
                v = F.when(fills_field_with_code(v, F.col(f"f{i}__l")), F.lit(float("nan"))).otherwise(v)
        values.append(v.alias(a))
    extra = [F.regexp_replace("line", r"\r\z", "").alias("line")] if keep_line else []
    if drop_blank:
        filled = F.exists("spans", lambda span: field_text(line, span["start"], span["length"]).isNotNull())
        joined = joined.where(ids[0].isNotNull() | filled)
    return joined.select(
        "path", "study", "year", "stem", "role", "slot", "line_no",
        hhid.alias("hhid"), pn.alias("pn"), *values, *extra,
    )
