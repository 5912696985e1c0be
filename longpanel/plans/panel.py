"""Long panels from the fixed-width files: one row per person per wave.

For every survey year the files that can hold a requested variable are read (all eligible
files in years whose variables have unrelated codes), respondent sections are put side by side
on ``(hhid, pn)``, one record per household is attached on ``hhid``, and the year is tagged with
its wave.  Years are then stacked and exact duplicate rows removed.

All years are built together rather than year by year: one scan parses the selected files, one
grouping puts each person's records side by side, and another attaches the households.  The number
of shuffles depends neither on the years nor on the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longpanel.config import (
    ASSET_REQUEST,
    CODE_ORDER,
    CORE,
    CORE_REQUEST,
    CORE_YEARS,
    DOCUMENTED_ORDER,
    LEGACY_REQUEST,
    SUPPLEMENT,
    SUPPLEMENT_REQUEST,
    SUPPLEMENT_YEARS,
    TIEBREAKERS,
    Study,
)
from longpanel.functions.keys import person_key
from longpanel.functions.waves import align_wave, wave_from_year
from longpanel.operators.combine import NULL_KEY_PREFIX, unsalt_key
from longpanel.operators.households import pick_column
from longpanel.sources import tables as tb
from longpanel.sources.fixed_width import (
    HOUSEHOLD,
    RESPONDENT,
    FileSpec,
    output_types,
    plan_files,
    read_files,
)

PANEL_COLUMNS = ["hhid", "pn", *dict.fromkeys(CORE_REQUEST.values()), "wave", "hhidpn"]


def in_file_order(specs: list[FileSpec], aliases) -> list[tuple[str, int, str]]:
    """(role, slot, alias) of every file place that supplies one of ``aliases``: by file name
    within a year, then by the order of ``aliases``."""
    held = {(s.slot, aliases.index(a), s.role) for s in specs for a in s.fields if a in aliases}
    return [(role, slot, aliases[k]) for slot, k, role in sorted(held)]


def merge_records(records: DataFrame, specs: list[FileSpec], order_by=CODE_ORDER, distinct: bool = True) -> DataFrame:
    """Puts the records of each person side by side and attaches their household's record.

    ``records`` are all files of ``specs`` read together (see
    :func:`longpanel.sources.fixed_width.read_files`).  Returns ``year, hhid, pn`` and a struct
    for each place of a file, ``R0``, ``H1`` ..., with the fields that such files supply.

    One grouping by person holds an array of records for each respondent file, so a person with k
    records in one file and m in another gets k x m rows.  One record is chosen for each household
    file in the same grouping and copied to the members within the household.  Households without
    a member keep a row with a null person.  Blank ids never match, and each such record gets a
    group of its own, so that they spread over all tasks.
    """
    places = sorted({(s.slot, s.role) for s in specs})

    def fields(role, slot):
        found = dict.fromkeys(a for s in specs if (s.role, s.slot) == (role, slot) for a in s.fields)
        return [a for a in records.columns if a in found]

    own = F.concat(F.lit(NULL_KEY_PREFIX), "path", F.lit(":"), F.col("line_no").cast("string"))
    person = F.col("role") == RESPONDENT
    keyed = records.where(person | F.col("hhid").isNotNull()).withColumns(
        {"hhid": F.coalesce("hhid", own), "pn": F.when(person, F.coalesce("pn", own))}
    )
    collect = F.collect_set if distinct else F.collect_list
    chosen = []
    for slot, role in places:
        here = (F.col("role") == role) & (F.col("slot") == slot)
        names = fields(role, slot)
        if role == RESPONDENT:
            record = F.struct(F.lit(True).alias("_here"), *names)
            chosen.append(collect(F.when(here, record)).alias(f"{role}{slot}"))
        else:
            chosen.append(pick_column(order_by, names, where=here).alias(f"{role}{slot}"))
    found = keyed.groupBy("year", "hhid", "pn").agg(*chosen)

    households = [f"{role}{slot}" for slot, role in places if role == HOUSEHOLD]
    if households:
        household = Window.partitionBy("year", "hhid")
        found = found.withColumns(
            {
                "_member": F.max(F.col("pn").isNotNull()).over(household),
                **{name: F.max(f"{name}._v").over(household) for name in households},
            }
        ).where(F.col("pn").isNotNull() | ~F.col("_member"))
    for slot, role in places:
        if role == RESPONDENT:
            found = found.withColumn(f"{role}{slot}", F.explode_outer(f"{role}{slot}"))
    return unsalt_key(unsalt_key(found, "hhid"), "pn").drop("_member")


def read_waves(
    spark: SparkSession,
    base_dir: str,
    study: Study,
    years,
    request: dict,
    legacy: dict | None = None,
    order_by=CODE_ORDER,
    distinct: bool = True,
    households: bool = True,
    stems=None,
    prune: bool = True,
    clean_codes: bool = False,
) -> DataFrame:
    """Wave frames of ``years`` stacked into one frame.

    Returns ``year, hhid, pn``, the columns of both requests (null in years that lack them) and
    ``wave``.  With ``distinct``, exact duplicate records are dropped within each file before they
    are merged and exact duplicate rows after, which leaves the same rows as de-duplicating the
    merged result but keeps repeated records from multiplying.  With ``clean_codes``, don't-know
    and refused codes become null in the end; until then they are NaN, so that no other file's
    value takes their place.
    """
    years = [int(y) for y in years]
    specs = plan_files(
        spark,
        tb.read_table(spark, base_dir, tb.LAYOUT_FILES),
        tb.read_table(spark, base_dir, tb.FILE_LISTING),
        study, years, request, legacy, stems=stems, prune=prune,
    )
    if not households:
        specs = [s for s in specs if s.role == RESPONDENT]
    types = output_types(specs)
    records = read_files(
        spark, tb.read_table(spark, base_dir, tb.DATA_LINES), specs, None, types, mark_unanswered=clean_codes
    )
    merged = merge_records(records, specs, order_by, distinct)
    wave = wave_from_year(F.col("year"))
    if study.kind == "supplement":
        wave = align_wave(wave)
    columns = []
    for name in dict.fromkeys([*request.values(), *(legacy or {}).values()]):
        kind = types.get(name, "string" if name in TIEBREAKERS else "double")
        parts = [F.col(f"{role}{slot}.{name}") for role, slot, _ in in_file_order(specs, [name])]
        value = F.coalesce(*parts) if parts else F.lit(None).cast(kind)
        if clean_codes and kind == "double":
            value = F.when(~F.isnan(value), value)
        columns.append(value.alias(name))
    out = merged.select(F.col("year").cast("int").alias("year"), "hhid", "pn", *columns, wave.alias("wave"))
    return out.distinct() if distinct else out


def person_waves(spark: SparkSession, base_dir: str, study: Study = CORE, years=CORE_YEARS, request=CORE_REQUEST,
                 legacy=LEGACY_REQUEST) -> DataFrame:
    """The distinct ``hhidpn`` and ``wave`` of the panel that a request gives, from ids alone.

    One grouping by household lists the persons in any respondent file.  A household without a
    member counts as a null person, as in the panel.
    """
    specs = plan_files(
        spark, tb.read_table(spark, base_dir, tb.LAYOUT_FILES), tb.read_table(spark, base_dir, tb.FILE_LISTING),
        study, years, request, legacy,
    )
    records = read_files(spark, tb.read_table(spark, base_dir, tb.DATA_LINES), specs)
    person = F.col("role") == RESPONDENT
    # Collected sets leave nulls out, so a blank person number is marked.
    member = F.when(person, F.coalesce("pn", F.lit(NULL_KEY_PREFIX)))
    households = (
        records.where(person | F.col("hhid").isNotNull()).groupBy("year", "hhid").agg(F.collect_set(member).alias("pn"))
    )
    persons = unsalt_key(households.select("year", "hhid", F.explode_outer("pn").alias("pn")), "pn")
    wave = wave_from_year("year")
    if study.kind == "supplement":
        wave = align_wave(wave)
    return persons.select(person_key("hhid", "pn").alias("hhidpn"), wave.alias("wave")).distinct()


def _with_person_key(df: DataFrame) -> DataFrame:
    return df.withColumn("hhidpn", person_key("hhid", "pn"))


def core_panel(spark: SparkSession, base_dir: str, order_by=CODE_ORDER, years=CORE_YEARS,
               request=CORE_REQUEST, legacy=LEGACY_REQUEST, clean_codes: bool = False) -> DataFrame:
    """The core long panel for the standard request, 1992-2018: one row per distinct
    person-wave record, with ``hhidpn`` = ``hhid`` followed by ``pn``."""
    df = read_waves(spark, base_dir, CORE, years, request, legacy, order_by=order_by,
                    clean_codes=clean_codes)
    aliases = list(dict.fromkeys(request.values()))
    return _with_person_key(df).select("hhid", "pn", *aliases, "wave", "hhidpn")


def core_panel_documented_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The core panel with each household's record chosen by the documented order:
    financial, then family, then coverscreen respondent."""
    return core_panel(spark, base_dir, order_by=DOCUMENTED_ORDER)


def core_panel_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The core panel with don't-know and refused codes, such as 998 in a field of three
    characters, turned into missing answers."""
    return core_panel(spark, base_dir, clean_codes=True)


def core_panel_with_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The core panel with the household asset questions, which adds each year's asset
    section household file (reduced like the housing section) to the read."""
    request = {**CORE_REQUEST, **ASSET_REQUEST}
    df = read_waves(spark, base_dir, CORE, CORE_YEARS, request, LEGACY_REQUEST)
    return _with_person_key(df).select(*PANEL_COLUMNS, *ASSET_REQUEST.values())


def supplement_person_waves(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct persons and aligned waves of the supplement panel."""
    return person_waves(spark, base_dir, SUPPLEMENT, SUPPLEMENT_YEARS, SUPPLEMENT_REQUEST, None)


def supplement_panel(spark: SparkSession, base_dir: str, years=SUPPLEMENT_YEARS,
                     request=SUPPLEMENT_REQUEST) -> DataFrame:
    """The mail supplement as a long panel whose waves are aligned to the preceding core wave
    (2001 joins wave 5.0)."""
    df = read_waves(spark, base_dir, SUPPLEMENT, years, request)
    return _with_person_key(df).select("hhid", "pn", *request.values(), "wave", "hhidpn")


WAVE_FRAME_REQUEST = {k: v for k, v in CORE_REQUEST.items() if k != "p170"}


def wave_frame(spark: SparkSession, base_dir: str, year: int = 2016,
               request=WAVE_FRAME_REQUEST) -> DataFrame:
    """One survey year's frame: respondent sections side by side, one household record
    attached per household, tagged with the wave.  Repeated records are kept."""
    df = read_waves(spark, base_dir, CORE, [year], request, LEGACY_REQUEST, distinct=False)
    return df.select("hhid", "pn", *dict.fromkeys(request.values()), "wave")


def wave_frames(spark: SparkSession, base_dir: str, years=CORE_YEARS) -> DataFrame:
    """The wave frames of the given survey years together, told apart by ``wave``.  Repeated
    records are kept; a year without a matching file raises an error that names it."""
    df = read_waves(spark, base_dir, CORE, years, CORE_REQUEST, LEGACY_REQUEST, distinct=False)
    return df.select("hhid", "pn", *dict.fromkeys(CORE_REQUEST.values()), "wave")


def legacy_year_frame(spark: SparkSession, base_dir: str, year: int = 2000) -> DataFrame:
    """A wave frame of a year before 2002, read under the legacy naming map: every eligible
    file is read, household files without tiebreakers are skipped."""
    df = read_waves(spark, base_dir, CORE, [year], CORE_REQUEST, LEGACY_REQUEST, distinct=False)
    return df.select("hhid", "pn", *dict.fromkeys(LEGACY_REQUEST.values()), "wave")


MERGE_REQUEST = {
    k: v for k, v in CORE_REQUEST.items() if k[0] in "abp" and k != "p170" and k not in TIEBREAKERS
}


def merge_respondent_sections(spark: SparkSession, base_dir: str, year: int = 2016,
                              request=MERGE_REQUEST) -> DataFrame:
    """One year's respondent sections full-outer-joined on ``(hhid, pn)``, without households."""
    df = read_waves(spark, base_dir, CORE, [year], request, LEGACY_REQUEST,
                    distinct=False, households=False)
    return df.select("hhid", "pn", *dict.fromkeys(request.values()))
