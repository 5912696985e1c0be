"""Joining the four sources into one person-wave table, and the checks around those joins.

Sources are joined with full outer joins on ``(hhidpn, wave)`` in a fixed order: core panel,
wide core, wide supplement, supplement.  Null keys never match.  Person ids and household
numbers are taken from the first source that has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.config import (
    CORE_REQUEST,
    CORE_YEARS,
    LEGACY_REQUEST,
    RACE_PATTERNS,
    RISK_LEGACY_REQUEST,
    RISK_REQUEST,
    WIDE_SUPPLEMENT_PATTERNS,
)
from longpanel.operators.combine import join_sources, wave_coverage
from longpanel.plans.building import build_all
from longpanel.plans.panel import PANEL_COLUMNS, core_panel, person_waves, supplement_panel
from longpanel.plans.wide import (
    long_panel,
    wide_core,
    wide_core_panel,
    wide_core_race_panel,
    wide_supplement,
    wide_supplement_panel,
)
from longpanel.sources import tables as tb
from longpanel.sources.csv_sink import write_csv
from longpanel.sources.storage import run_dir, table_dir
from longpanel.sources.tree import read_tree

KEYS = ["hhidpn", "wave"]
RACE_COLUMNS = ["sracem", "raracem"]
SPENDING_COLUMNS = ["hctots", "hcdurs", "hcndur", "hctotc"]
SUPPLEMENT_COLUMNS = ["rauto_pur_f", "rrefrig_pur_f", "rwasherdrier_pur_f", "rdishwasher_pur_f", "rtv_pur_f"]


def _values(df: DataFrame, keep) -> DataFrame:
    return df.select(*KEYS, *keep)


def saved_with_csv(df: DataFrame, csv_path: str) -> DataFrame:
    """Computes ``df`` once into a table of its own, writes that as CSV, and returns the table."""
    spark = df.sparkSession
    path = run_dir(spark, "assembled")
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    write_csv(table, csv_path)
    return table


def core_and_wide_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core panel full-outer-joined with the wide core race panel."""
    core, race = build_all(
        lambda: core_panel(spark, base_dir), lambda: wide_core_race_panel(spark, base_dir)
    )
    return join_sources([core, _values(race, RACE_COLUMNS)], KEYS).select(*PANEL_COLUMNS, *RACE_COLUMNS)


def assemble_core_and_wide_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standard run: core panel with the wide core race panel, written as
    ``all_data.csv`` under the session's shared folder."""
    df = core_and_wide_core(spark, base_dir)
    return saved_with_csv(df, table_dir(spark, "all_data.csv", base_dir))


def assemble_core_and_supplement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core panel full-outer-joined with the supplement panel, written as CSV."""
    core, supp = build_all(lambda: core_panel(spark, base_dir), lambda: supplement_panel(spark, base_dir))
    supp = supp.select(*KEYS, "hhid", "pn", *SUPPLEMENT_COLUMNS)
    df = join_sources([core, supp], KEYS).select(*PANEL_COLUMNS, *SUPPLEMENT_COLUMNS)
    return saved_with_csv(df, table_dir(spark, "core_and_supplement.csv", base_dir))


def four_sources(spark: SparkSession, base_dir: str, flags: bool = False) -> DataFrame:
    """Core, wide core, wide supplement and supplement joined on person and wave.  With
    ``flags``, boolean columns ``from_<source>`` mark the sources a row came from."""
    core, race, spend, supp = build_all(
        lambda: core_panel(spark, base_dir),
        lambda: wide_core_race_panel(spark, base_dir),
        lambda: wide_supplement_panel(spark, base_dir),
        lambda: supplement_panel(spark, base_dir),
    )
    parts = [
        ("core", core, []),
        ("wide_core", _values(race, RACE_COLUMNS), RACE_COLUMNS),
        ("wide_supplement", _values(spend, SPENDING_COLUMNS), SPENDING_COLUMNS),
        ("supplement", supp.select(*KEYS, "hhid", "pn", *SUPPLEMENT_COLUMNS), SUPPLEMENT_COLUMNS),
    ]
    frames = [df.withColumn(f"from_{name}", F.lit(True)) if flags else df for name, df, _ in parts]
    joined = join_sources(frames, KEYS)
    cols = [*PANEL_COLUMNS, *RACE_COLUMNS, *SPENDING_COLUMNS, *SUPPLEMENT_COLUMNS]
    if flags:
        cols += [F.coalesce(F.col(f"from_{n}"), F.lit(False)).alias(f"from_{n}") for n, _, _ in parts]
    return joined.select(*cols)


def assemble(
    spark: SparkSession,
    base_dir: str,
    core_request=CORE_REQUEST,
    legacy_request=LEGACY_REQUEST,
    core_years=CORE_YEARS,
    wide_core_patterns=RACE_PATTERNS,
    wide_supplement_patterns=(),
    supplement_request=None,
) -> DataFrame:
    """The person-wave table of the requested sources, joined on ``(hhidpn, wave)`` in the
    order core, wide core, wide supplement, supplement.  The core panel is always read; a
    wide file is read when it has patterns and the supplement when it has a request.  Columns:
    the core panel's, then each further source's values."""
    core = core_panel(spark, base_dir, years=core_years, request=core_request, legacy=legacy_request)
    frames, extra = [core], []
    if wide_core_patterns:
        w = long_panel(wide_core(spark, base_dir), wide_core_patterns)
        cols = [c for c in w.columns if c not in KEYS]
        frames.append(w.select(*KEYS, *cols))
        extra += cols
    if wide_supplement_patterns:
        w = long_panel(wide_supplement(spark, base_dir), wide_supplement_patterns)
        cols = [c for c in w.columns if c not in KEYS]
        frames.append(w.select(*KEYS, *cols))
        extra += cols
    if supplement_request:
        supp = supplement_panel(spark, base_dir, request=supplement_request)
        cols = list(dict.fromkeys(supplement_request.values()))
        frames.append(supp.select(*KEYS, "hhid", "pn", *cols))
        extra += cols
    return join_sources(frames, KEYS).select(*core.columns, *extra)


def assemble_four_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four sources in one person-wave table, written as CSV."""
    df = four_sources(spark, base_dir)
    return saved_with_csv(df, table_dir(spark, "four_sources.csv", base_dir))


def assemble_files(spark: SparkSession, root: str) -> DataFrame:
    """All four sources assembled from the downloaded files below ``root``, written as
    ``all_data.csv``."""
    wanted = {tb.WIDE_CORE: RACE_PATTERNS, tb.WIDE_SUPPLEMENT: WIDE_SUPPLEMENT_PATTERNS}
    df = four_sources(spark, read_tree(spark, root, wanted))
    return saved_with_csv(df, f"{run_dir(spark, 'assembled_files')}/all_data.csv")


def assemble_risk_request(spark: SparkSession, base_dir: str, last_year: int = 2016) -> DataFrame:
    """Job loss, financial risk and hospital costs from the core study, joined with the other
    three sources.  Every source and every join is stored once, and the number of answers per
    wave in each is written beside it under ``coverage``."""
    root = run_dir(spark, "risk_request")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        table = spark.read.schema(df.schema).parquet(f"{root}/{name}")
        wave_coverage(table).write.parquet(f"{root}/coverage/{name}")
        return table

    years = [year for year in CORE_YEARS if year <= last_year]
    core = core_panel(spark, base_dir, years=years, request=RISK_REQUEST, legacy=RISK_LEGACY_REQUEST)
    joined = saved(core, "core")
    columns = list(joined.columns)
    for name, panel in [
        ("wide_core", wide_core_panel),
        ("wide_supplement", wide_supplement_panel),
        ("supplement", supplement_panel),
    ]:
        source = saved(panel(spark, base_dir), name)
        columns += [c for c in source.columns if c not in columns]
        joined = saved(join_sources([joined, source], KEYS), f"joined_{name}")
    return joined.select(*columns)


def coverage_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wave of the four-source table: rows, rows from each source, rows from all four."""
    df = four_sources(spark, base_dir, flags=True).where(F.col("wave").isNotNull())
    names = ["core", "wide_core", "wide_supplement", "supplement"]
    all_four = F.col("from_core") & F.col("from_wide_core") & F.col("from_wide_supplement") & F.col("from_supplement")
    return df.groupBy("wave").agg(
        F.count("*").alias("rows"),
        *[F.count(F.when(F.col(f"from_{n}"), 1)).alias(n) for n in names],
        F.count(F.when(all_four, 1)).alias("all_four"),
    )


def core_wide_key_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wave: core persons, how many find a wide-core person-wave, and how many do not."""
    persons, wide = build_all(lambda: person_waves(spark, base_dir), lambda: wide_core_panel(spark, base_dir))
    persons = persons.where(F.col("hhidpn").isNotNull())
    wide = wide.select(*KEYS).withColumn("matched", F.lit(True))
    joined = persons.join(wide, KEYS, "left")
    agg = joined.groupBy("wave").agg(
        F.count("*").alias("core_persons"), F.count("matched").alias("matched")
    )
    return agg.select("wave", "core_persons", "matched", (F.col("core_persons") - F.col("matched")).alias("core_only"))


def core_rows_without_wide_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core panel rows with no wide-core person-wave (rows with a null key are listed)."""
    core, wide = build_all(lambda: core_panel(spark, base_dir), lambda: wide_core_panel(spark, base_dir))
    return core.join(wide.select(*KEYS), KEYS, "left_anti").select(*PANEL_COLUMNS)


def core_wide_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core panel rows with their wide-core marital status, age and income."""
    core, wide = build_all(lambda: core_panel(spark, base_dir), lambda: wide_core_panel(spark, base_dir))
    return core.join(wide, KEYS, "inner").select(*PANEL_COLUMNS, "rmstat", "ragey_b", "hitot")
