"""The download tree as tables: eligible layouts per survey year, paired with their data files.

Everything here reads ``file_listing`` (a path, size and time per file) and never opens a data
file.  Years, stems, sections and levels come from folder and file names by the rules of a
:class:`~longpanel.config.Study`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longpanel.config import STUDIES, Study


def _split_path(listing: DataFrame) -> DataFrame:
    return listing.select(
        "path",
        "size_bytes",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
    ).withColumn("file_stem", F.upper(F.substring_index("file_name", ".", 1)))


def _study_layouts(files: DataFrame, study: Study) -> DataFrame:
    year = study.year_of_layout_dir(F.col("folder"))
    cand = files.withColumn("year", year).where(
        F.col("year").isNotNull() & F.lower("file_name").contains("sas")
    )
    last = F.substring(F.col("file_stem"), -1, 1)
    eligible = (F.col("year") < 1996) | last.isin("R", "H")
    cand = cand.where(eligible)
    is_program = F.lower("file_name") == F.concat(F.lower("file_stem"), F.lit(".sas"))
    return cand.groupBy("year", F.col("file_stem").alias("stem")).agg(
        F.min(F.when(is_program, F.col("path"))).alias("layout_path")
    ).withColumn("study", F.lit(study.name)).withColumn(
        "data_dir", study.data_dir(F.col("year"))
    )


def file_catalog(file_listing: DataFrame, studies=STUDIES) -> DataFrame:
    """Eligible section layouts of every survey year, each paired with its data file.

    Columns: ``study``, ``year``, ``stem`` (upper case), ``section`` and ``level`` (core
    stems from 1996 only: the stem without its first three and last two characters, and its
    last character), ``layout_path`` and ``data_path`` (null when the data folder holds no
    non-empty file named ``stem.da``, ignoring case).
    """
    files = _split_path(file_listing)
    layouts = reduce(DataFrame.unionByName, [_study_layouts(files, s) for s in studies])
    data = files.where(
        (F.lower("file_name") == F.concat(F.lower("file_stem"), F.lit(".da")))
        & (F.col("size_bytes") > 0)
    ).select(
        F.col("folder").alias("data_dir"),
        F.col("file_stem").alias("stem"),
        F.col("path").alias("data_path"),
    )
    data = data.groupBy("data_dir", "stem").agg(F.min("data_path").alias("data_path"))
    joined = layouts.join(data, ["data_dir", "stem"], "left")
    core_from_1996 = (F.col("study") == "core") & (F.col("year") >= 1996)
    stem_len = F.length("stem")
    section = F.when(core_from_1996, F.expr("substring(stem, 4, length(stem) - 5)"))
    level = F.when(core_from_1996, F.substring(F.col("stem"), -1, 1))
    return joined.select(
        "study",
        F.col("year").cast("int").alias("year"),
        "stem",
        F.when(stem_len >= 5, section).alias("section"),
        level.alias("level"),
        "layout_path",
        "data_path",
    )


def incomplete_downloads(file_listing: DataFrame, studies=STUDIES) -> DataFrame:
    """Eligible layouts without a usable data file: ``problem`` is ``empty`` when the data
    folder holds a zero-byte file of that stem, ``missing`` when it holds none."""
    catalog = file_catalog(file_listing, studies).where(F.col("data_path").isNull())
    files = _split_path(file_listing).where(
        F.lower("file_name") == F.concat(F.lower("file_stem"), F.lit(".da"))
    )
    by_stem = files.groupBy(F.col("folder").alias("data_dir"), F.col("file_stem").alias("stem")).agg(
        F.count("*").alias("n")
    )
    studies_dirs = reduce(
        DataFrame.unionByName,
        [
            catalog.where(F.col("study") == s.name).withColumn("data_dir", s.data_dir(F.col("year")))
            for s in studies
        ],
    )
    joined = studies_dirs.join(by_stem, ["data_dir", "stem"], "left")
    return joined.select(
        "study",
        "year",
        "stem",
        F.when(F.col("n").isNotNull(), F.lit("empty")).otherwise(F.lit("missing")).alias("problem"),
    )


def wave_calendar(file_listing: DataFrame, studies=STUDIES) -> DataFrame:
    """Wave number of every survey year in the catalog, and the core wave it joins to."""
    from longpanel.functions.waves import align_wave, wave_from_year

    years = file_catalog(file_listing, studies).select("study", "year").distinct()
    wave = wave_from_year(F.col("year"))
    return years.select(
        "study",
        "year",
        wave.alias("wave"),
        F.when(F.col("study") == "core", wave).otherwise(align_wave(wave)).alias("aligned_wave"),
    )
