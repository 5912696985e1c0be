"""Jobs over the study's metadata: layout programs, the download tree and wide-file headers.

These read only small tables (layout programs, the file listing, column headers), but are
written as ordinary Spark jobs so that they run next to the data and feed the readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.config import (
    CORE,
    CORE_REQUEST,
    CORE_YEAR_LETTERS,
    HOUSEHOLD_SECTIONS,
    LEGACY_REQUEST,
    STUDIES,
    wanted_sections,
)
from longpanel.functions.waves import feature_from_name, wave_from_name
from longpanel.sources import catalog as cat
from longpanel.sources import layouts
from longpanel.sources import tables as tb


def path_study(path) -> F.Column:
    """``core`` for paths under ``core/``, ``supplement`` under ``mail/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.startswith("core/"), F.lit("core")).when(p.startswith("mail/"), F.lit("supplement"))


def path_year(path) -> F.Column:
    """Survey year named by a path's second folder: ``hYY`` (19YY from 92, else 20YY),
    ``mailYY`` or ``mailYYYY``."""
    p = F.col(path) if isinstance(path, str) else path
    folder = F.regexp_extract(p, r"^[^/]+/([^/]+)", 1)
    core_yy = F.regexp_extract(folder, r"^h([0-9]{2})(sas|da|sta)?$", 1)
    mail = F.regexp_extract(folder, r"^mail([0-9]{2}|[0-9]{4})$", 1)
    core_year = F.when(core_yy.cast("int") >= 92, F.lit(1900) + core_yy.cast("int")).otherwise(
        F.lit(2000) + core_yy.cast("int")
    )
    mail_year = F.when(F.length(mail) == 2, F.lit(2000) + mail.cast("int")).otherwise(mail.cast("int"))
    return (
        F.when(core_yy != "", core_year).when(mail != "", mail_year)
    ).cast("int")


def path_stem(path) -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.regexp_extract(p, r"([^/]*)$", 1), ".", 1)


def layout_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of every layout program: name, kind and character positions."""
    return layouts.layout_catalog(tb.read_table(spark, base_dir, tb.LAYOUT_FILES))


def layout_label_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every variable description of every layout's LABEL block."""
    return layouts.label_catalog(tb.read_table(spark, base_dir, tb.LAYOUT_FILES))


def variable_search(spark: SparkSession, base_dir: str, keyword: str = "INTERVIEW") -> DataFrame:
    """Variables whose description contains ``keyword`` (ignoring case), with the study, year
    and file they come from: a searchable codebook."""
    labels = layout_label_catalog(spark, base_dir)
    hits = labels.where(F.instr(F.lower("label"), keyword.lower()) > 0)
    return hits.select(
        path_study("path").alias("study"),
        path_year("path").alias("year"),
        path_stem("path").alias("stem"),
        "name",
        "label",
    )


def file_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible section layouts of every survey year, paired with their data files."""
    return cat.file_catalog(tb.read_table(spark, base_dir, tb.FILE_LISTING), STUDIES)


def incomplete_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible layouts whose data file is missing or empty."""
    return cat.incomplete_downloads(tb.read_table(spark, base_dir, tb.FILE_LISTING), STUDIES)


def wave_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wave number of every survey year, and the core wave an off-year survey joins to."""
    return cat.wave_calendar(tb.read_table(spark, base_dir, tb.FILE_LISTING), STUDIES)


def variable_crosswalk(spark: SparkSession, base_dir: str, request=CORE_REQUEST,
                       legacy=LEGACY_REQUEST) -> DataFrame:
    """Physical name and output name of each requested code in every core year of the
    catalog; before 2002 every legacy code is tried in every year."""
    years = file_catalog(spark, base_dir).where(F.col("study") == CORE.name).select("year").distinct()

    def pairs(d):
        return F.array(*[F.struct(F.lit(c).alias("code"), F.lit(a).alias("alias")) for c, a in d.items()])

    letters = F.create_map(*[x for y, l in CORE_YEAR_LETTERS.items() for x in (F.lit(y), F.lit(l))])
    rows = years.select(
        "year", F.inline(F.when(F.col("year") < 2002, pairs(legacy)).otherwise(pairs(request)))
    )
    physical = F.when(F.col("year") < 2002, F.upper("code")).otherwise(
        F.concat(F.element_at(letters, F.col("year")), F.upper("code"))
    )
    return rows.select("year", "code", physical.alias("physical"), "alias")


def select_section_files(spark: SparkSession, base_dir: str, request=CORE_REQUEST) -> DataFrame:
    """Section files of core years 2002-2018 that can hold a requested variable."""
    sections = sorted(wanted_sections(request.keys()))
    hh_sections = [s for s in sections if s in HOUSEHOLD_SECTIONS]
    files = file_catalog(spark, base_dir).where(
        (F.col("study") == CORE.name) & (F.col("year") > 2000)
    )
    keep = ((F.col("level") == "R") & F.col("section").isin(sections)) | (
        (F.col("level") == "H") & F.col("section").isin(hh_sections)
    )
    return files.where(keep).select("year", "stem", "section", "level", "layout_path", "data_path")


def layout_schema_drift(spark: SparkSession, base_dir: str, first_year: int = 2002,
                        last_year: int = 2018) -> DataFrame:
    """Codes whose kind or width differs between core years, found before stacking."""
    fields = layout_catalog(spark, base_dir)
    year = path_year("path")
    core = fields.where(F.col("path").startswith("core/")).withColumn("year", year)
    core = core.where(
        F.col("year").between(first_year, last_year) & ~F.col("name").isin("HHID", "PN")
    )
    per_code = core.groupBy(F.expr("substring(name, 2)").alias("code")).agg(
        F.array_sort(F.collect_set("year")).alias("years"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.array_sort(F.collect_set((F.col("end_pos") - F.col("start_pos") + 1).cast("int"))).alias("widths"),
    )
    return per_code.where(
        (F.size("years") >= 2) & ((F.size("kinds") > 1) | (F.size("widths") > 1))
    ).select("code", "years", "kinds", "widths")


def wide_column_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature and wave of every wide-file column name."""
    cols = tb.read_table(spark, base_dir, tb.DTA_COLUMNS)
    return cols.select(
        "file", "name", feature_from_name("name").alias("feature"), wave_from_name("name").alias("wave")
    )


def wide_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(file, feature, wave) pairs that several column names map to: an empty result means
    the wide-to-long reshape is safe."""
    m = wide_column_map(spark, base_dir)
    g = m.groupBy("file", "feature", "wave").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return g.where(F.size("names") >= 2)


# ------------------------------------------------------------------------------------------
# SQL stating what the jobs return (DuckDB, tables registered as views by name).
# ------------------------------------------------------------------------------------------

WIDE_COLUMN_MAP_SQL = """
SELECT file, name,
       regexp_replace(name, '[0-9]+', '', 'g') AS feature,
       CAST(NULLIF(regexp_extract(name, '([0-9]{1,2})', 1), '') AS DOUBLE) AS wave
FROM dta_columns
"""

WIDE_NAME_COLLISIONS_SQL = f"""
SELECT file, feature, wave, list_sort(list(DISTINCT name)) AS names
FROM ({WIDE_COLUMN_MAP_SQL})
GROUP BY file, feature, wave
HAVING count(DISTINCT name) >= 2
"""

FILE_CATALOG_SQL = """
WITH files AS (
  SELECT path, size_bytes,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS file_name,
         upper(split_part(regexp_extract(path, '([^/]*)$', 1), '.', 1)) AS file_stem
  FROM file_listing
),
layout_dirs AS (
  SELECT 'core' AS study, 1900 + y AS year, printf('core/h%02dsas', y) AS layout_dir, printf('core/h%02dda', y) AS data_dir
  FROM range(92, 100) t(y)
  UNION ALL
  SELECT 'core', 2000 + y, printf('core/h%02dsas', y), printf('core/h%02dda', y) FROM range(0, 92) t(y)
  UNION ALL
  SELECT 'supplement', 2000 + y,
         CASE WHEN 2000 + y = 2001 THEN 'mail/mail01' WHEN 2000 + y = 2009 THEN 'mail/mail2009/sas'
              ELSE 'mail/mail' || CAST(2000 + y AS VARCHAR) END,
         CASE WHEN 2000 + y = 2009 THEN 'mail/mail2009/data'
              WHEN 2000 + y = 2001 THEN 'mail/mail01' ELSE 'mail/mail' || CAST(2000 + y AS VARCHAR) END
  FROM range(0, 100) t(y)
),
layouts AS (
  SELECT d.study, d.year, f.file_stem AS stem, d.data_dir,
         min(CASE WHEN lower(f.file_name) = lower(f.file_stem) || '.sas' THEN f.path END) AS layout_path
  FROM files f JOIN layout_dirs d ON f.folder = d.layout_dir
  WHERE contains(lower(f.file_name), 'sas') AND (d.year < 1996 OR right(f.file_stem, 1) IN ('R', 'H'))
  GROUP BY 1, 2, 3, 4
),
data AS (
  SELECT folder, file_stem, min(path) AS data_path FROM files
  WHERE lower(file_name) = lower(file_stem) || '.da' AND size_bytes > 0
  GROUP BY 1, 2
)
SELECT l.study, CAST(l.year AS INT) AS year, l.stem,
       CASE WHEN l.study = 'core' AND l.year >= 1996 AND length(l.stem) >= 5
            THEN substr(l.stem, 4, length(l.stem) - 5) END AS section,
       CASE WHEN l.study = 'core' AND l.year >= 1996 THEN right(l.stem, 1) END AS level,
       l.layout_path, d.data_path
FROM layouts l LEFT JOIN data d ON d.folder = l.data_dir AND d.file_stem = l.stem
"""

WAVE_CALENDAR_SQL = f"""
SELECT DISTINCT study, year, CAST((year - 1990) / 2 AS DOUBLE) AS wave,
       CAST(CASE WHEN study = 'core' THEN (year - 1990) / 2 ELSE (year - 1990) / 2 - 0.5 END AS DOUBLE) AS aligned_wave
FROM ({FILE_CATALOG_SQL})
"""

SELECT_SECTION_FILES_SQL = f"""
SELECT year, stem, section, level, layout_path, data_path
FROM ({FILE_CATALOG_SQL})
WHERE study = 'core' AND year > 2000
  AND ((level = 'R' AND section IN ('A', 'B', 'P', 'H')) OR (level = 'H' AND section IN ('H')))
"""

INCOMPLETE_DOWNLOADS_SQL = f"""
WITH catalog AS ({FILE_CATALOG_SQL}),
data_dirs AS (
  SELECT study, year, stem,
         CASE WHEN study = 'core' THEN printf('core/h%02dda', year % 100)
              WHEN year = 2009 THEN 'mail/mail2009/data'
              WHEN year = 2001 THEN 'mail/mail01'
              ELSE 'mail/mail' || CAST(year AS VARCHAR) END AS data_dir
  FROM catalog WHERE data_path IS NULL
)
SELECT d.study, d.year, d.stem,
       CASE WHEN EXISTS (
         SELECT 1 FROM file_listing f
         WHERE regexp_extract(f.path, '^(.*)/[^/]*$', 1) = d.data_dir
           AND lower(regexp_extract(f.path, '([^/]*)$', 1)) = lower(d.stem) || '.da'
       ) THEN 'empty' ELSE 'missing' END AS problem
FROM data_dirs d
"""
