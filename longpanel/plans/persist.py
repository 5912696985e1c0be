"""Writing panels: CSV export, a panel table by wave, merging a new wave, and numbered releases.

Every write replaces what its target held (the whole table or the affected parts), so running a
job again, also after it was stopped halfway, leaves the rows of one complete run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.config import CORE_YEARS
from longpanel.plans.assemble import core_and_wide_core
from longpanel.plans.panel import core_panel
from longpanel.sources.csv_sink import read_csv_text, write_csv
from longpanel.sources.published import publish, published_parts, read_published
from longpanel.sources.storage import run_dir, table_dir


def export_panel_csv(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Writes the core and wide core panel as CSV and returns the files read back as text."""
    df = core_and_wide_core(spark, base_dir)
    path = path or run_dir(spark, "panel_csv")
    write_csv(df, path)
    return read_csv_text(spark, path, df.columns)


def export_core_panel_csv(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Writes the core panel alone as ``all_data.csv`` and returns the file read back with the
    panel's types.  A rerun replaces the file."""
    panel = core_panel(spark, base_dir)
    path = path or table_dir(spark, "core_panel/all_data.csv", base_dir)
    write_csv(panel, path)
    text = read_csv_text(spark, path, panel.columns)
    return text.select(*[F.col(f.name).cast(f.dataType) for f in panel.schema.fields])


def write_panel_by_wave(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Publishes the core panel with one part for each wave and returns the table read back.  A
    rerun replaces the whole table."""
    panel = core_panel(spark, base_dir)
    table = table or table_dir(spark, "core_panel_by_wave", base_dir)
    publish(panel, table, F.col("wave"), keep_others=False)
    return read_published(spark, table, panel)


def merge_release(spark: SparkSession, base_dir: str, table: str, year: int) -> None:
    """Replaces the wave of one survey year in a panel table by wave; other waves stay as they are."""
    publish(core_panel(spark, base_dir, years=[year]), table, F.col("wave"))


def upsert_wave_release(spark: SparkSession, base_dir: str, table: str | None = None,
                        release_year: int = 2018) -> DataFrame:
    """Creates the panel table of the years before a release, merges the released year into it,
    and returns the table read back."""
    table = table or table_dir(spark, "core_panel_releases_by_wave", base_dir)
    earlier = core_panel(spark, base_dir, years=[year for year in CORE_YEARS if year < release_year])
    publish(earlier, table, F.col("wave"), keep_others=False)
    merge_release(spark, base_dir, table, release_year)
    return read_published(spark, table, earlier)


def publish_panel_releases(spark: SparkSession, base_dir: str, table: str | None = None,
                           releases=(2016, 2018)) -> DataFrame:
    """Publishes the core panel up to each release year under one name, and returns all releases
    read back by their number.  Publishing a release again replaces it alone."""
    table = table or table_dir(spark, "core_panel_releases", base_dir)
    for release in releases:
        panel = core_panel(spark, base_dir, years=[year for year in CORE_YEARS if year <= release])
        publish(panel, table, F.lit(release))
    found = [
        read_release(spark, table, panel, release).select(F.lit(release).alias("release"), *panel.columns)
        for release in releases
    ]
    return reduce(DataFrame.union, found)


def read_release(spark: SparkSession, table: str, like: DataFrame, release: int | None = None) -> DataFrame:
    """One release of a panel, by default the one with the highest number."""
    if release is None:
        release = max(map(int, published_parts(spark, table)))
    return read_published(spark, table, like, release)
