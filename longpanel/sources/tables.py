"""Access to the input tables: one parquet dataset per table under a base folder, or DataFrames by
table name, such as those that :func:`longpanel.sources.tree.read_tree` makes from files."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

LAYOUT_FILES = "layout_files"
FILE_LISTING = "file_listing"
DATA_LINES = "data_lines"
WIDE_CORE = "wide_core"
WIDE_SUPPLEMENT = "wide_supplement"
DTA_COLUMNS = "dta_columns"
VALUE_LABELS = "value_labels"
STATA_FILES = "stata_files"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """Reads table ``name`` stored as ``<base_dir>/<name>.parquet``, or takes it from a mapping."""
    if isinstance(base_dir, Mapping):
        return base_dir[name]
    return spark.read.parquet(table_path(base_dir, name))
