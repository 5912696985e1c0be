"""Jobs compared with the SQL kept beside them, run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from longpanel.plans import metadata, records, wide

TABLES = ["layout_files", "file_listing", "data_lines", "wide_core", "wide_supplement", "dta_columns", "value_labels"]

CASES = [
    (metadata.wide_column_map, metadata.WIDE_COLUMN_MAP_SQL),
    (metadata.wide_name_collisions, metadata.WIDE_NAME_COLLISIONS_SQL),
    (metadata.file_catalog, metadata.FILE_CATALOG_SQL),
    (metadata.wave_calendar, metadata.WAVE_CALENDAR_SQL),
    (metadata.select_section_files, metadata.SELECT_SECTION_FILES_SQL),
    (metadata.incomplete_downloads, metadata.INCOMPLETE_DOWNLOADS_SQL),
    (records.duplicate_record_report, records.DUPLICATE_RECORD_REPORT_SQL),
    (wide.decode_wide_supplement, wide.DECODE_WIDE_SUPPLEMENT_SQL),
    (wide.weight_totals_by_wave, wide.WEIGHT_TOTALS_BY_WAVE_SQL),
    (wide.weighted_income_by_wave, wide.WEIGHTED_INCOME_BY_WAVE_SQL),
    (wide.panel_attrition, wide.PANEL_ATTRITION_SQL),
    (wide.marital_transitions, wide.MARITAL_TRANSITIONS_SQL),
    (wide.wide_core_panel, wide.WIDE_CORE_PANEL_SQL),
    (wide.wide_supplement_panel, wide.WIDE_SUPPLEMENT_PANEL_SQL),
    (wide.select_wide_columns, wide.SELECT_WIDE_COLUMNS_SQL),
    (wide.melt_wide_cells, wide.MELT_WIDE_CELLS_SQL),
    (wide.wide_core_race_panel, wide.WIDE_CORE_RACE_PANEL_SQL),
    (wide.wide_core_long_all, wide.WIDE_CORE_LONG_ALL_SQL),
    (wide.stata_missing_code_profile, wide.STATA_MISSING_CODE_PROFILE_SQL),
    (wide.unlabelled_code_report, wide.UNLABELLED_CODE_REPORT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_equals_stated_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    df = fn(spark, base)
    cols, expected = _duck(base, sql)
    assert list(df.columns) == list(cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert Counter(got) == Counter(expected)
