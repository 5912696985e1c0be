"""Panels for other requests, cleaned answers and weighted answers."""

from __future__ import annotations

from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F

from longpanel.config import CORE_REQUEST, LEGACY_REQUEST, RISK_LEGACY_REQUEST, RISK_REQUEST
from longpanel.plans import analysis, assemble, panel, wide
from longpanel.sources.fixed_width import fills_field_with_code


def test_risk_request_joins_all_sources(spark, sf01):
    rows = assemble.assemble_risk_request(spark, sf01)
    columns = ["hhid", "pn", *RISK_REQUEST.values(), "wave", "hhidpn"]
    core = brute.core_panel(sf01, RISK_REQUEST, RISK_LEGACY_REQUEST, columns, years=range(1992, 2017, 2))
    found = rows.collect()
    assert core <= {tuple(row[c] for c in columns) for row in found}
    assert any(row.rpr_lose_job is not None for row in found)
    assert any(row.rrisk_financial is not None for row in found)

    # A key on k rows of one source and m of another gives k x m rows.
    expected = Counter((row[-1], row[-2]) for row in core if row[-1])
    without_key = sum(row[-1] is None for row in core)
    for source in (wide.wide_core_panel, wide.wide_supplement_panel, panel.supplement_panel):
        keys = Counter((row.hhidpn, row.wave) for row in source(spark, sf01).collect())
        without_key += sum(n for key, n in keys.items() if key[0] is None)
        both = {key for key in expected.keys() | keys.keys() if key[0]}
        expected = Counter({key: max(expected[key], 1) * max(keys[key], 1) for key in both})
    assert Counter((row.hhidpn, row.wave) for row in found if row.hhidpn) == expected
    assert sum(row.hhidpn is None for row in found) == without_key


def test_codes_fill_their_field(spark):
    rows = [(998.0, 3, True), (999.0, 3, True), (98.0, 3, False), (99.0, 2, True), (9.0, 1, False), (997.0, 3, False)]
    df = spark.createDataFrame(rows, "value double, length int, code boolean")
    assert df.where(fills_field_with_code(F.col("value"), F.col("length")) != F.col("code")).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cleaned_panel(spark, request, monkeypatch, which):
    base = request.getfixturevalue(which)
    marker, read = -987654321.0, brute.field_text

    def marked(line, start, end):
        text = read(line, start, end)
        size = end - start + 1
        code = text and start > 9 and size > 1 and text in ("9" * size, "9" * (size - 1) + "8")
        return str(int(marker)) if code else text

    monkeypatch.setattr(brute, "field_text", marked)
    df = panel.core_panel_cleaned(spark, base)
    expected = brute.core_panel(base, CORE_REQUEST, LEGACY_REQUEST, df.columns)
    found = [tuple(row) for row in df.collect()]
    assert len(found) == len(set(found))
    assert set(found) == {tuple(None if value == marker else value for value in row) for row in expected}


def test_weighted_answers(spark):
    # Made-up answers: person a repeats one, c has no weight, d has no row of weights.
    answers = spark.createDataFrame(
        [("a", 1.0, 5.0), ("a", 1.0, 5.0), ("b", 1.0, 7.0), ("b", 1.0, None), ("c", 1.0, 5.0), ("d", 1.0, 5.0), (None, 1.0, 5.0)],
        "hhidpn string, wave double, answer double",
    )
    weights = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 3.0), ("c", 1.0, 0.0)], "hhidpn string, wave double, w double")
    found = {tuple(row) for row in analysis.weighted_answers(answers, weights, "w").collect()}
    assert found == {(1.0, "answer", 5.0, 1, 1.0, 0.25), (1.0, "answer", 7.0, 1, 3.0, 0.75)}
