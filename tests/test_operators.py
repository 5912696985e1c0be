"""Hand-worked cases for the column functions and operators, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from longpanel.functions import (
    align_wave,
    feature_from_name,
    is_sentinel,
    pad_key,
    person_key,
    stata_missing_code,
    wave_from_name,
    wave_from_year,
    without_stata_missing,
)
from longpanel.operators.combine import attach_household, merge_sections, wave_coverage
from longpanel.operators.households import pick_household_record
from longpanel.operators.reshape import melt, pivot_features, wide_to_long
from longpanel.sources.fixed_width import Field, parse_fields
from longpanel.sources.layouts import label_catalog, layout_catalog
from conftest import rows_of

LAYOUT = (
    "DATA X;\r\n"
    "INPUT\r\n"
    "   HHID $ 1 - 6\r\n"
    "\r\n"
    "   PN $7-9\r\n"
    "   PA500   10 - 11\r\n"
    "   PA501   12-15\r\n"
    "   PA502   16\r\n"
    "   PA503   $17-18 trailing words\r\n"
    ";\r\n"
    "LABEL\r\n"
    '   PA500 ="INTERVIEW MONTH"\r\n'
    '   PA501= " INTERVIEW YEAR "\r\n'
    ";\r\n"
)


def test_layout_forms(spark):
    df = spark.createDataFrame([("x/h16sas/X.sas", LAYOUT)], "path string, text string")
    got = rows_of(layout_catalog(df).drop("path"))
    assert got == [
        (1, "HHID", "string", 1, 6),
        (2, "PN", "string", 7, 9),
        (3, "PA500", "numeric", 10, 11),
        (4, "PA501", "numeric", 12, 15),
        (5, "PA502", "numeric", 16, 16),
        (6, "PA503", "string", 17, 18),
    ]
    labels = rows_of(label_catalog(df).drop("path"))
    assert labels == [("PA500", "INTERVIEW MONTH"), ("PA501", "INTERVIEW YEAR")]


def test_fixed_width_fields(spark):
    # Records made up for the test: blank fields, a short line, a non-numeric field,
    # a carriage return and a Latin-1 character.
    lines = spark.createDataFrame(
        [("000003010 42016",), ("000003020  2016",), ("000004010",), ("           2016\r",),
         ("000005010xx2016",), ("00000Ñ010 72017\r",), ("NA    030 12016",)],
        "line string",
    )
    fields = [Field("hhid", "string", 1, 6), Field("pn", "string", 7, 9),
              Field("pa500", "numeric", 10, 11), Field("pa501", "numeric", 12, 15)]
    got = [tuple(r) for r in parse_fields(lines, fields, keep=()).collect()]
    assert got == [
        ("000003", "010", 4.0, 2016.0),
        ("000003", "020", None, 2016.0),
        ("000004", "010", None, None),
        (None, None, None, 2016.0),
        ("000005", "010", None, 2016.0),
        ("00000Ñ", "010", 7.0, 2017.0),
        (None, "030", 1.0, 2016.0),
    ]
    blank = spark.createDataFrame([("               ",)], "line string")
    assert parse_fields(blank, fields, keep=()).count() == 0


def test_keys_and_waves(spark):
    df = spark.createDataFrame([("000003", "010", 3010, 2001, "r10agey_b"), (None, "020", 1234567890, 2018, "raracem")],
                               "hhid string, pn string, id long, year int, name string")
    got = df.select(
        person_key("hhid", "pn"), pad_key("id"), wave_from_year("year"), align_wave(wave_from_year("year")),
        wave_from_name("name"), feature_from_name("name"),
    ).collect()
    assert tuple(got[0]) == ("000003010", "000003010", 5.5, 5.0, 10.0, "ragey_b")
    assert tuple(got[1]) == (None, "1234567890", 14.0, 13.5, None, "raracem")


def test_sentinels(spark):
    vals = [98.0, 99.0, 998.0, 9999998.0, 9.0, 8.0, 989.0, 97.0, 99.5, None, 1998.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(is_sentinel("v")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False]


def test_stata_missing_codes(spark):
    big = 2.0**1023
    df = spark.createDataFrame([(100, 101, 32740, 32741, 1.5, big), (5, 127, 1, 32767, None, big * (1 + 26 * 2.0**-12))],
                               "a tinyint, b tinyint, c smallint, d smallint, e double, f double")
    got = df.select(
        stata_missing_code("a", "byte"), stata_missing_code("b", "byte"), stata_missing_code("c", "int"),
        stata_missing_code("d", "int"), stata_missing_code("e", "double"), stata_missing_code("f", "double"),
        without_stata_missing("b", "byte"), without_stata_missing("f", "double"),
    ).collect()
    assert tuple(got[0]) == (None, ".", None, ".", None, ".", None, None)
    assert tuple(got[1]) == (None, ".z", None, ".z", None, ".z", None, None)


# Household records made up for the test: two reporters who disagree, a household with
# missing tiebreakers, and an exact repeat distinguished only by its line.
HOUSEHOLDS = [
    ("000001", "010", "010", "020", 1.0, 1),
    ("000001", "020", "020", "010", 2.0, 2),
    ("000002", None, None, None, 3.0, 3),
    ("000002", None, "020", None, None, 4),
    ("000009", "010", "010", "010", 1.0, 5),
    ("000009", "010", "010", "010", 2.0, 6),
]


def test_household_pick_orders(spark):
    df = spark.createDataFrame(HOUSEHOLDS, "hhid string, pn_fin string, pn_fam string, pn_cs string, own double, line_no long")
    coded = {r["hhid"]: r["own"] for r in pick_household_record(df, order_by=("pn_cs", "pn_fin", "pn_fam")).collect()}
    documented = {r["hhid"]: r["own"] for r in pick_household_record(df, order_by=("pn_fin", "pn_fam", "pn_cs")).collect()}
    assert coded == {"000001": 2.0, "000002": None, "000009": 1.0}
    assert documented == {"000001": 1.0, "000002": None, "000009": 1.0}
    # The choice does not depend on how rows are partitioned.
    shuffled = pick_household_record(df.repartition(5), order_by=("pn_cs", "pn_fin", "pn_fam"))
    assert {r["hhid"]: r["own"] for r in shuffled.collect()} == coded


def test_attach_households_keeps_memberless(spark):
    hh = spark.createDataFrame(HOUSEHOLDS, "hhid string, pn_fin string, pn_fam string, pn_cs string, own double, line_no long")
    picked = pick_household_record(hh, payload=["own"])
    persons = spark.createDataFrame([("000001", "010"), ("000001", "020"), ("000002", "010"), ("000003", "010"), (None, "010")],
                                    "hhid string, pn string")
    got = rows_of(attach_household(persons, picked).select("hhid", "pn", "own"))
    assert got == [
        (None, "010", None),
        ("000001", "010", 2.0),
        ("000001", "020", 2.0),
        ("000002", "010", None),
        ("000003", "010", None),
        ("000009", None, 1.0),
    ]


def test_merge_sections_multiplies_and_never_matches_nulls(spark):
    # Rows made up for the test: a repeated key on both sides and null household ids.
    a = spark.createDataFrame([("1", "010", 1.0), ("1", "010", 2.0), (None, "020", 3.0)], "hhid string, pn string, a double")
    b = spark.createDataFrame([("1", "010", 5.0), ("1", "010", 6.0), (None, "020", 7.0)], "hhid string, pn string, b double")
    rows = merge_sections([a, b]).collect()
    assert len(rows) == 4 + 2
    assert sum(1 for r in rows if r["hhid"] is None) == 2


def test_reshape_routes_agree(spark):
    df = spark.createDataFrame(
        [(3010, "married", None, "x", 100.0, 200.0)],
        "hhidpn long, r1mstat string, r10mstat string, raracem string, h1itot double, h2itot double",
    )
    cols = ["r1mstat", "r10mstat", "h1itot", "h2itot", "raracem"]
    long = wide_to_long(df, cols).withColumn("hhidpn", pad_key("hhidpn"))
    got = rows_of(long)
    assert long.columns == ["hhidpn", "wave", "rmstat", "hitot", "raracem"]
    assert got == [
        ("000003010", None, None, None, "x"),
        ("000003010", 1.0, "married", 100.0, None),
        ("000003010", 10.0, None, None, None),
        ("000003010", 2.0, None, 200.0, None),
    ]
    melted = melt(df, cols, value=lambda c: F.col(c).cast("string"))
    pivoted = pivot_features(melted, ["rmstat", "hitot", "raracem"])
    assert melted.count() == 5
    assert pivoted.count() == 4
    plan = long._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_reshape_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0)], "hhidpn long, r1adl5a double, r1adl6a double")
    with pytest.raises(ValueError, match="both map"):
        wide_to_long(df, ["r1adl5a", "r1adl6a"])


def test_wave_coverage_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a", float("nan")), (1.0, None, 2.0), (None, "b", 3.0)], "wave double, hhid string, x double")
    assert rows_of(wave_coverage(df)) == [(1.0, 1, 1)]


def test_stack_waves_harmonises_types(spark):
    from longpanel.operators.combine import distinct_rows, stack_waves

    # Respondent numbers stored as numbers one year and as text the next.
    a = spark.createDataFrame([("000001", 10.0, 1.0), ("000001", 10.0, 1.0)], "hhid string, pn_fin double, wave double")
    b = spark.createDataFrame([("000002", "020", 7.0, 2.0)], "hhid string, pn_fin string, extra double, wave double")
    stacked = stack_waves([a, b])
    assert stacked.columns == ["hhid", "pn_fin", "wave", "extra"]
    assert dict(stacked.dtypes)["pn_fin"] == "string"
    assert rows_of(distinct_rows(stacked)) == [("000001", "10", 1.0, None), ("000002", "020", 2.0, 7.0)]
    assert rows_of(distinct_rows(stacked, ["hhid"])) == [("000001",), ("000002",)]


def test_join_options(spark):
    from longpanel.operators.combine import join_sources, merge_sections

    # Rows made up for the test, including a null household id on both sides.
    a = spark.createDataFrame([("1", "010", 1.0), ("2", "010", 2.0), (None, "030", 3.0)], "hhid string, pn string, a double")
    b = spark.createDataFrame([("1", "010", 5.0), ("3", "010", 6.0), (None, "030", 7.0)], "hhid string, pn string, b double")
    plain = rows_of(merge_sections([a, b]))
    assert len(plain) == 5
    matched_nulls = rows_of(merge_sections([a, b], null_safe=True))
    assert (None, "030", 3.0, 7.0) in matched_nulls and len(matched_nulls) == 4
    ua = a.where("hhid is not null")
    ub = b.where("hhid is not null")
    assert rows_of(merge_sections([ua, ub], assume_unique=True)) == rows_of(merge_sections([ua, ub]))
    ka = ua.withColumnRenamed("hhid", "hhidpn").withColumnRenamed("pn", "wave")
    kb = ub.withColumnRenamed("hhid", "hhidpn").withColumnRenamed("pn", "wave")
    assert rows_of(join_sources([ka, kb], shared=())) == rows_of(join_sources([ka, kb], shared=(), assume_unique=True))


def test_strip_only_wave_digits(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0)], "hhidpn long, r1adl5a double, r1adl6a double")
    long = wide_to_long(df, ["r1adl5a", "r1adl6a"], strip="wave")
    assert long.columns == ["hhidpn", "wave", "radl5a", "radl6a"]
    assert rows_of(long) == [(1, 1.0, 1.0, 2.0)]


def test_tiebreak_text(spark):
    from longpanel.functions import tiebreak_text

    # Respondent numbers made up for the test, stored as numbers and as text.
    df = spark.createDataFrame([("10", "numeric"), ("010", "string"), ("abc", "numeric"), (None, "numeric"), ("NA", "string")],
                               "v string, k string")
    got = [r[0] for r in df.select(tiebreak_text(F.col("v"), F.col("k"))).collect()]
    assert got == ["010", "010", None, None, None]


def test_numbers_stacked_with_text_stay_as_they_are(spark):
    from longpanel.operators.combine import stack_waves

    numbers = spark.createDataFrame([(10.0,), (2.5,), (None,)], "answer double")
    text = spark.createDataFrame([("010",)], "answer string")
    assert {row.answer for row in stack_waves([numbers, text]).collect()} == {"10", "2.5", None, "010"}
