"""Record-level jobs against plain-Python versions over the same tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import brute

from longpanel.plans import metadata, records


def _layout_index(base):
    layouts = {r["path"]: r["text"] for r in brute.load(base, "layout_files")}
    by_key = {}
    for path, text in layouts.items():
        by_key[(path.split("/")[0], _year(path), path.rsplit("/", 1)[1].split(".")[0].upper())] = brute.layout_fields(text)
    return layouts, by_key


def _year(path):
    folder = path.split("/")[1]
    m = re.match(r"^h([0-9]{2})(sas|da)$", folder)
    if m:
        yy = int(m.group(1))
        return 1900 + yy if yy >= 92 else 2000 + yy
    m = re.match(r"^mail([0-9]{2}|[0-9]{4})$", folder)
    if m:
        v = m.group(1)
        return 2000 + int(v) if len(v) == 2 else int(v)
    return None


def _key(path):
    return (path.split("/")[0], _year(path), path.rsplit("/", 1)[1].split(".")[0].upper())


def test_layout_catalog_matches_plain_parse(spark, sf001):
    got = {(r["path"], r["ordinal"]): (r["name"], r["kind"], r["start_pos"], r["end_pos"])
           for r in metadata.layout_catalog(spark, sf001).collect()}
    exp = {}
    for path, text in {r["path"]: r["text"] for r in brute.load(sf001, "layout_files")}.items():
        for i, f in enumerate(brute.layout_fields(text), start=1):
            exp[(path, i)] = f
    assert got == exp


def test_parse_section_file(spark, sf01):
    rows = [tuple(r) for r in records.parse_section_file(spark, sf01).collect()]
    layout = {r["path"]: r["text"] for r in brute.load(sf01, "layout_files")}["core/h16sas/H16A_R.sas"]
    f = {n: (k, s, e) for n, k, s, e in brute.layout_fields(layout)}
    exp = []
    for r in brute.load(sf01, "data_lines"):
        if r["path"] != "core/h16da/H16A_R.da":
            continue
        line = r["line"]
        vals = (
            brute.as_text(brute.field_text(line, *f["HHID"][1:])),
            brute.as_text(brute.field_text(line, *f["PN"][1:])),
            brute.as_number(brute.field_text(line, *f["PA500"][1:])),
            brute.as_number(brute.field_text(line, *f["PA501"][1:])),
        )
        if any(v is not None for v in vals):
            exp.append(vals)
    assert Counter(rows) == Counter(exp)


def test_duplicate_record_report(spark, odd):
    got = {r["path"]: (r["repeated_texts"], r["extra_lines"]) for r in records.duplicate_record_report(spark, odd).collect()}
    per = defaultdict(Counter)
    for r in brute.load(odd, "data_lines"):
        text = re.sub("\r$", "", r["line"])
        if r["line"].strip(" \t\r") == "":
            continue
        per[r["path"]][text] += 1
    exp = {}
    for path, c in per.items():
        reps = [n for n in c.values() if n > 1]
        if reps:
            exp[path] = (len(reps), sum(n - 1 for n in reps))
    assert got == exp


def test_malformed_fields(spark, sf01):
    got = Counter(tuple(r) for r in records.malformed_field_quarantine(spark, sf01).collect())
    _, by_key = _layout_index(sf01)
    exp = Counter()
    for r in brute.load(sf01, "data_lines"):
        for name, kind, s, e in by_key.get(_key(r["path"]), []):
            if kind != "numeric":
                continue
            t = brute.field_text(r["line"], s, e)
            if t is not None and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
                exp[(r["path"], r["line_no"], name, t)] += 1
    assert got == exp


def test_household_file_skew_and_conflicts(spark, odd):
    _, by_key = _layout_index(odd)
    lines = brute.load(odd, "data_lines")
    skew = {r["path"]: tuple(r)[1:] for r in records.household_file_skew(spark, odd).collect()}
    per = defaultdict(Counter)
    for r in lines:
        stem = _key(r["path"])[2]
        if r["path"].startswith("core/") and stem.endswith("_H") and _year(r["path"]) >= 1996:
            f = {n: (s, e) for n, k, s, e in by_key[_key(r["path"])]}
            h = brute.field_text(r["line"], *f["HHID"])
            if h is not None:
                per[r["path"]][h] += 1
    exp = {}
    for path, c in per.items():
        top = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
        exp[path] = (len(c), sum(c.values()), top[1], top[0])
    assert skew == exp


def test_merge_respondent_sections_multiset(spark, sf01):
    from longpanel.config import LEGACY_REQUEST
    from longpanel.plans import panel

    df = panel.merge_respondent_sections(spark, sf01)
    rows = brute.core_year_frame(sf01, 2016, panel.MERGE_REQUEST, LEGACY_REQUEST, tables=brute.load_tables(sf01))
    assert Counter(tuple(r) for r in df.collect()) == Counter(tuple(r.get(c) for c in df.columns) for r in rows)


def test_text_that_is_no_number_becomes_null(spark):
    """Made-up field texts; the second ends in the character 0x85, a line terminator to some."""
    from pyspark.sql import functions as F

    from longpanel.functions.text import RAW_NUMERIC_OK, parse_number
    from longpanel.operators.households import pick_household_record

    rows = spark.createDataFrame([("12",), ("12\x85",), ("0X0",), ("NaN",)], "t string")
    found = rows.select(parse_number("t"), F.col("t").rlike(RAW_NUMERIC_OK)).collect()
    assert [tuple(r) for r in found] == [(12.0, True), (None, False), (None, False), (None, False)]
    records = spark.createDataFrame([("h", "0X0", 1), ("h", "010", 2)], "hhid string, pn_cs string, line_no int")
    assert pick_household_record(records, order_by=["pn_cs"]).first().line_no == 2


def test_records_with_unreadable_numbers_are_not_blank(spark):
    from longpanel.sources.fixed_width import Field, parse_fields

    lines = spark.createDataFrame([("p", 1, "      xx"), ("p", 2, "        ")], "path string, line_no int, line string")
    fields = [Field("hhid", "string", 1, 6), Field("a", "numeric", 7, 8)]
    assert [tuple(r) for r in parse_fields(lines, fields).collect()] == [("p", 1, None, None)]
