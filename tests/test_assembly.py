"""Source joins against plain-Python joins of independently built inputs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import brute
import duckdb
import pytest

from longpanel.config import CORE_REQUEST, LEGACY_REQUEST, SUPPLEMENT_REQUEST
from longpanel.plans import assemble, panel, wide

TABLES = ["wide_core", "wide_supplement", "dta_columns", "value_labels"]


def _sql_rows(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    rel = con.sql(sql)
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


@pytest.fixture(scope="module")
def inputs(sf01):
    core = [dict(zip(panel.PANEL_COLUMNS, r)) for r in brute.core_panel(sf01, CORE_REQUEST, LEGACY_REQUEST, panel.PANEL_COLUMNS)]
    supp_cols = ["hhid", "pn", *SUPPLEMENT_REQUEST.values(), "wave", "hhidpn"]
    supp = [dict(zip(supp_cols, r)) for r in brute.supplement_panel(sf01, SUPPLEMENT_REQUEST, supp_cols)]
    race = _sql_rows(sf01, wide.WIDE_CORE_RACE_PANEL_SQL)
    spend = _sql_rows(sf01, wide.WIDE_SUPPLEMENT_PANEL_SQL)
    wcore = _sql_rows(sf01, wide.WIDE_CORE_PANEL_SQL)
    for rows, src in ((core, "core"), (race, "wide_core"), (spend, "wide_supplement"), (supp, "supplement")):
        for r in rows:
            r[f"from_{src}"] = True
    return dict(core=core, supp=supp, race=race, spend=spend, wcore=wcore)


KEYS = ["hhidpn", "wave"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_four_sources(spark, sf01, inputs):
    joined = inputs["core"]
    for part in (inputs["race"], inputs["spend"], inputs["supp"]):
        joined = brute.full_join(joined, part, KEYS)
    df = assemble.four_sources(spark, sf01)
    assert _rows(df) == Counter(tuple(r.get(c) for c in df.columns) for r in joined)

    cov = {r["wave"]: tuple(r)[1:] for r in assemble.coverage_by_source(spark, sf01).collect()}
    exp = defaultdict(lambda: [0] * 6)
    names = ["core", "wide_core", "wide_supplement", "supplement"]
    for r in joined:
        if r.get("wave") is None:
            continue
        e = exp[r["wave"]]
        e[0] += 1
        for i, n in enumerate(names, start=1):
            e[i] += bool(r.get(f"from_{n}"))
        e[5] += all(r.get(f"from_{n}") for n in names)
    assert cov == {w: tuple(v) for w, v in exp.items()}


def test_core_and_wide_core(spark, sf01, inputs):
    joined = brute.full_join(inputs["core"], inputs["race"], KEYS)
    df = assemble.core_and_wide_core(spark, sf01)
    assert _rows(df) == Counter(tuple(r.get(c) for c in df.columns) for r in joined)
    supp = brute.full_join(inputs["core"], inputs["supp"], KEYS)
    df2 = assemble.assemble_core_and_supplement(spark, sf01)
    assert _rows(df2) == Counter(tuple(r.get(c) for c in df2.columns) for r in supp)


def test_core_against_wide_core(spark, sf01, inputs):
    wide_keys = {(r["hhidpn"], r["wave"]): r for r in inputs["wcore"]}
    inner = assemble.core_wide_inner_join(spark, sf01)
    exp_inner = Counter()
    exp_anti = Counter()
    for r in inputs["core"]:
        k = (r["hhidpn"], r["wave"])
        row = tuple(r.get(c) for c in panel.PANEL_COLUMNS)
        if None not in k and k in wide_keys:
            w = wide_keys[k]
            exp_inner[row + (w["rmstat"], w["ragey_b"], w["hitot"])] += 1
        else:
            exp_anti[row] += 1
    assert _rows(inner) == exp_inner
    assert _rows(assemble.core_rows_without_wide_match(spark, sf01)) == exp_anti

    persons = defaultdict(set)
    for r in inputs["core"]:
        if r["hhidpn"] is not None and r["wave"] is not None:
            persons[r["wave"]].add(r["hhidpn"])
    got = {r["wave"]: tuple(r)[1:] for r in assemble.core_wide_key_match(spark, sf01).collect()}
    exp = {}
    for w, ps in persons.items():
        matched = sum((p, w) in wide_keys for p in ps)
        exp[w] = (len(ps), matched, len(ps) - matched)
    assert got == exp
