"""Panel variants and summaries against plain-Python versions built from the same rules."""

from __future__ import annotations

from collections import defaultdict

import brute
import pytest

from longpanel.config import ASSET_REQUEST, CORE_REQUEST, LEGACY_REQUEST, SUPPLEMENT_REQUEST
from longpanel.plans import analysis, metadata, panel


@pytest.fixture(scope="module")
def core_rows(sf01):
    return brute.core_panel(sf01, CORE_REQUEST, LEGACY_REQUEST, panel.PANEL_COLUMNS)


def test_core_panel_with_assets(spark, sf01):
    df = panel.core_panel_with_assets(spark, sf01)
    request = {**CORE_REQUEST, **ASSET_REQUEST}
    assert set(tuple(r) for r in df.collect()) == brute.core_panel(sf01, request, LEGACY_REQUEST, df.columns)
    assert df.where("asset_flag is not null").count() > 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_supplement_panel_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    df = panel.supplement_panel(spark, base)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute.supplement_panel(base, SUPPLEMENT_REQUEST, df.columns)


def test_wave_coverage(spark, sf01, core_rows):
    cols = panel.PANEL_COLUMNS
    exp = defaultdict(lambda: [0] * (len(cols) - 1))
    others = [c for c in cols if c != "wave"]
    for r in core_rows:
        row = dict(zip(cols, r))
        if row["wave"] is None:
            continue
        for i, c in enumerate(others):
            exp[row["wave"]][i] += row[c] is not None
    got = {r["wave"]: [r[c] for c in others] for r in analysis.wave_coverage(spark, sf01).collect()}
    assert got == dict(exp)


def test_spine_timing_and_distinct_persons(spark, sf01, core_rows):
    rows = [dict(zip(panel.PANEL_COLUMNS, r)) for r in core_rows]
    spine = {(r["hhidpn"], r["wave"]) for r in rows}
    assert {tuple(r) for r in analysis.person_wave_spine(spark, sf01).collect()} == spine
    assert analysis.person_wave_spine(spark, sf01).count() == len(spine)

    timing = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        if r["wave"] is None:
            continue
        survey, y = 1990 + 2 * r["wave"], r["ryear_survey"]
        k = 3 if y is None else 0 if y == survey else 1 if y == survey + 1 else 2
        timing[r["wave"]][k] += 1
    got = {r["wave"]: list(r)[1:] for r in analysis.interview_timing_by_wave(spark, sf01).collect()}
    assert got == dict(timing)

    exact = defaultdict(set)
    for r in rows:
        if r["wave"] is not None and r["hhidpn"] is not None:
            exact[r["wave"]].add(r["hhidpn"])
    est = {r["wave"]: r["persons_estimate"] for r in analysis.approx_distinct_persons_by_wave(spark, sf01).collect()}
    assert set(est) == set(exact)
    for w, persons in exact.items():
        assert abs(est[w] - len(persons)) <= 0.05 * len(persons)


def test_supplement_against_core(spark, sf01, core_rows):
    core = {(r[-1], r[-2]) for r in core_rows if r[-1] is not None}
    supp_cols = ["hhid", "pn", *SUPPLEMENT_REQUEST.values(), "wave", "hhidpn"]
    supp = {(r[-1], r[-2]) for r in brute.supplement_panel(sf01, SUPPLEMENT_REQUEST, supp_cols) if r[-1] is not None}
    assert {tuple(r) for r in analysis.supplement_persons_not_in_core(spark, sf01).collect()} == supp - core
    rates = {r["wave"]: tuple(r)[1:] for r in analysis.supplement_response_rate(spark, sf01).collect()}
    for w, (n_core, n_supp, n_both) in rates.items():
        assert 5.0 <= w <= 13.0
        assert n_core == len({p for p, v in core if v == w})
        assert n_supp == len({p for p, v in supp if v == w})
        assert n_both == len({p for p, v in supp if v == w} & {p for p, v in core if v == w})


def test_label_catalog_and_search(spark, sf001):
    layouts = {r["path"]: r["text"] for r in brute.load(sf001, "layout_files")}
    exp = set()
    for path, text in layouts.items():
        for ln in brute.block(text, "LABEL"):
            if "=" in ln and '"' in ln:
                name, _, rest = ln.partition("=")
                exp.add((path, name.strip(), rest.strip()[1:].rsplit('"', 1)[0].strip()))
    got = {tuple(r) for r in metadata.layout_label_catalog(spark, sf001).collect()}
    assert got == exp
    hits = metadata.variable_search(spark, sf001).collect()
    assert hits and all("interview" in r["label"].lower() for r in hits)
    assert len(hits) == sum(1 for _, _, lab in exp if "interview" in lab.lower())


def test_schema_drift(spark, sf001):
    layouts = {r["path"]: r["text"] for r in brute.load(sf001, "layout_files")}
    occ = defaultdict(list)
    for path, text in layouts.items():
        folder = path.split("/")[1]
        if not path.startswith("core/") or not folder.startswith("h"):
            continue
        yy = int(folder[1:3])
        year = 1900 + yy if yy >= 92 else 2000 + yy
        if not 2002 <= year <= 2018:
            continue
        for name, kind, s, e in brute.layout_fields(text):
            if name not in ("HHID", "PN"):
                occ[name[1:]].append((year, kind, e - s + 1))
    exp = {}
    for code, o in occ.items():
        years, kinds, widths = sorted({x[0] for x in o}), sorted({x[1] for x in o}), sorted({x[2] for x in o})
        if len(years) >= 2 and (len(kinds) > 1 or len(widths) > 1):
            exp[code] = (years, kinds, widths)
    got = {r["code"]: (r["years"], r["kinds"], r["widths"]) for r in metadata.layout_schema_drift(spark, sf001).collect()}
    assert got == exp


def test_crosswalk_and_sections(spark, sf001):
    xwalk = {(r["year"], r["code"]): (r["physical"], r["alias"]) for r in metadata.variable_crosswalk(spark, sf001).collect()}
    assert xwalk[(2016, "a500")] == ("PA500", "rmonth_survey")
    assert xwalk[(2004, "pn_cs")] == ("JPN_CS", "pn_cs")
    assert xwalk[(1994, "g775")] == ("G775", "rmonth_survey")
    assert len(xwalk) == 9 * len(CORE_REQUEST) + 5 * len(LEGACY_REQUEST)
    files = metadata.select_section_files(spark, sf001).collect()
    assert {(r["section"], r["level"]) for r in files} == {("A", "R"), ("B", "R"), ("P", "R"), ("H", "H")}
    problems = {(r["year"], r["stem"]): r["problem"] for r in metadata.incomplete_downloads(spark, sf001).collect()}
    assert problems == {(2010, "H10X_R"): "missing", (2012, "H12J_R"): "empty"}


def test_assemble_matches_fixed_combinations(spark, sf001):
    from collections import Counter

    from longpanel.config import SUPPLEMENT_REQUEST, WIDE_SUPPLEMENT_PATTERNS
    from longpanel.plans import assemble

    two = assemble.assemble(spark, sf001)
    assert Counter(tuple(r) for r in two.collect()) == Counter(
        tuple(r) for r in assemble.core_and_wide_core(spark, sf001).collect()
    )
    four = assemble.assemble(spark, sf001, wide_supplement_patterns=WIDE_SUPPLEMENT_PATTERNS,
                             supplement_request=SUPPLEMENT_REQUEST)
    assert Counter(tuple(r) for r in four.collect()) == Counter(
        tuple(r) for r in assemble.four_sources(spark, sf001).collect()
    )
    core_only = assemble.assemble(spark, sf001, wide_core_patterns=())
    assert core_only.count() == panel.core_panel(spark, sf001).count()
