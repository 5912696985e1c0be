"""Record, household and wide-file reports against plain-Python versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq

from longpanel.config import CORE_REQUEST, LEGACY_REQUEST
from longpanel.plans import records, wide


def _core_read_files(base):
    """(year, path, {physical: (kind, s, e)}, has_pn) of the files the core panel reads."""
    layouts, listing, lines = brute.load_tables(base)
    out = []
    for year in range(1992, 2019, 2):
        req = LEGACY_REQUEST if year < 2002 else CORE_REQUEST
        phys = {(c.upper() if year < 2002 else brute.LETTERS[year] + c.upper()) for c in req}
        files = brute.core_files(listing, year)
        if year > 2000:
            secs = {c[0].upper() for c in CORE_REQUEST}
            files = [f for f in files if (f["level"] == "R" and f["section"] in secs)
                     or (f["level"] == "H" and f["section"] in secs and f["section"] in "HQRU")]
        for f in files:
            if f["data"] is None:
                continue
            names = {n: (k, s, e) for n, k, s, e in brute.layout_fields(layouts[f["layout"]])}
            ties = [brute.LETTERS.get(year, "") + t.upper() for t in brute.TIES]
            if "PN" not in names and not (year >= 2002 and all(t in names for t in ties)):
                continue
            out.append((year, f["data"], {n: v for n, v in names.items() if n in phys}))
    return out, lines


def test_sentinel_profile(spark, sf01):
    files, lines = _core_read_files(sf01)
    exp = {}
    for year, path, fields in files:
        for name, (kind, s, e) in fields.items():
            e_ = exp.setdefault((year, name), [0, 0])
            for _, line in lines.get(path, []):
                t = brute.field_text(line, s, e)
                v = brute.as_number(t)
                value = v if kind == "numeric" else t
                if value is None:
                    continue
                e_[0] += 1
                if v is not None and v == int(v) and v >= 0 and re.fullmatch(r"9+[89]", str(int(v))):
                    e_[1] += 1
    got = {(r["year"], r["name"]): [r["values"], r["sentinels"]] for r in records.sentinel_code_profile(spark, sf01).collect()}
    assert got == exp
    assert any(v[1] for v in got.values())


def test_conflicting_person_records(spark, odd):
    layouts = {r["path"]: r["text"] for r in brute.load(odd, "layout_files")}
    by_key = {}
    for p, t in layouts.items():
        folder = p.split("/")[1]
        by_key[(p.split("/")[0], folder.replace("sas", ""), p.rsplit("/", 1)[1].split(".")[0].upper())] = {
            n: (s, e) for n, k, s, e in brute.layout_fields(t)
        }
    per = defaultdict(Counter)
    for r in brute.load(odd, "data_lines"):
        folder = r["path"].split("/")[1]
        folder = folder.replace("da", "") if r["path"].startswith("core/") else folder.replace("/data", "")
        if r["path"].startswith("mail/mail2009"):
            folder = "mail2009"
        stem = r["path"].rsplit("/", 1)[1].split(".")[0].upper()
        f = by_key.get((r["path"].split("/")[0], folder, stem))
        if not f or "PN" not in f or stem.endswith("_MC"):
            continue
        h, p = brute.field_text(r["line"], *f["HHID"]), brute.field_text(r["line"], *f["PN"])
        if h is None or p is None:
            continue
        per[(r["path"], h, p)][re.sub("\r$", "", r["line"])] += 1
    exp = {k: (sum(c.values()), len(c)) for k, c in per.items() if len(c) >= 2}
    got = {(r["path"], r["hhid"], r["pn"]): (r["lines"], r["versions"]) for r in records.conflicting_person_records(spark, odd).collect()}
    assert got == exp


def _household_rows(base):
    tables = brute.load_tables(base)
    layouts, listing, lines = tables
    out = []
    for year in range(2002, 2019, 2):
        letter = brute.LETTERS[year]
        for f in brute.core_files(listing, year):
            if f["level"] != "H" or f["section"] != "H" or f["data"] is None:
                continue
            names = {n: (k, s, e) for n, k, s, e in brute.layout_fields(layouts[f["layout"]])}
            for line_no, line in lines[f["data"]]:
                hhid = brute.field_text(line, *names["HHID"][1:])
                if hhid is None:
                    continue
                row = {"year": year, "hhid": hhid, "line_no": line_no}
                for code in ("H004", "H020"):
                    k, s, e = names[letter + code]
                    row[code] = brute.as_number(brute.field_text(line, s, e))
                for t in brute.TIES:
                    k, s, e = names[letter + t.upper()]
                    row[t] = brute.tie_text(brute.field_text(line, s, e), k)
                out.append(row)
    return out


def test_quantiles_sample_and_pivot(spark, sf01):
    wc = pq.read_table(f"{sf01}/wide_core.parquet").to_pylist()
    est = {r["wave"]: (r["median_estimate"], r["p90_estimate"]) for r in wide.approx_income_quantiles_by_wave(spark, sf01).collect()}
    for w in range(1, 14):
        vals = sorted(r[f"h{w}itot"] for r in wc if r[f"r{w}iwstat"] == 1 and r[f"h{w}itot"] < 2.0**1023)
        if not vals:
            assert float(w) not in est
            continue
        for q, got in zip((0.5, 0.9), est[float(w)]):
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(got - exact) <= 0.02 * abs(exact) + 1e-9

    sample = wide.weighted_respondent_sample(spark, sf01).collect()
    again = wide.weighted_respondent_sample(spark, sf01).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    eligible = {(f"{r['hhidpn']:09d}", float(w)) for r in wc for w in range(1, 14)
                if r[f"r{w}iwstat"] == 1 and 0 < r[f"r{w}wtresp"] < 2.0**1023}
    assert sample and all((r["hhidpn"], r["wave"]) in eligible for r in sample)
    assert all(0 < r["inclusion_probability"] <= 1 for r in sample)
    expected_size = sum(r["inclusion_probability"] for r in wide.weighted_respondent_sample(spark, sf01, fraction=1.0).collect())
    assert expected_size > 0

    pivot = {(r["hhidpn"], r["wave"]): tuple(r)[2:] for r in wide.pivot_wide_cells(spark, sf01).collect()}
    assert len(pivot) == 13 * len(wc)
    for r in wc[:20]:
        for w in range(1, 14):
            m, a, i = r[f"r{w}mstat"], r[f"r{w}agey_b"], r[f"h{w}itot"]
            assert pivot[(r["hhidpn"], float(w))] == (
                None if m > 100 else float(m), None if a > 32740 else float(a), None if i >= 2.0**1023 else i
            )
