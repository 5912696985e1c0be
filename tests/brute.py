"""Plain-Python versions of the panel rules, used to check the Spark jobs.

Everything here works row by row on small tables loaded with pyarrow.  It follows the rules
as stated (layout blocks, file pairing, section pruning, joins with multiplicity, household
tiebreaks) without sharing code with the library.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

LETTERS = {2002: "H", 2004: "J", 2006: "K", 2008: "L", 2010: "M", 2012: "N", 2014: "O", 2016: "P", 2018: "Q"}
NA = {"NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"}
TIES = ("pn_fin", "pn_fam", "pn_cs")


def load(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def block(text, keyword):
    lines = text.replace("\r", "").split("\n")
    starts = [i for i, ln in enumerate(lines) if keyword in ln]
    if not starts:
        return []
    s = starts[-1]
    ends = [i for i, ln in enumerate(lines) if ";" in ln and i > s]
    if not ends:
        return []
    return lines[s + 1 : ends[0]]


def layout_fields(text):
    out = []
    for ln in block(text, "INPUT"):
        toks = [t for t in re.split(r"[ \t\-]+", ln.strip()) if t]
        if not toks:
            continue
        name, rest = toks[0].upper(), toks[1:]
        kind = "numeric"
        if rest and rest[0].startswith("$"):
            kind = "string"
            rest = ([rest[0][1:]] if rest[0][1:] else []) + rest[1:]
        start = int(rest[0])
        end = int(rest[1]) if len(rest) > 1 and rest[1].isdigit() else start
        out.append((name, kind, start, end))
    return out


def field_text(line, start, end):
    t = line[start - 1 : end].strip(" \t\r\n")
    return t or None


def as_number(t):
    if t is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return float(t)
    return None


def as_text(t):
    return None if t is None or t in NA else t


def tie_text(t, kind):
    if kind == "numeric":
        v = as_number(t)
        if v is None:
            return None
        return str(int(v)).zfill(3) if v == int(v) else str(v)
    return as_text(t)


def core_files(listing, year):
    yy = f"{year % 100:02d}"
    sas_dir, da_dir = f"core/h{yy}sas", f"core/h{yy}da"
    stems = {}
    for r in listing:
        folder, _, name = r["path"].rpartition("/")
        stem = name.split(".")[0].upper()
        if folder == sas_dir and "sas" in name.lower():
            if year < 1996 or stem[-1:] in ("R", "H"):
                stems.setdefault(stem, None)
                if name.lower() == stem.lower() + ".sas":
                    stems[stem] = r["path"]
    out = []
    for stem, lay in sorted(stems.items()):
        data = None
        for r in listing:
            folder, _, name = r["path"].rpartition("/")
            if folder == da_dir and name.lower() == stem.lower() + ".da" and r["size_bytes"] > 0:
                data = r["path"]
        section = stem[3:-2] if year >= 1996 else None
        level = stem[-1] if year >= 1996 else None
        out.append(dict(stem=stem, layout=lay, data=data, section=section, level=level))
    return out


def full_join(left, right, keys):
    """Full outer join of lists of dicts; null keys never match; k x m rows per key."""
    index = defaultdict(list)
    for j, r in enumerate(right):
        k = tuple(r.get(c) for c in keys)
        if None not in k:
            index[k].append(j)
    used = set()
    out = []
    for lrow in left:
        k = tuple(lrow.get(c) for c in keys)
        matches = index.get(k, []) if None not in k else []
        if matches:
            for j in matches:
                used.add(j)
                merged = dict(lrow)
                for c, v in right[j].items():
                    if c not in keys and merged.get(c) is None:
                        merged[c] = v
                out.append(merged)
        else:
            out.append(dict(lrow))
    for j, r in enumerate(right):
        if j not in used:
            out.append(dict(r))
    return out


def tie_key(v):
    n = as_number(v) if isinstance(v, str) else v
    return (n is None, n if n is not None else 0.0)


def core_year_frame(base, year, request, legacy, order=("pn_cs", "pn_fin", "pn_fam"), tables=None):
    """One year's frame as a list of dicts (all aliases present)."""
    layouts, listing, lines_by_path = tables
    req = legacy if year < 2002 else request
    phys = {}
    for code, alias in req.items():
        name = code.upper() if year < 2002 else LETTERS[year] + code.upper()
        phys.setdefault(name, alias)
    if year >= 2002:
        for c in TIES:
            phys.setdefault(LETTERS[year] + c.upper(), c)
    files = core_files(listing, year)
    if year > 2000:
        codes = list(request)
        secs = {c[0].upper() for c in codes} | {c[:2].upper() for c in codes if "lb" in c}
        files = [
            f for f in files
            if (f["level"] == "R" and f["section"] in secs)
            or (f["level"] == "H" and f["section"] in secs and f["section"] in "HQRU")
        ]
    persons_frames, households = [], []
    for f in files:
        if f["data"] is None:
            continue
        fields = layout_fields(layouts[f["layout"]])
        names = {n: (k, s, e) for n, k, s, e in fields}
        if "HHID" not in names:
            continue
        # the first code in request order wins when several codes name one alias
        chosen = {}
        for n, alias in phys.items():
            if n in names and alias not in chosen:
                chosen[alias] = names[n]
        rows = []
        for line_no, line in lines_by_path.get(f["data"], []):
            r = {"hhid": as_text(field_text(line, *names["HHID"][1:])),
                 "pn": as_text(field_text(line, *names["PN"][1:])) if "PN" in names else None,
                 "_line_no": line_no}
            spans = [names[n][1:] for n in ("HHID", "PN") if n in names] + [c[1:] for c in chosen.values()]
            texts = [field_text(line, *span) for span in spans]
            for alias, (k, s, e) in chosen.items():
                t = field_text(line, s, e)
                r[alias] = tie_text(t, k) if alias in TIES else (as_number(t) if k == "numeric" else as_text(t))
            if not any(texts):
                continue
            rows.append(r)
        if "PN" in names:
            persons_frames.append([{k: v for k, v in r.items() if k != "_line_no"} for r in rows])
        elif all(t in chosen for t in TIES):
            best = {}
            for r in rows:
                if r["hhid"] is None:
                    continue
                key = tuple(x for c in order for x in tie_key(r.get(c))) + (r["_line_no"],)
                if r["hhid"] not in best or key < best[r["hhid"]][0]:
                    best[r["hhid"]] = (key, r)
            households.append([{k: v for k, v in r.items() if k not in ("_line_no", "pn")} for _, r in best.values()])
    persons = []
    for i, fr in enumerate(persons_frames):
        persons = fr if i == 0 else full_join(persons, fr, ["hhid", "pn"])
    frame = persons
    for hh in households:
        frame = full_join(frame, hh, ["hhid"])
    return frame


def load_tables(base):
    layouts = {r["path"]: r["text"] for r in load(base, "layout_files")}
    listing = load(base, "file_listing")
    lines_by_path = defaultdict(list)
    for r in load(base, "data_lines"):
        lines_by_path[r["path"]].append((r["line_no"], r["line"]))
    return layouts, listing, lines_by_path


def core_panel(base, request, legacy, columns, years=range(1992, 2019, 2), order=("pn_cs", "pn_fin", "pn_fam")):
    tables = load_tables(base)
    out = set()
    for year in years:
        for r in core_year_frame(base, year, request, legacy, order, tables):
            r = dict(r)
            r["wave"] = (year - 1990) / 2
            hhid, pn = r.get("hhid"), r.get("pn")
            r["hhidpn"] = hhid + pn if hhid is not None and pn is not None else None
            out.add(tuple(r.get(c) for c in columns))
    return out


def supplement_panel(base, request, columns, years=range(2001, 2018, 2)):
    """Distinct supplement rows: every R/H layout of the year's mail folder, joined on
    (hhid, pn); wave aligned to the preceding core wave."""
    layouts, listing, lines_by_path = load_tables(base)
    out = set()
    for year in years:
        lay_dir = {2001: "mail/mail01", 2009: "mail/mail2009/sas"}.get(year, f"mail/mail{year}")
        data_dir = {2009: "mail/mail2009/data"}.get(year, lay_dir)
        stems = {}
        for r in listing:
            folder, _, name = r["path"].rpartition("/")
            stem = name.split(".")[0].upper()
            if folder == lay_dir and "sas" in name.lower() and stem[-1:] in ("R", "H"):
                stems.setdefault(stem, None)
                if name.lower() == stem.lower() + ".sas":
                    stems[stem] = r["path"]
        phys = {f"{c.upper()}_{year % 100:02d}": a for c, a in request.items()}
        frame = None
        for stem, lay in sorted(stems.items()):
            data = [r["path"] for r in listing if r["path"].rpartition("/")[0] == data_dir
                    and r["path"].rpartition("/")[2].lower() == stem.lower() + ".da" and r["size_bytes"] > 0]
            if not data or lay is None:
                continue
            names = {n: (k, s, e) for n, k, s, e in layout_fields(layouts[lay])}
            rows = []
            for _, line in lines_by_path.get(data[0], []):
                r = {"hhid": as_text(field_text(line, *names["HHID"][1:])),
                     "pn": as_text(field_text(line, *names["PN"][1:]))}
                texts = [field_text(line, *names[n][1:]) for n in ("HHID", "PN", *phys) if n in names]
                for n, alias in phys.items():
                    if n in names:
                        k, s, e = names[n]
                        t = field_text(line, s, e)
                        r[alias] = as_number(t) if k == "numeric" else as_text(t)
                # A record is blank by its text: a number that can't be read still counts.
                if any(texts):
                    rows.append(r)
            frame = rows if frame is None else full_join(frame, rows, ["hhid", "pn"])
        for r in frame or []:
            r = dict(r, wave=(year - 1990) / 2 - 0.5)
            r["hhidpn"] = r["hhid"] + r["pn"] if r.get("hhid") and r.get("pn") else None
            out.add(tuple(r.get(c) for c in columns))
    return out
