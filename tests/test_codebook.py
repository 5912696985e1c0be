"""The codebook, expectations and supplement weights against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
import duckdb
import pytest

from longpanel.plans import panel, records, wide


def _key(path):
    study, folder, *_, name = path.split("/")
    return study, folder.removesuffix("sas").removesuffix("da"), name.split(".")[0].upper()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_answer_codebook(spark, request, which):
    base = request.getfixturevalue(which)
    layouts, _, lines = brute.load_tables(base)
    by_file = defaultdict(list)
    for path, found in lines.items():
        by_file[_key(path)] += [line for _, line in found]
    expected = {}
    for path, text in layouts.items():
        for name, kind, start, end in brute.layout_fields(text):
            texts = [brute.field_text(line, start, end) for line in by_file[_key(path)]]
            if kind == "numeric":
                answers = Counter(t for t in texts if brute.as_number(t) is not None)
            else:
                answers = Counter(t for t in map(brute.as_text, texts) if t is not None)
            numbers = [float(t) for t in answers] if kind == "numeric" else []
            commonest = min(answers, key=lambda t: (-answers[t], t)) if answers else None
            expected[path, name] = (
                len(texts), sum(answers.values()), len(answers), min(numbers, default=None), max(numbers, default=None), commonest,
            )
    df = records.answer_codebook(spark, base)
    found = {(r.path, r.name): tuple(r)[3:] for r in df.collect()}
    assert found == expected
    assert df.where("label is null").count() < df.count() / 2


def test_supplement_weights(spark, sf01):
    with duckdb.connect() as db:
        for table in ("wide_core", "wide_supplement"):
            db.sql(f"CREATE VIEW {table} AS SELECT * FROM '{sf01}/{table}.parquet'")
        expected = {row[:2]: row[2:] for row in db.sql(wide.SUPPLEMENT_WEIGHTS_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in wide.supplement_weights(spark, sf01).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[key] == pytest.approx(expected[key]) for key in found)
    assert all(weight >= core * (1 - 1e-9) for core, weight in found.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_person_waves_are_those_of_the_panels(spark, request, which):
    base = request.getfixturevalue(which)
    for ids, full in (
        (panel.person_waves(spark, base), panel.core_panel(spark, base)),
        (panel.supplement_person_waves(spark, base), panel.supplement_panel(spark, base)),
    ):
        found = [tuple(r) for r in ids.collect()]
        assert len(found) == len(set(found)) and set(found) == {(r.hhidpn, r.wave) for r in full.collect()}
