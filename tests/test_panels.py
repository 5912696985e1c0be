"""The panel builders against plain-Python versions of the same rules."""

from __future__ import annotations

from collections import Counter

import brute
import pytest

from longpanel.config import (
    CODE_ORDER,
    CORE_REQUEST,
    DOCUMENTED_ORDER,
    LEGACY_REQUEST,
    SUPPLEMENT_REQUEST,
)
from longpanel.plans import panel


@pytest.mark.parametrize("order", [CODE_ORDER, DOCUMENTED_ORDER])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_core_panel_matches_brute_force(spark, request, which, order):
    base = request.getfixturevalue(which)
    df = panel.core_panel(spark, base, order_by=order)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got)), "exact duplicate rows must be removed"
    assert set(got) == brute.core_panel(base, CORE_REQUEST, LEGACY_REQUEST, df.columns, order=order)


def _frame_multiset(base, year, request, columns, households=True):
    tables = brute.load_tables(base)
    rows = brute.core_year_frame(base, year, request, LEGACY_REQUEST, tables=tables)
    if not households:
        rows = [r for r in rows if "pn" in r]
    out = Counter()
    for r in rows:
        r = dict(r, wave=(year - 1990) / 2)
        out[tuple(r.get(c) for c in columns)] += 1
    return out


def test_wave_frame_keeps_repeated_records(spark, sf01):
    df = panel.wave_frame(spark, sf01)
    got = Counter(tuple(r) for r in df.collect())
    assert got == _frame_multiset(sf01, 2016, panel.WAVE_FRAME_REQUEST, df.columns)


def test_legacy_year_frame(spark, sf01):
    with pytest.warns(UserWarning, match="skipped"):
        df = panel.legacy_year_frame(spark, sf01)
    got = Counter(tuple(r) for r in df.collect())
    assert got == _frame_multiset(sf01, 2000, CORE_REQUEST, df.columns)
    assert {r["wave"] for r in df.collect()} == {5.0}


def test_supplement_panel_aligned_waves(spark, sf01):
    df = panel.supplement_panel(spark, sf01)
    rows = df.collect()
    assert {r["wave"] for r in rows} <= {float(w) for w in range(5, 14)}
    assert len(rows) == len({tuple(r) for r in rows})
    assert df.columns == ["hhid", "pn", *SUPPLEMENT_REQUEST.values(), "wave", "hhidpn"]
    for r in rows:
        assert r["hhidpn"] == (r["hhid"] + r["pn"] if r["hhid"] and r["pn"] else None)


def test_incomplete_download_fails_the_assembly(spark, sf001):
    from longpanel.config import CORE

    # Section X of 2010 has a layout but no data file in the listing.
    with pytest.raises(ValueError, match="2010.*X"):
        panel.read_waves(spark, sf001, CORE, [2010], {"x001": "something"}, LEGACY_REQUEST)
    # Section J of 2012 has an empty data file.
    with pytest.raises(ValueError, match="2012.*J"):
        panel.read_waves(spark, sf001, CORE, [2012], {"j001": "something"}, LEGACY_REQUEST)


def test_year_without_files_fails(spark, sf001):
    from longpanel.config import CORE

    with pytest.raises(ValueError, match="2002"):
        panel.read_waves(spark, sf001, CORE, [2002], {"z999": "nothing"}, LEGACY_REQUEST)


def test_household_only_request(spark, sf001):
    from longpanel.config import CORE

    df = panel.read_waves(spark, sf001, CORE, [2016], {"h004": "own_or_rent_home"}, LEGACY_REQUEST,
                          stems=["H16H_H"], prune=False)
    rows = df.collect()
    assert rows and all(r["pn"] is None for r in rows)
    assert len(rows) == len({r["hhid"] for r in rows})
