"""The Stata source against pandas' reader, on files written here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from longpanel.functions.stata import without_stata_missing
from longpanel.plans import wide
from longpanel.sources.stata import describe, read_header, read_stata, stata_columns


def _frame(n=2500):
    rng = np.random.default_rng(7)
    # Values made up for the test, with missing entries in the numeric columns.
    df = pd.DataFrame(
        {
            "hhidpn": np.arange(n, dtype=np.int32) * 1000 + 10,
            "r1mstat": rng.integers(1, 9, n).astype(np.int8),
            "r1agey_b": rng.integers(50, 99, n).astype(np.int16),
            "h1itot": rng.normal(50000, 20000, n),
            "r1wtresp": rng.random(n).astype(np.float32),
            "hhid": [f"{i:06d}" for i in range(n)],
        }
    )
    df.loc[::7, "h1itot"] = np.nan
    df.loc[::11, "r1wtresp"] = np.nan
    return df


@pytest.mark.parametrize("version", [114, 117, 118, 119])
@pytest.mark.parametrize("byteorder", ["<", ">"])
def test_reads_like_pandas(spark, tmp_path, version, byteorder):
    df = _frame()
    path = str(tmp_path / f"w{version}.dta")
    labels = {"r1mstat": {1: "1.married", 7: "7.widowed"}}
    df.to_stata(path, write_index=False, version=version, byteorder=byteorder, value_labels=labels)
    files = spark.read.format("binaryFile").load(path)
    h, found_labels = describe(files)
    assert h.observations == len(df)
    assert list(h.names) == list(df.columns)

    got = read_stata(files, h, range_bytes=600 * h.record_length)
    types = dict(zip(h.names, h.types))
    decoded = got.select(*[without_stata_missing(c, types[c]).alias(c) if not types[c].startswith("str") else c
                           for c in got.columns]).toPandas().sort_values("hhidpn")
    expected = pd.read_stata(path, convert_categoricals=False, convert_dates=False)
    for c in df.columns:
        a, b = decoded[c].to_numpy(), expected[c].to_numpy()
        if a.dtype.kind in "fi" or b.dtype.kind in "fi":
            a, b = pd.to_numeric(pd.Series(a)).to_numpy(dtype=float), pd.to_numeric(pd.Series(b)).to_numpy(dtype=float)
            assert np.allclose(a, b, equal_nan=True), c
        else:
            assert list(a) == list(b), c
    assert ("r1mstat", 7, "7.widowed") in found_labels
    cols = {r["name"]: r["label_set"] for r in stata_columns(spark, h, "w.dta").collect()}
    assert cols["r1mstat"] == "r1mstat"
    some = read_stata(files, h, ["hhid", "h1itot"]).toPandas()
    assert list(some.columns) == ["hhid", "h1itot"] and sorted(some["hhid"]) == list(df["hhid"])


def test_ranges_of_a_file_are_decoded_in_several_tasks(spark, tmp_path):
    path = str(tmp_path / "w.dta")
    _frame().to_stata(path, write_index=False, version=118)
    files = spark.read.format("binaryFile").load(path)
    h, _ = describe(files)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = read_stata(files, h, ["hhidpn"], range_bytes=100 * h.record_length).select(F.spark_partition_id()).distinct()
        assert tasks.count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_rejects_other_files():
    for content in (b"not a stata file at all", b"", b"<stata_dta><header><release>113</release>"):
        with pytest.raises(ValueError):
            read_header(content)


def test_long_strings_are_skipped_but_not_read(spark, tmp_path):
    df = _frame(20).assign(note="x" * 3000)
    path = str(tmp_path / "w.dta")
    df.to_stata(path, write_index=False, version=118, convert_strl=["note"])
    files = spark.read.format("binaryFile").load(path)
    h, _ = describe(files)
    assert read_stata(files, h, ["hhidpn"]).count() == 20
    with pytest.raises(ValueError, match="note"):
        read_stata(files, h)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_stored_files_hold_the_wide_tables(spark, request, which):
    base = request.getfixturevalue(which)
    files = spark.read.parquet(f"{base}/stata_files.parquet")
    for file in ("wide_core", "wide_supplement"):
        h, labels = describe(files.where(F.col("path").endswith(f"{file}.dta")))
        table = spark.read.parquet(f"{base}/{file}.parquet").distinct()
        got = read_stata(files.where(F.col("path").endswith(f"{file}.dta")), h).select(*table.columns)
        wanted = table.select(*[F.col(c).cast(t).alias(c) for c, t in got.dtypes])
        assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty()
        stored = spark.read.parquet(f"{base}/value_labels.parquet").where(F.col("file") == f"{file}.dta")
        assert set(labels) == {(r.label_set, r.code, r.label) for r in stored.collect()}


def test_decoded_file_equals_decoded_table(spark, sf01):
    got = wide.stata_file_read(spark, sf01)
    w = wide.wide_core(spark, sf01)
    wanted = w.df.select(*[w.decoded(c).cast(t).alias(c) for c, t in got.dtypes])
    assert got.exceptAll(wanted).isEmpty() and wanted.exceptAll(got).isEmpty() and got.count() > 0


def test_wide_panel_from_stata(spark, tmp_path):
    from longpanel.plans.wide import load_wide_stata, long_panel

    df = _frame(50)
    df["r2mstat"] = df["r1mstat"]
    df.loc[0, "r2mstat"] = 9  # a code without a label
    path = str(tmp_path / "wide.dta")
    df.to_stata(path, write_index=False, version=118,
                value_labels={"r1mstat": {1: "1.married", 7: "7.widowed"}, "r2mstat": {1: "1.married", 7: "7.widowed"}})
    w = load_wide_stata(spark.read.format("binaryFile").load(path), "wide.dta")
    long = long_panel(w, ("r*mstat", "h*itot"))
    assert long.columns == ["hhidpn", "wave", "rmstat", "hitot"]
    rows = {(r["hhidpn"], r["wave"]): r for r in long.collect()}
    assert len(rows) == 100
    first = df.iloc[0]
    assert rows[(f"{int(first['hhidpn']):09d}", 2.0)]["rmstat"] == "9"
    for i in range(1, 50):
        code = int(df.iloc[i]["r1mstat"])
        exp = {1: "1.married", 7: "7.widowed"}.get(code, str(code))
        assert rows[(f"{int(df.iloc[i]['hhidpn']):09d}", 1.0)]["rmstat"] == exp
