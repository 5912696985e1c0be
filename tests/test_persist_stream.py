"""Writers and streams: exact round trips, idempotent reruns, restarts without double counting."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from longpanel.plans import assemble, panel, persist
from longpanel.sources import tables as tb
from longpanel.sources.published import publish, published_parts, read_published
from longpanel.streaming import records as streaming


def test_csv_round_trip(spark, sf001, tmp_path):
    typed = assemble.core_and_wide_core(spark, sf001)
    back = persist.export_panel_csv(spark, sf001, path=str(tmp_path / "csv"))
    assert back.columns == typed.columns
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)

    def as_values(row, types):
        out = []
        for v, t in zip(row, types):
            if v is None:
                out.append(None)
            elif t == "double":
                out.append(float(v))
            else:
                out.append(v)
        return tuple(out)

    types = [f.dataType.simpleString() for f in typed.schema.fields]
    got = Counter(as_values(r, types) for r in back.collect())
    exp = Counter(tuple(r) for r in typed.collect())
    assert got == exp


def test_csv_keeps_text_exactly(spark, tmp_path):
    # Values made up for the test: leading zeros and spaces, quotes, an empty string, a null.
    df = spark.createDataFrame([("007", ' a "q" ', "", None)], "a string, b string, c string, d string")
    from longpanel.sources.csv_sink import read_csv_text, write_csv

    write_csv(df, str(tmp_path / "t"))
    assert [tuple(r) for r in read_csv_text(spark, str(tmp_path / "t"), df.columns).collect()] == [
        ("007", ' a "q" ', "", None)
    ]


class Stopped(Exception):
    pass


@pytest.fixture
def stop_before_manifest(monkeypatch):
    """Makes the next write to a manifest fail, as if the run had been stopped just before it."""
    from pyspark.sql.readwriter import DataFrameWriter

    def stop():
        write = DataFrameWriter.parquet

        def stopping(self, path, *args, **kwargs):
            if path.endswith("/manifest"):
                monkeypatch.setattr(DataFrameWriter, "parquet", write)
                raise Stopped
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)

    return stop


def test_partitioned_panel_reruns_replace(spark, sf001, tmp_path, stop_before_manifest):
    table = str(tmp_path / "by_wave")
    exp = Counter(tuple(r) for r in panel.core_panel(spark, sf001).collect())
    for _ in range(2):
        stop_before_manifest()
        with pytest.raises(Stopped):
            persist.write_panel_by_wave(spark, sf001, table)
        back = persist.write_panel_by_wave(spark, sf001, table)
        assert Counter(tuple(r) for r in back.collect()) == exp
        assert back.dtypes == panel.core_panel(spark, sf001).dtypes
    assert published_parts(spark, table).keys() == {str(float(w)) for w in range(1, 15)}


def test_release_merge_is_idempotent(spark, sf001, tmp_path, stop_before_manifest):
    table = str(tmp_path / "release")
    exp = Counter(tuple(r) for r in panel.core_panel(spark, sf001).collect())
    back = persist.upsert_wave_release(spark, sf001, table)
    assert Counter(tuple(r) for r in back.collect()) == exp
    before = published_parts(spark, table)
    stop_before_manifest()
    with pytest.raises(Stopped):
        persist.merge_release(spark, sf001, table, 2018)
    assert published_parts(spark, table) == before
    persist.merge_release(spark, sf001, table, 2018)
    again = read_published(spark, table, back)
    assert Counter(tuple(r) for r in again.collect()) == exp
    after = published_parts(spark, table)
    assert {part for part in after if after[part] != before[part]} == {"14.0"}


def test_published_releases_stay_readable(spark, sf001, tmp_path, stop_before_manifest):
    table = str(tmp_path / "releases")
    full = Counter(tuple(r) for r in panel.core_panel(spark, sf001).collect())
    wave = panel.PANEL_COLUMNS.index("wave")
    exp = Counter({(2018, *row): n for row, n in full.items()})
    exp.update({(2016, *row): n for row, n in full.items() if row[wave] < 14})
    back = persist.publish_panel_releases(spark, sf001, table)
    assert back.columns == ["release", *panel.PANEL_COLUMNS] and back.dtypes[0] == ("release", "int")
    assert Counter(tuple(r) for r in back.collect()) == exp
    stop_before_manifest()
    with pytest.raises(Stopped):
        persist.publish_panel_releases(spark, sf001, table, releases=[2016])
    persist.publish_panel_releases(spark, sf001, table, releases=[2016])
    assert Counter(tuple(r) for r in back.collect()) == exp
    newest = persist.read_release(spark, table, panel.core_panel(spark, sf001))
    assert Counter(tuple(r) for r in newest.collect()) == full


def test_parts_without_rows_and_null_parts(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, None), (2, "a")], "n int, p string")
    assert read_published(spark, table, rows).count() == 0
    publish(rows, table, F.col("p"))
    publish(rows.where("n = 3"), table, F.col("p"))
    publish(spark.createDataFrame([(4, None)], rows.schema), table, F.col("p"))
    assert sorted(map(tuple, read_published(spark, table, rows).collect())) == [(2, "a"), (4, None)]


def _split_lines(src, dest, parts):
    table = pq.read_table(os.path.join(src, "data_lines.parquet"))
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    step = (n + parts - 1) // parts
    files = []
    for i in range(parts):
        f = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def test_stream_index_and_counts_survive_restart(spark, sf001, tmp_path):
    layouts = tb.read_table(spark, sf001, tb.LAYOUT_FILES)
    staged = str(tmp_path / "staged")
    arriving = str(tmp_path / "arriving")
    files = _split_lines(sf001, staged, 4)
    os.makedirs(arriving)
    table, ck = str(tmp_path / "index"), str(tmp_path / "index_ck")
    counts_root = str(tmp_path / "counts")
    # First two files arrive, the stream runs and stops; then the rest arrive and it restarts.
    for f in files[:2]:
        os.link(f, os.path.join(arriving, os.path.basename(f)))
    streaming.run_record_index(spark, arriving, layouts, table, ck)
    streaming.run_file_counts(spark, arriving, layouts, counts_root)
    for f in files[2:]:
        os.link(f, os.path.join(arriving, os.path.basename(f)))
    for _ in range(2):
        streaming.run_record_index(spark, arriving, layouts, table, ck)
        streaming.run_file_counts(spark, arriving, layouts, counts_root)

    lines = tb.read_table(spark, sf001, tb.DATA_LINES)
    batch = streaming.index_lines(lines, layouts).drop("short_line")
    indexed = spark.read.parquet(table).select(*batch.columns)
    assert Counter(tuple(r) for r in indexed.collect()) == Counter(tuple(r) for r in batch.collect())

    streamed = {r["path"]: tuple(r)[1:] for r in streaming.file_counts(spark, counts_root).collect()}
    full = streaming.index_lines(lines, layouts)
    exp = {}
    for r in full.collect():
        e = exp.setdefault(r["path"], [0, 0, 0, set(), set()])
        e[0] += 1
        e[1] += bool(r["blank_line"])
        e[2] += bool(r["short_line"])
        if r["hhid"] is not None:
            e[3].add(r["hhid"])
            if r["pn"] is not None:
                e[4].add((r["hhid"], r["pn"]))
    assert streamed == {p: (a, b, c, len(d), len(e)) for p, (a, b, c, d, e) in exp.items()}


def test_stream_starts_afresh_after_a_seen_file_changed(spark, tmp_path):
    """Made-up lines: one file is replaced by a longer one under the same name."""
    source = str(tmp_path / "lines.parquet")
    rows = [("core/h16da/H16A_R.da", i, "000001010") for i in range(5)]

    def deliver(some):
        spark.createDataFrame(some, streaming.LINE_SCHEMA).coalesce(1).toPandas().to_parquet(source)

    deliver(rows[:2])
    first = streaming.state_dir(spark, "replaced", source)
    assert streaming.state_dir(spark, "replaced", source) == first
    deliver(rows)
    assert streaming.state_dir(spark, "replaced", source) != first


def test_streams_after_spark_rewrote_their_folder(spark, sf001, tmp_path):
    """Made-up lines: a rewritten folder holds new files, and the old ones are gone."""
    folder = str(tmp_path)
    lines = [("core/h16da/H16A_R.da", i, f"{i:06d}010") for i in range(200)]
    layouts = tb.read_table(spark, sf001, tb.LAYOUT_FILES)
    layouts.write.parquet(tb.table_path(folder, tb.LAYOUT_FILES))
    for count in (100, 200):
        rows = spark.createDataFrame(lines[:count], streaming.LINE_SCHEMA)
        rows.coalesce(2).write.mode("overwrite").parquet(tb.table_path(folder, tb.DATA_LINES))
        index = streaming.stream_record_index(spark, folder).collect()
        assert sorted((r.line_no, r.hhid, r.pn) for r in index) == [(i, f"{i:06d}", "010") for i in range(count)]
        counts = streaming.stream_file_counts(spark, folder).collect()
        assert [(r.lines, r.households, r.persons) for r in counts] == [(count, count, count)]


def test_exported_core_panel_reads_back_under_its_name(spark, sf001):
    from collections import Counter

    from longpanel.plans.panel import core_panel
    from longpanel.sources.storage import table_dir

    back = persist.export_core_panel_csv(spark, sf001)
    panel = core_panel(spark, sf001)
    assert back.dtypes == panel.dtypes
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, panel.collect()))
    path = table_dir(spark, "core_panel/all_data.csv", sf001)
    assert path.endswith("all_data.csv")
    assert spark.read.option("header", True).csv(path).columns == panel.columns


@pytest.mark.parametrize("years", [[1998], [1996, 2000]])
def test_frames_of_early_years_alone(spark, sf001, years):
    from longpanel.plans.panel import wave_frames

    waves = [(year - 1990) / 2 for year in years]
    alone = wave_frames(spark, sf001, years)
    everything = wave_frames(spark, sf001)
    assert alone.dtypes == everything.dtypes
    assert sorted(map(str, alone.collect())) == sorted(map(str, everything.where(F.col("wave").isin(waves)).collect()))


def test_frames_of_all_years_hold_each_year(spark, sf001):
    from longpanel.plans.panel import wave_frames

    one = wave_frames(spark, sf001, [2010])
    both = wave_frames(spark, sf001, [2012, 2010])
    assert sorted(map(str, one.collect())) == sorted(map(str, both.where("wave = 10").collect()))
