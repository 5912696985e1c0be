"""Ingesting record lines as they arrive.

The record lines are read as a file stream; each micro-batch is joined with the static layout
table (broadcast: one row per layout program) to index every line by study, year, file,
household and person.  Progress is checkpointed in the shared folder, so a restarted stream
continues after the last committed batch and no line is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from longpanel.functions.text import clean_field, raw_field, record_bytes
from longpanel.plans.records import BLANK_LINE, _id_positions, file_key, without_cr
from longpanel.sources import tables as tb
from longpanel.sources.storage import table_dir

LINE_SCHEMA = "path string, line_no bigint, line string"


def stream_source(spark: SparkSession, source: str) -> DataFrame:
    """A stream of record lines from the parquet files at ``source`` (a folder, a glob, or a
    single file)."""
    if os.path.isfile(source):
        # A single file is watched through a glob that matches exactly it.
        folder, name = os.path.split(source)
        source = os.path.join(folder, name[:-1] + "[" + name[-1] + "]")
    return spark.readStream.schema(LINE_SCHEMA).parquet(source)


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder with the state of stream ``name`` over ``source``.

    A stream skips files that it has seen, even when their content was replaced.  So the size
    and time of each file is kept, and once a seen file has changed or is gone the stream starts
    afresh in a new folder.
    """
    root = table_dir(spark, name, source)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    found = found.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("time"))
    try:
        seen = spark.read.schema("run int, path string, size long, time timestamp").parquet(f"{root}/files")
        run = seen.agg(F.max("run")).first()[0] or 0
    except AnalysisException:  # the first run
        seen, run = None, 0
    if seen is not None:
        known = seen.where(F.col("run") == run).select("path", F.struct("size", "time").alias("was"))
        same = F.coalesce(F.col("was") == F.struct("size", "time"), F.lit(False))
        changed = known.join(found, "path", "left").groupBy("path").agg(F.max(same).alias("same"))
        run += int(not changed.where("not same").isEmpty())
    found.select(F.lit(run).alias("run"), "path", "size", "time").write.mode("append").parquet(f"{root}/files")
    return f"{root}/run-{run}"


def index_lines(lines: DataFrame, layout_files: DataFrame) -> DataFrame:
    """Every line with its study, year, stem, household and person ids and a blank flag."""
    ids = _id_positions(layout_files)
    keyed = lines.select("path", "line_no", "line", record_bytes("line").alias("_record"), *file_key("path"))
    # One row per layout program; the static side of a stream-static join is broadcast.
    joined = keyed.join(ids, ["study", "year", "stem"], "left")
    return joined.select(
        "path",
        "line_no",
        "study",
        F.col("year").cast("int").alias("year"),
        "stem",
        clean_field(raw_field(F.col("_record"), F.col("hhid_s"), F.col("hhid_l"))).alias("hhid"),
        clean_field(raw_field(F.col("_record"), F.col("pn_s"), F.col("pn_l"))).alias("pn"),
        F.col("line").rlike(BLANK_LINE).alias("blank_line"),
        (~F.col("line").rlike(BLANK_LINE) & (F.length(without_cr("line")) < F.col("record_length"))).alias("short_line"),
    )


def run_record_index(spark: SparkSession, source: str, layout_files: DataFrame, table: str,
                     checkpoint: str) -> None:
    """Appends indexed lines from ``source`` to the parquet table ``table`` until the stream
    has caught up.  The file sink's log and the checkpoint make each batch land once."""
    indexed = index_lines(stream_source(spark, source), layout_files).drop("short_line")
    query = (
        indexed.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_record_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indexes the record lines as a stream into a record table and returns the table."""
    root = state_dir(spark, "stream_record_index", tb.table_path(base_dir, tb.DATA_LINES))
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    run_record_index(
        spark, tb.table_path(base_dir, tb.DATA_LINES), tb.read_table(spark, base_dir, tb.LAYOUT_FILES),
        table, checkpoint,
    )
    return spark.read.parquet(table).select(
        "path", "line_no", "study", "year", "stem", "hhid", "pn", "blank_line"
    )


def _partials(batch: DataFrame, batch_id: int, root: str) -> None:
    """Per micro-batch partial counts and distinct keys, written under ``batch_id`` so that a
    replayed batch replaces its own earlier output instead of adding to it."""
    batch = batch.persist()
    counts = batch.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("blank_line"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("short_line"), 1)).alias("short_lines"),
    )
    households = batch.where(F.col("hhid").isNotNull()).select("path", "hhid").distinct()
    persons = batch.where(F.col("hhid").isNotNull() & F.col("pn").isNotNull()).select("path", "hhid", "pn").distinct()
    for name, df in (("counts", counts), ("households", households), ("persons", persons)):
        df.write.mode("overwrite").parquet(os.path.join(root, name, f"batch_id={batch_id}"))
    batch.unpersist()


def run_file_counts(spark: SparkSession, source: str, layout_files: DataFrame, root: str) -> None:
    """Keeps per-file partial counts up to date with the stream until it has caught up."""
    indexed = index_lines(stream_source(spark, source), layout_files)
    query = (
        indexed.writeStream.foreachBatch(lambda df, bid: _partials(df, bid, root))
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-file counts from the partial results of every committed batch."""

    def part(name, cols):
        # Before the first committed batch the folder does not exist yet.
        try:
            return spark.read.schema(cols).parquet(os.path.join(root, name))
        except AnalysisException:
            return spark.createDataFrame([], cols)

    counts = part("counts", "path string, lines long, blank_lines long, short_lines long, batch_id long")
    hh = part("households", "path string, hhid string, batch_id long")
    pers = part("persons", "path string, hhid string, pn string, batch_id long")
    totals = counts.groupBy("path").agg(
        F.sum("lines").alias("lines"), F.sum("blank_lines").alias("blank_lines"), F.sum("short_lines").alias("short_lines")
    )
    households = hh.select("path", "hhid").distinct().groupBy("path").agg(F.count("*").alias("households"))
    persons = pers.select("path", "hhid", "pn").distinct().groupBy("path").agg(F.count("*").alias("persons"))
    out = totals.join(households, "path", "left").join(persons, "path", "left")
    return out.select(
        "path",
        F.col("lines").cast("long"),
        F.col("blank_lines").cast("long"),
        F.col("short_lines").cast("long"),
        F.coalesce("households", F.lit(0)).cast("long").alias("households"),
        F.coalesce("persons", F.lit(0)).cast("long").alias("persons"),
    )


def stream_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-file line, blank, short, household and person counts over the stream."""
    root = state_dir(spark, "stream_file_counts", tb.table_path(base_dir, tb.DATA_LINES))
    run_file_counts(
        spark, tb.table_path(base_dir, tb.DATA_LINES), tb.read_table(spark, base_dir, tb.LAYOUT_FILES), root
    )
    return file_counts(spark, root)
