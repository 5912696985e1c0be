"""The study's own files in a folder tree, as the tables that all panel jobs read.

A download holds layout programs and fixed-width data files under ``core/`` and ``mail/``, and
Stata files under ``wide/``, in the folders that the study uses.  Text is Latin-1.  Large data
files are split over many tasks; their lines keep the order that they have in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.functions.text import RECORD_CHARSET
from longpanel.operators.reshape import match_columns
from longpanel.sources import tables as tb
from longpanel.sources.stata import describe, read_stata, stata_columns, stata_value_labels

#: A file's path within the tree: from the last of the study's folders on.
RELATIVE_PATH = r"^.*/((?:core|mail|wide)/.*)$"


def _relative(path: str) -> Column:
    return F.regexp_extract(path, RELATIVE_PATH, 1)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: ``path``, ``size_bytes`` and ``modified``.

    A file without content is there, though it has no records, so its size is given as 1.  Spark's
    own sources leave such files out; the file system is asked instead, for names alone.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    rows = []
    while found.hasNext():
        file = found.next()
        rows.append((file.getPath().toString(), max(1, file.getLen()), file.getModificationTime()))
    listed = spark.createDataFrame(rows, "path string, size_bytes long, time long")
    return listed.select(_relative("path").alias("path"), "size_bytes", F.timestamp_millis("time").alias("modified"))


def _files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Path and content of the files whose names match a pattern."""
    source = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return source.load(root).select(_relative("path").alias("path"), "content")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all data files: ``path``, ``line_no`` and ``line``.

    ``line_no`` orders the lines of a file as they stand in it.  It consists of the place where
    the line's split begins in the file, and of a number that grows within the split.
    """
    source = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{da,DA}").option("lineSep", "\n")
    return source.text(root).select(
        _relative("_metadata.file_path").alias("path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.decode(F.col("value").cast("binary"), RECORD_CHARSET).alias("line"),
    )


def read_tree(spark: SparkSession, root: str, wide_patterns: dict[str, tuple[str, ...]]) -> dict[str, DataFrame]:
    """The tables of a download, by name, to be given to panel jobs in place of a table folder.

    ``wide_patterns`` names the columns wanted of each wide table; others are not decoded.
    """
    layouts = _files(spark, root, "*.{sas,SAS}").select("path", F.decode("content", RECORD_CHARSET).alias("text"))
    tables = {tb.LAYOUT_FILES: layouts, tb.FILE_LISTING: list_files(spark, root), tb.DATA_LINES: read_lines(spark, root)}
    headers, value_labels = [], []
    for table, patterns in wide_patterns.items():
        file = f"{table}.dta"
        files = _files(spark, root, file)
        header, labels = describe(files)
        columns = dict.fromkeys(["hhidpn", *match_columns(header.names, patterns)])
        tables[table] = read_stata(files, header, columns)
        headers.append(stata_columns(spark, header, file))
        value_labels.append(stata_value_labels(spark, labels, file))
    for name, parts in ((tb.DTA_COLUMNS, headers), (tb.VALUE_LABELS, value_labels)):
        for part in parts:
            tables[name] = tables[name].union(part) if name in tables else part
    return tables
