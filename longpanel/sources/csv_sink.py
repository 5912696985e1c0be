"""CSV output of assembled panels.

Spark's CSV writer trims spaces and escapes quotes with a backslash by default; the options
here keep text exactly (leading zeros and spaces survive, quotes are doubled) and write nulls
as empty cells, so that a file read back with every column as text returns the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}

# An unquoted empty cell is null and a quoted one ("") is empty text.  The CSV parser reports
# unquoted empty cells as the null marker, which must differ from the empty text to keep
# the two apart; this marker does not occur in text data.
NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes ``df`` as CSV with a header line, replacing what ``path`` held.  With
    ``single_file`` the rows are first gathered into one partition (one output file)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Reads a CSV folder written by :func:`write_csv` with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
