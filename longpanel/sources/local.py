"""Small frames of configuration rows, planned as local tables.

Request crosswalks and per-file field positions are a few hundred rows.  They are turned into
an inline ``VALUES`` table, which Spark plans as a local table scan of known size: no Python
worker is involved, and joins against it are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sql_literal(value) -> str:
    """A Python value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_frame(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples) with ``schema`` (a StructType or DDL string)."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    fields = schema.fields
    if not rows:
        return spark.createDataFrame([], schema)
    names = [f"c{i}" for i in range(len(fields))]
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    casts = ", ".join(
        f"CAST({n} AS {f.dataType.simpleString()}) AS `{f.name}`" for n, f in zip(names, fields)
    )
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({', '.join(names)})")
