"""Tables that are replaced or extended part by part under a fixed name.

A published table is a folder with a manifest.  Each run writes its rows to a folder of its own
and then adds one row to the manifest, which names the folder of every part of the table.  Readers
follow the newest row, so a run shows whole or not at all: one that stops midway leaves nothing
that anyone reads, and running it again replaces its parts instead of adding to them.

One job may publish to a table at a time.  Folders that no part uses any more are left in place,
since readers may still be at work on them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"
#: The part of rows whose part is null.
NO_PART = "none"

_MANIFEST = "version int, parts map<string, string>"


def _newest(spark: SparkSession, table: str):
    try:
        manifest = spark.read.schema(_MANIFEST).parquet(f"{table}/manifest")
    except AnalysisException:  # nothing has been published yet
        return None
    return manifest.orderBy(F.desc("version")).first()


def published_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each part of a published table."""
    newest = _newest(spark, table)
    return dict(newest.parts) if newest else {}


def publish(df: DataFrame, table: str, part: Column, keep_others: bool = True) -> None:
    """Replaces the parts of ``table`` that ``df`` has rows of.

    ``part`` tells each row's part and takes few different values, such as waves or releases.
    Other parts stay as they are, or leave the table unless ``keep_others``.
    """
    spark = df.sparkSession
    folder = f"{table}/data/{uuid.uuid4().hex}"
    named = F.coalesce(part.cast("string"), F.lit(NO_PART))
    df.withColumn(PART, named).write.partitionBy(PART).parquet(folder)
    written = spark.read.schema(f"{PART} string").parquet(folder).distinct().collect()

    newest = _newest(spark, table)
    parts = dict(newest.parts) if newest and keep_others else {}
    parts |= {row[PART]: f"{folder}/{PART}={row[PART]}" for row in written}
    listed = F.map_from_arrays(*[F.array(*map(F.lit, names)).cast("array<string>") for names in (parts, parts.values())])
    version = newest.version + 1 if newest else 1
    row = spark.range(1).coalesce(1).select(F.lit(version).alias("version"), listed.alias("parts"))
    row.write.mode("append").parquet(f"{table}/manifest")


def read_published(spark: SparkSession, table: str, like: DataFrame, part: object = None) -> DataFrame:
    """The rows of a published table, or of one ``part``, with the columns and types of ``like``."""
    parts = published_parts(spark, table)
    folders = list(parts.values()) if part is None else [parts[str(part)]]
    if not folders:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(*folders).select(*like.columns)
