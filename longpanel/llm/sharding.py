"""Deals rows to shards by jump consistent hashing.

A key starts in shard 0 and jumps from shard to shard.  Each jump is drawn from the key and the
shard that it leaves alone, and the key stays in its last shard below the number of shards.  So
no table of shards is kept, and one more shard takes its share of the keys from all others,
while no key moves between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longpanel.sources.tables import read_table

#: Bytes that a stored document takes beside its text: its length and its id's offset.
HEADER_BYTES = 8

#: Ranges in which the rows of a shard are numbered side by side.
RANGES = 256

#: Jumps tried before the rest is looked at again; keys rarely need as many.
JUMPS = 32


def _next_shard(keys: list[Column], shard: Column) -> Column:
    """Where a key jumps from ``shard``: ``n`` or later with the probability ``(shard + 1) / n``."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys, shard), 11)
    draw = (bits + 1).cast("double") / float(1 << 53)
    return F.least((shard + 1) / draw, F.lit(float(1 << 62))).cast("long")


def jump(keys: list[Column], shards: int) -> Column:
    """The ``shard`` of a key, and ``next``, the shard to which it moves once that exists.

    Keys may be null; equal keys always share a shard.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def at(shard: Column) -> Column:
        return F.struct(shard.alias("shard"), _next_shard(keys, shard).alias("next"))

    def several(place: Column) -> Column:
        steps = F.sequence(F.lit(1), F.lit(JUMPS))
        return F.aggregate(steps, place, lambda p, _: F.when(p["next"] < shards, at(p["next"])).otherwise(p))

    # Every jump leads to a later shard, so there are fewer jumps than shards.
    rounds = F.sequence(F.lit(1), F.lit(-(-shards // JUMPS)))
    first = at(F.lit(0).cast("long"))
    return F.aggregate(rounds, first, lambda p, _: F.when(p["next"] < shards, several(p)).otherwise(p))


def deal(rows: DataFrame, keys: list[str], shards: int, ranges: int = RANGES) -> DataFrame:
    """Adds ``shard``, ``slot`` and ``grown_shard`` to rows, in place of columns of these names.

    ``slot`` numbers the rows of a shard from 0 without gaps.  ``grown_shard`` is the shard with
    one more of them.  Rows with equal or null keys share a shard and get slots of their own.

    Each shard is cut into ranges by a hash of whole rows.  The ranges are numbered side by
    side, each from the number of rows before it, so no task sees a whole shard.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot", "grown_shard")]
    place = jump([F.col(f"`{c}`") for c in keys], shards)
    spread = F.pmod(F.xxhash64(F.lit("range"), *[F.col(f"`{c}`") for c in columns]), F.lit(ranges))
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), place.alias("place"), spread.alias("range"))
    placed = placed.select("row", F.col("place.shard").alias("shard"), F.col("place.next").alias("next"), "range")
    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "range").orderBy(F.xxhash64("row"))
    numbered = placed.withColumn("number", F.row_number().over(within)).join(starts, ["shard", "range"])
    return numbered.select(
        "row.*",
        F.col("shard").cast("int").alias("shard"),
        (F.col("start") + F.col("number") - 1).alias("slot"),
        F.when(F.col("next") == shards, F.lit(shards)).otherwise(F.col("shard")).cast("int").alias("grown_shard"),
    )


def write_shards(rows: DataFrame, keys: list[str], shards: int, path: str, files_per_shard: int = 1) -> None:
    """Writes whole rows to Parquet, with a folder ``shard=N`` for each shard."""
    place = jump([F.col(f"`{c}`") for c in keys], shards)["shard"].cast("int")
    placed = rows.withColumn("shard", place)
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(files_per_shard))
    placed.repartition(shards * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its stored text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + HEADER_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return deal(documents, ["doc_id"], shards)
