"""Turns raw documents into packed training sequences.

Each stage is a function of the session, the documents that the stage before it kept, and the
folder of the input tables.  Its result is written as Parquet and read again as the next
stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.llm import language_id, near_duplicates, packing, quality_rules
from longpanel.llm.shared import stored
from longpanel.sources.tables import read_table


#: The column with a row's number within a stage.
ROW = "_row_of_stage"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language that the labelled documents teach."""
    profiles = language_id.learn_profiles(docs)
    judged = docs.withColumn("_found", language_id.predicted(F.col("text"), profiles))
    known = (F.col("_found.lang_pred") != language_id.UNKNOWN) & (F.col("_found.score") > language_id.least_score(docs))
    return judged.where(known).drop("_found")


def numbered(docs: DataFrame) -> DataFrame:
    """Gives each row a number of its own, since ids can be null or shared by different texts.

    Stored rows get the same numbers each time they are read.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    rows = numbered(docs)
    measures = stored(quality_rules.measure(rows, ROW), "quality-measures")
    labels = read_table(spark, sf_dir, "labels").dropDuplicates(["doc_id"])
    cutoffs = quality_rules.choose_cutoffs(measures, rows.select("doc_id", ROW).join(labels, "doc_id"), ROW)
    rejected = quality_rules.judge(measures, cutoffs).where("not kept").select(ROW)
    return rows.join(rejected, ROW, "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    rows = numbered(docs)
    surplus = near_duplicates.near_duplicates(rows, ROW).where("not kept").select(ROW)
    return rows.join(surplus, ROW, "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the remaining documents and packs them into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents stored under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
