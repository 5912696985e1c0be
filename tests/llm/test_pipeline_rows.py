"""The pipeline's filters decide on rows, whatever their ids."""

from __future__ import annotations

import random

import corpus_pipeline


def _texts(number: int, seed: int) -> list[str]:
    """Made-up prose of 60 words, without anything in common."""
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefghijklm", k=6)) for _ in range(60)) + "." for _ in range(number)]


def test_near_duplicates_of_shared_and_missing_ids(spark):
    one, two, three = _texts(3, 1)
    rows = [(5, one, "x"), (5, two, "x"), (5, two, "x"), (7, two + " End.", "x"), (None, three, "x"), (None, three, "x"), (8, None, "x"), (8, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [row.text for row in kept.collect()]
    assert texts.count(one) == 1 and texts.count(three) == 1
    assert texts.count(two) + texts.count(two + " End.") == 1
    assert texts.count(None) == 2  # texts without words are linked with nothing


def test_quality_of_shared_and_missing_ids(spark, tmp_path):
    good = _texts(3, 2)
    rows = [(5, good[0], "x"), (5, "too short", "x"), (None, good[1], "x"), (None, "short", "x"), (6, None, "x"), (7, good[2], "x"), (7, good[2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(5, 1), (5, 1)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.good_quality(spark, docs, str(tmp_path))
    assert sorted(row.text for row in kept.collect()) == sorted([*good, good[2]])
