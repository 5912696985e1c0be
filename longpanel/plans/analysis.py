"""Summaries of the core and supplement panels: coverage, the person-wave spine, interview
timing, distinct persons, and how the supplement lines up with the core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longpanel.functions.text import is_sentinel
from longpanel.functions.waves import survey_year_of_wave
from longpanel.operators.combine import wave_coverage as coverage
from longpanel.plans.building import build_all
from longpanel.plans.households import household_panel
from longpanel.plans.panel import core_panel, person_waves, supplement_person_waves
from longpanel.plans.wide import long_panel, wide_core


def wave_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wave of the core panel: rows with each id and answers to each variable."""
    return coverage(core_panel(spark, base_dir), by="wave")


def person_wave_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (hhidpn, wave) pairs of the core panel (nulls compare equal)."""
    return person_waves(spark, base_dir)


def interview_timing_by_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wave: interviews dated in the survey year, the following year, another year, or
    not dated."""
    panel = core_panel(spark, base_dir).where(F.col("wave").isNotNull())
    year = F.col("ryear_survey")
    survey = survey_year_of_wave(F.col("wave"))
    return panel.groupBy("wave").agg(
        F.count(F.when(year == survey, 1)).alias("same_year"),
        F.count(F.when(year == survey + 1, 1)).alias("next_year"),
        F.count(F.when(year.isNotNull() & (year != survey) & (year != survey + 1), 1)).alias("other_year"),
        F.count(F.when(year.isNull(), 1)).alias("no_year"),
    )


def approx_distinct_persons_by_wave(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct persons per wave from a HyperLogLog++ sketch (relative standard error ``rsd``),
    which merges map-side instead of shuffling every key."""
    return person_waves(spark, base_dir).where(F.col("hhidpn").isNotNull()).groupBy("wave").agg(
        F.approx_count_distinct("hhidpn", rsd).cast("double").alias("persons_estimate")
    )


def weighted_answers(panel: DataFrame, weights: DataFrame, weight: str) -> DataFrame:
    """Per wave, variable and value: persons who gave the answer, their total weight, and its
    share of the variable's weight in that wave.

    Variables are the panel's double columns but ``wave``.  ``weights`` has one row per
    ``(hhidpn, wave)``; persons without a positive weight are left out, and an answer that a
    person's rows repeat counts once.
    """
    variables = [name for name, kind in panel.dtypes if kind == "double" and name != "wave"]
    weights = weights.where(F.col(weight) > 0).select("hhidpn", "wave", F.col(weight).alias("weight"))
    cells = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in variables])
    answers = (
        panel.join(weights, ["hhidpn", "wave"])
        .select("hhidpn", "wave", "weight", F.inline(cells))
        .where("value is not null")
        .distinct()
    )
    counts = answers.groupBy("wave", "variable", "value").agg(
        F.count("*").alias("persons"), F.sum("weight").alias("weight_total")
    )
    totals = counts.groupBy("wave", "variable").agg(F.sum("weight_total").alias("all_weight"))
    return counts.join(totals, ["wave", "variable"]).select(
        "wave", "variable", "value", "persons", "weight_total", (F.col("weight_total") / F.col("all_weight")).alias("share")
    )


def weighted_answers_by_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    """The core panel's answers per wave, each person counted with their survey weight."""
    weights = long_panel(wide_core(spark, base_dir), ["r*wtresp"])
    return weighted_answers(core_panel(spark, base_dir), weights, "rwtresp")


def supplement_response_rate(spark: SparkSession, base_dir: str, first_wave: float = 5.0,
                             last_wave: float = 13.0) -> DataFrame:
    """Per aligned wave: core respondents, supplement respondents, and how many of the latter
    are core respondents of that wave."""
    known = F.col("hhidpn").isNotNull() & F.col("wave").between(first_wave, last_wave)
    core, supp = build_all(lambda: person_waves(spark, base_dir), lambda: supplement_person_waves(spark, base_dir))
    core = core.where(known).withColumn("in_core", F.lit(True))
    supp = supp.where(known).withColumn("in_supp", F.lit(True))
    both = core.join(supp, ["hhidpn", "wave"], "full")
    return both.groupBy("wave").agg(
        F.count("in_core").alias("core_persons"),
        F.count("in_supp").alias("supplement_persons"),
        F.count(F.when(F.col("in_core") & F.col("in_supp"), 1)).alias("in_core"),
    )


def supplement_persons_not_in_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplement person-waves without a core interview in the wave they are aligned to."""
    core, supp = build_all(lambda: person_waves(spark, base_dir), lambda: supplement_person_waves(spark, base_dir))
    return supp.where(F.col("hhidpn").isNotNull()).join(core, ["hhidpn", "wave"], "left_anti")


def home_value_expectations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compares the chances that people gave for a change of their home's value with what it did
    by the next wave.

    Per wave and chance: answers whose household told the value in both waves, and how many values
    ``rose`` or ``fell``.  Each member of a household counts on their own.
    """
    panel, households = build_all(lambda: core_panel(spark, base_dir), lambda: household_panel(spark, base_dir))
    chance = F.col("rpr_home_value_x_percent")
    answers = panel.where(F.col("hhidpn").isNotNull() & chance.between(0, 100)).select(
        "hhidpn", "hhid", "wave", chance.alias("chance")
    ).distinct()
    known = households.where(F.col("home_value").isNotNull() & ~is_sentinel("home_value"))
    later = Window.partitionBy("hhid").orderBy("wave")
    changes = known.select(
        "hhid", "wave", F.lead("wave").over(later).alias("next_wave"),
        (F.lead("home_value").over(later) - F.col("home_value")).alias("change"),
    ).where(F.col("next_wave") == F.col("wave") + 1)
    return answers.join(changes, ["hhid", "wave"]).groupBy("wave", "chance").agg(
        F.count("*").alias("answers"),
        F.count(F.when(F.col("change") > 0, 1)).alias("rose"),
        F.count(F.when(F.col("change") < 0, 1)).alias("fell"),
    )
