"""Jobs over the two wide person-level files (one row per person, a column per feature and
wave), stored as tables with Stata's storage conventions.

Values are as in the source file: labelled columns hold codes, and missing values are Stata
missing codes rather than nulls.  The column headers (``dta_columns``) and the value labels
(``value_labels``) are small, fixed-size metadata; they are read once on the driver and turned
into column expressions, so decoding and reshaping run as narrow, shuffle-free projections.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.config import (
    RACE_PATTERNS,
    WIDE_CORE_ALL_PATTERNS,
    WIDE_CORE_PATTERNS,
    WIDE_SUPPLEMENT_PATTERNS,
)
from longpanel.functions.keys import pad_key
from longpanel.functions.stata import (
    SPARK_TO_STATA,
    is_stata_missing,
    stata_missing_code,
    without_stata_missing,
)
from longpanel.operators.reshape import match_columns, melt, split_name, wide_to_long
from longpanel.sources import tables as tb
from longpanel.sources.stata import describe, read_stata

WIDE_CORE_FILE = "wide_core.dta"
WIDE_SUPPLEMENT_FILE = "wide_supplement.dta"
STATA_EPOCH = "1960-01-01"


@dataclass
class WideFile:
    """A wide table with its column headers and value labels."""

    df: DataFrame
    file: str
    label_sets: dict[str, str | None]
    formats: dict[str, str]
    labels: dict[str, dict[int, str]]

    @property
    def spark_types(self) -> dict[str, str]:
        return {f.name: f.dataType.simpleString() for f in self.df.schema.fields}

    def stata_type(self, name: str) -> str | None:
        return SPARK_TO_STATA.get(self.spark_types[name])

    def missing_to_null(self, name: str) -> Column:
        st = self.stata_type(name)
        return without_stata_missing(F.col(name), st) if st else F.col(name)

    def decoded(self, name: str) -> Column:
        """The value with missing codes as null, codes of labelled columns as their label
        text (a code without a label as its digits), and date columns as timestamps."""
        v = self.missing_to_null(name)
        label_set = self.label_sets.get(name)
        if label_set:
            mapping = self.labels.get(label_set, {})
            digits = v.cast("long").cast("string")
            if not mapping:
                return digits
            lookup = F.create_map(*[x for k, lab in sorted(mapping.items()) for x in (F.lit(k), F.lit(lab))])
            return F.coalesce(F.element_at(lookup, v.cast("int")), digits)
        if self.formats.get(name, "").startswith("%td"):
            day = F.date_add(F.lit(STATA_EPOCH).cast("date"), F.floor(v).cast("int"))
            return day.cast("timestamp_ntz")
        return v

    def decoded_type(self, name: str) -> str:
        if self.label_sets.get(name):
            return "string"
        if self.formats.get(name, "").startswith("%td"):
            return "timestamp_ntz"
        return self.spark_types[name]


def load_wide(spark: SparkSession, base_dir: str, table: str, file: str) -> WideFile:
    """Reads a wide table with the headers and value labels of its source file."""
    df = tb.read_table(spark, base_dir, table)
    headers = (
        tb.read_table(spark, base_dir, tb.DTA_COLUMNS)
        .where(F.col("file") == file)
        .select("name", "label_set", "display_format")
        .distinct()
        .collect()
    )
    label_sets = {r["name"]: r["label_set"] for r in headers}
    formats = {r["name"]: r["display_format"] for r in headers}
    wanted = sorted({s for s in label_sets.values() if s})
    labels: dict[str, dict[int, str]] = {}
    if wanted:
        vl = tb.read_table(spark, base_dir, tb.VALUE_LABELS).where(
            (F.col("file") == file) & F.col("label_set").isin(wanted)
        )
        rows = vl.select("label_set", "code", "label").distinct().collect()
        for r in rows:
            labels.setdefault(r["label_set"], {})[r["code"]] = r["label"]
    return WideFile(df, file, label_sets, formats, labels)


def load_wide_stata(files: DataFrame, file: str, patterns=("*",)) -> WideFile:
    """The observations of all Stata ``files`` named ``file``, with their own headers and labels.
    ``files`` has a ``path`` and the ``content``; only columns matching ``patterns``, and the
    person's id, are decoded."""
    files = files.where(F.element_at(F.split("path", "/"), -1) == file)
    header, labels = describe(files)
    columns = list(dict.fromkeys(["hhidpn", *match_columns(header.names, patterns)]))
    by_set: dict[str, dict[int, str]] = {}
    for name, code, label in labels:
        by_set.setdefault(name, {})[code] = label
    label_sets = {name: labelled or None for name, labelled in zip(header.names, header.label_sets)}
    return WideFile(read_stata(files, header, columns), file, label_sets, dict(zip(header.names, header.formats)), by_set)


def stata_file_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide core file, read from the bytes of all its deliveries: missing codes as nulls,
    codes as label text and dates as timestamps."""
    w = load_wide_stata(tb.read_table(spark, base_dir, tb.STATA_FILES), WIDE_CORE_FILE)
    return w.df.select(*[w.decoded(c).alias(c) for c in w.df.columns])


def wide_core(spark, base_dir) -> WideFile:
    return load_wide(spark, base_dir, tb.WIDE_CORE, WIDE_CORE_FILE)


def wide_supplement(spark, base_dir) -> WideFile:
    return load_wide(spark, base_dir, tb.WIDE_SUPPLEMENT, WIDE_SUPPLEMENT_FILE)


# ------------------------------------------------------------------------------------------
# Decoding and profiles
# ------------------------------------------------------------------------------------------


def decode_wide_supplement(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide supplement with Stata missing codes turned into nulls; other values unchanged."""
    w = wide_supplement(spark, base_dir)
    return w.df.select(*[w.missing_to_null(c).alias(c) for c in w.df.columns])


def missing_code_counts(w: WideFile) -> DataFrame:
    """Per numeric column, how many values hold each Stata missing code."""
    numeric = [c for c in w.df.columns if w.stata_type(c)]
    cells = F.array(
        *[F.struct(F.lit(c).alias("name"), stata_missing_code(F.col(c), w.stata_type(c)).alias("code")) for c in numeric]
    )
    codes = w.df.select(F.inline(cells)).where(F.col("code").isNotNull())
    return codes.groupBy("name", "code").agg(F.count("*").alias("rows")).select(
        F.lit(w.file).alias("file"), "name", "code", "rows"
    )


def stata_missing_code_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each Stata missing code (``.``, ``.a`` .. ``.z``) per column of both wide files."""
    return missing_code_counts(wide_core(spark, base_dir)).unionByName(
        missing_code_counts(wide_supplement(spark, base_dir))
    )


def unlabelled_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of labelled wide-core columns that have no value label (they decode to digits)."""
    w = wide_core(spark, base_dir)
    labelled = [c for c in w.df.columns if w.label_sets.get(c)]
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("name"),
                F.lit(w.label_sets[c]).alias("label_set"),
                w.missing_to_null(c).cast("int").alias("code"),
            )
            for c in labelled
        ]
    )
    codes = w.df.select(F.inline(cells)).where(F.col("code").isNotNull())
    counts = codes.groupBy("name", "label_set", "code").agg(F.count("*").alias("rows"))
    known = (
        tb.read_table(spark, base_dir, tb.VALUE_LABELS)
        .where(F.col("file") == w.file)
        .select("label_set", "code")
        .distinct()
    )
    return counts.join(known, ["label_set", "code"], "left_anti").select(
        "name", "label_set", "code", "rows"
    )


# ------------------------------------------------------------------------------------------
# Reshaping
# ------------------------------------------------------------------------------------------


def select_wide_columns(spark: SparkSession, base_dir: str, patterns=("r*mstat", "h*itot", "r*racem")) -> DataFrame:
    """The person id plus the wide-core columns matching shell-style patterns, as stored."""
    df = tb.read_table(spark, base_dir, tb.WIDE_CORE)
    cols = [c for c in match_columns(df.columns, patterns) if c != "hhidpn"]
    return df.select("hhidpn", *cols)


def melt_wide_cells(spark: SparkSession, base_dir: str, patterns=WIDE_CORE_PATTERNS) -> DataFrame:
    """Every selected wide-core cell as a row of person, feature, wave and value (codes as
    numbers, missing codes as null), missing cells kept."""
    w = wide_core(spark, base_dir)
    cols = [c for c in match_columns(w.df.columns, patterns) if c != "hhidpn"]
    return melt(w.df, cols, value=lambda c: w.missing_to_null(c).cast("double"))


def pivot_wide_cells(spark: SparkSession, base_dir: str, patterns=WIDE_CORE_PATTERNS) -> DataFrame:
    """The melted cells with a column per feature: one row per person and wave.  All cells of a
    person lie in one row of the wide file, so they are turned there and nothing is shuffled."""
    w = wide_core(spark, base_dir)
    cols = [c for c in match_columns(w.df.columns, patterns) if c != "hhidpn"]
    types = {split_name(c)[0]: "double" for c in cols}
    return wide_to_long(w.df, cols, value=w.missing_to_null, types=types)


def long_panel(w: WideFile, patterns, id_col: str = "hhidpn") -> DataFrame:
    """The wide file reshaped for ``patterns``: one row per person per wave, decoded, with the
    person id as zero-padded text."""
    cols = [c for c in match_columns(w.df.columns, patterns) if c != id_col]
    types = {}
    for c in cols:
        types.setdefault(split_name(c)[0], w.decoded_type(c))
    long = wide_to_long(w.df, cols, ids=(id_col,), value=w.decoded, types=types)
    return long.withColumn(id_col, pad_key(id_col))


def wide_core_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marital status (label text), age and household income per person and wave."""
    return long_panel(wide_core(spark, base_dir), WIDE_CORE_PATTERNS)


def wide_core_race_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spouse race per person and wave, plus one wave-less row with the person's race."""
    return long_panel(wide_core(spark, base_dir), RACE_PATTERNS)


def wide_supplement_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Household spending totals per person and wave from the wide supplement."""
    return long_panel(wide_supplement(spark, base_dir), WIDE_SUPPLEMENT_PATTERNS)


def wide_core_long_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every per-wave feature of the wide core file in long form, decoded and typed."""
    return long_panel(wide_core(spark, base_dir), WIDE_CORE_ALL_PATTERNS)


# ------------------------------------------------------------------------------------------
# Panel statistics
# ------------------------------------------------------------------------------------------


def _waves(w: WideFile, stem: str) -> list[int]:
    return sorted(
        int(split_name(c)[1]) for c in w.df.columns if split_name(c)[0] == stem and split_name(c)[1] is not None
    )


def person_waves(w: WideFile, features: dict[str, str]) -> DataFrame:
    """``hhidpn``, ``wave`` (double) and the raw values of ``features`` (feature -> column
    stem such as ``riwstat``) for every wave where the first feature exists."""
    first = next(iter(features.values()))
    rows = []
    for wave in _waves(w, first):
        fields = [F.lit(float(wave)).alias("wave")]
        for alias, stem in features.items():
            name = stem[0] + str(wave) + stem[1:]
            fields.append((F.col(name) if name in w.df.columns else F.lit(None)).alias(alias))
        rows.append(F.struct(*fields))
    return w.df.select("hhidpn", F.inline(F.array(*rows)))


def marital_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of marital status changes (and non-changes) between consecutive waves."""
    w = wide_core(spark, base_dir)
    waves = _waves(w, "rmstat")
    pairs = [
        F.struct(w.decoded(f"r{a}mstat").alias("from_status"), w.decoded(f"r{b}mstat").alias("to_status"))
        for a, b in zip(waves, waves[1:])
        if b == a + 1
    ]
    transitions = w.df.select(F.inline(F.array(*pairs))).where(
        F.col("from_status").isNotNull() & F.col("to_status").isNotNull()
    )
    return transitions.groupBy("from_status", "to_status").agg(F.count("*").alias("transitions"))


def panel_attrition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person ever interviewed: first and last interview wave, waves interviewed, gaps
    between them, and whether the person died during the study."""
    w = wide_core(spark, base_dir)
    waves = _waves(w, "riwstat")
    status = {k: F.col(f"r{k}iwstat").cast("int") for k in waves}
    seen = [F.when(status[k] == 1, F.lit(k)) for k in waves]
    first, last = F.least(*seen), F.greatest(*seen)
    n = sum((F.when(status[k] == 1, 1).otherwise(0) for k in waves), F.lit(0))
    died = F.coalesce(
        reduce(lambda a, b: a | b, [F.coalesce(status[k] == 5, F.lit(False)) for k in waves]), F.lit(False)
    )
    return w.df.where(n > 0).select(
        "hhidpn",
        first.cast("int").alias("first_wave"),
        last.cast("int").alias("last_wave"),
        n.cast("int").alias("waves"),
        (last - first + 1 - n).cast("int").alias("gaps"),
        died.alias("died"),
    )


def _respondent_waves(w: WideFile) -> DataFrame:
    return person_waves(w, {"iwstat": "riwstat", "weight": "rwtresp", "income": "hitot"})


def weight_totals_by_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wave: respondents, how many have zero or missing weight, and the weight total."""
    rows = _respondent_waves(wide_core(spark, base_dir)).where(F.col("iwstat") == 1)
    missing = is_stata_missing(F.col("weight"), "double")
    return rows.groupBy("wave").agg(
        F.count("*").alias("respondents"),
        F.count(F.when(F.col("weight") == 0, 1)).alias("zero_weight"),
        F.count(F.when(missing, 1)).alias("missing_weight"),
        F.sum(F.when(~missing, F.col("weight"))).alias("weight_total"),
    )


def weighted_income_by_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wave, the person-weighted mean household income of respondents with a positive
    weight and a known income."""
    rows = _respondent_waves(wide_core(spark, base_dir))
    ok = (
        (F.col("iwstat") == 1)
        & ~is_stata_missing(F.col("weight"), "double")
        & (F.col("weight") > 0)
        & ~is_stata_missing(F.col("income"), "double")
        & F.col("income").isNotNull()
    )
    agg = rows.groupBy("wave").agg(
        F.count(F.when(ok, 1)).alias("respondents"),
        F.sum(F.when(ok, F.col("weight"))).alias("weight_total"),
        F.sum(F.when(ok, F.col("weight") * F.col("income"))).alias("weighted_income"),
    )
    return agg.select(
        "wave",
        "respondents",
        "weight_total",
        (F.col("weighted_income") / F.col("weight_total")).alias("weighted_mean_income"),
    )


def supplement_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights with which the mail supplement's respondents stand for all core respondents.

    Per person and wave: the ``core_weight``, and the ``weight`` that makes the supplement's
    respondents of each gender and race add up to the core respondents' total of that group.
    """
    core, supplement = wide_core(spark, base_dir), wide_supplement(spark, base_dir)
    waves = _waves(supplement, "hctots")
    told = F.array(*[F.struct(F.lit(float(w)).alias("wave"), F.col(f"r{w}iwstat").alias("status"),
                              F.col(f"r{w}wtresp").alias("core_weight")) for w in waves])
    spent = F.array(*[F.struct(F.lit(float(w)).alias("wave"), F.col(f"h{w}ctots").alias("spending")) for w in waves])
    respondents = core.df.select("hhidpn", "ragender", "raracem", F.inline(told)).where(
        (F.col("status") == 1) & (F.col("core_weight") > 0) & ~is_stata_missing("core_weight", "double")
    )
    mailed = supplement.df.select("hhidpn", F.inline(spent)).where(~is_stata_missing("spending", "double"))
    both = respondents.join(mailed.select("hhidpn", "wave", F.lit(True).alias("mailed")), ["hhidpn", "wave"], "left")
    group = ["wave", "ragender", "raracem"]
    totals = both.groupBy(*group).agg(
        (F.sum("core_weight") / F.sum(F.when(F.col("mailed"), F.col("core_weight")))).alias("factor")
    )
    return both.where("mailed").join(totals, group).select(
        pad_key("hhidpn").alias("hhidpn"), "wave", "core_weight", (F.col("core_weight") * F.col("factor")).alias("weight")
    )


def approx_income_quantiles_by_wave(spark: SparkSession, base_dir: str,
                                    accuracy: int = 100_000) -> DataFrame:
    """Median and 90th percentile of respondents' household income per wave, from a
    mergeable quantile sketch (relative rank error 1/accuracy)."""
    rows = _respondent_waves(wide_core(spark, base_dir)).where(
        (F.col("iwstat") == 1) & ~is_stata_missing(F.col("income"), "double") & F.col("income").isNotNull()
    )
    q = F.percentile_approx("income", [0.5, 0.9], accuracy)
    return rows.groupBy("wave").agg(q.alias("q")).select(
        "wave", F.col("q")[0].alias("median_estimate"), F.col("q")[1].alias("p90_estimate")
    )


def weighted_respondent_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                               seed: int = 42) -> DataFrame:
    """A probability-proportional-to-weight sample of respondents in every wave.

    Each respondent with a positive, known weight is drawn independently with probability
    ``min(1, fraction * n * weight / total)`` (n and total per wave), so a wave's expected
    sample is about ``fraction`` of its respondents and heavier weights are likelier.  The
    draw is a hash of person, wave and seed: repeatable, and unchanged when a task reruns.
    """
    rows = _respondent_waves(wide_core(spark, base_dir)).where(
        (F.col("iwstat") == 1) & ~is_stata_missing(F.col("weight"), "double") & (F.col("weight") > 0)
    )
    totals = rows.groupBy("wave").agg(F.count("*").alias("n"), F.sum("weight").alias("total"))
    prob = F.least(F.lit(1.0), F.lit(fraction) * F.col("n") * F.col("weight") / F.col("total"))
    u = (F.abs(F.xxhash64("hhidpn", "wave", F.lit(seed))) % F.lit(1 << 53)).cast("double") / float(1 << 53)
    # The totals hold one row per wave, a handful of rows.
    drawn = rows.join(F.broadcast(totals), "wave").select(
        pad_key("hhidpn").alias("hhidpn"), "wave", "weight", prob.alias("inclusion_probability"), u.alias("u")
    )
    return drawn.where(F.col("u") < F.col("inclusion_probability")).drop("u")


# ------------------------------------------------------------------------------------------
# SQL stating what the jobs return (DuckDB, tables registered as views by name).
# ------------------------------------------------------------------------------------------

CORE_WAVES = range(1, 14)
SUPPLEMENT_WAVES = range(5, 14)
SPENDING = ("ctots", "cdurs", "cndur", "ctotc")
DOUBLE_MISSING = "8.98846567431158e307"  # 2**1023, Stata's "." for doubles
PADDED_ID = "lpad(CAST(hhidpn AS VARCHAR), CAST(greatest(length(CAST(hhidpn AS VARCHAR)), 9) AS INTEGER), '0')"


def _per_wave(select: str, waves=CORE_WAVES) -> str:
    return " UNION ALL ".join(select.format(w=w) for w in waves)


DECODE_WIDE_SUPPLEMENT_SQL = "SELECT hhidpn, " + ", ".join(
    f"CASE WHEN h{w}{f} >= {DOUBLE_MISSING} THEN NULL ELSE h{w}{f} END AS h{w}{f}"
    for w in SUPPLEMENT_WAVES
    for f in SPENDING
) + " FROM wide_supplement"

WEIGHT_TOTALS_BY_WAVE_SQL = f"""
SELECT CAST(w AS DOUBLE) AS wave,
       count(*) AS respondents,
       count(*) FILTER (WHERE wt = 0) AS zero_weight,
       count(*) FILTER (WHERE wt >= {DOUBLE_MISSING}) AS missing_weight,
       sum(wt) FILTER (WHERE wt < {DOUBLE_MISSING}) AS weight_total
FROM ({_per_wave("SELECT {w} AS w, r{w}iwstat AS st, r{w}wtresp AS wt FROM wide_core")})
WHERE st = 1
GROUP BY w
"""

WEIGHTED_INCOME_BY_WAVE_SQL = f"""
WITH ok AS (
  SELECT w, wt, inc,
         st = 1 AND wt < {DOUBLE_MISSING} AND wt > 0 AND inc < {DOUBLE_MISSING} AS good
  FROM ({_per_wave("SELECT {w} AS w, r{w}iwstat AS st, r{w}wtresp AS wt, h{w}itot AS inc FROM wide_core")})
)
SELECT CAST(w AS DOUBLE) AS wave,
       count(*) FILTER (WHERE good) AS respondents,
       sum(wt) FILTER (WHERE good) AS weight_total,
       sum(wt * inc) FILTER (WHERE good) / sum(wt) FILTER (WHERE good) AS weighted_mean_income
FROM ok
GROUP BY w
"""

SUPPLEMENT_WEIGHTS_SQL = f"""
WITH core AS ({_per_wave("SELECT hhidpn, ragender, raracem, {w} AS w, r{w}wtresp AS wt FROM wide_core WHERE r{w}iwstat = 1", SUPPLEMENT_WAVES)}),
mailed AS ({_per_wave("SELECT hhidpn, {w} AS w, h{w}ctots AS spent FROM wide_supplement", SUPPLEMENT_WAVES)}),
both_studies AS (
  SELECT c.*, EXISTS (SELECT 1 FROM mailed m WHERE m.hhidpn = c.hhidpn AND m.w = c.w AND m.spent < {DOUBLE_MISSING}) AS here
  FROM core c WHERE c.wt > 0 AND c.wt < {DOUBLE_MISSING}
)
SELECT {PADDED_ID} AS hhidpn, CAST(w AS DOUBLE) AS wave, wt AS core_weight, wt * total / mailed_total AS weight
FROM (
  SELECT *, sum(wt) OVER g AS total, sum(wt) FILTER (WHERE here) OVER g AS mailed_total
  FROM both_studies WINDOW g AS (PARTITION BY w, ragender, raracem)
) WHERE here
"""

PANEL_ATTRITION_SQL = f"""
WITH s AS ({_per_wave("SELECT hhidpn, {w} AS w, r{w}iwstat AS st FROM wide_core")}),
p AS (
  SELECT hhidpn,
         min(w) FILTER (WHERE st = 1) AS f,
         max(w) FILTER (WHERE st = 1) AS l,
         count(*) FILTER (WHERE st = 1) AS n,
         bool_or(st = 5) AS died
  FROM s GROUP BY hhidpn
)
SELECT hhidpn, CAST(f AS INT) AS first_wave, CAST(l AS INT) AS last_wave, CAST(n AS INT) AS waves,
       CAST(l - f + 1 - n AS INT) AS gaps, died
FROM p WHERE n > 0
"""

_MSTAT_LONG = _per_wave("SELECT hhidpn, {w} AS w, 'r{w}mstat' AS name, r{w}mstat AS code FROM wide_core")

MARITAL_TRANSITIONS_SQL = f"""
WITH cells AS ({_MSTAT_LONG}),
decoded AS (
  SELECT c.hhidpn, c.w,
         CASE WHEN c.code > 100 THEN NULL ELSE coalesce(v.label, CAST(c.code AS VARCHAR)) END AS status
  FROM cells c
  JOIN (SELECT DISTINCT file, name, label_set FROM dta_columns) d ON d.file = 'wide_core.dta' AND d.name = c.name
  LEFT JOIN (SELECT DISTINCT file, label_set, code, label FROM value_labels) v
    ON v.file = 'wide_core.dta' AND v.label_set = d.label_set AND v.code = c.code
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions
FROM decoded a JOIN decoded b ON a.hhidpn = b.hhidpn AND b.w = a.w + 1
WHERE a.status IS NOT NULL AND b.status IS NOT NULL
GROUP BY 1, 2
"""

WIDE_CORE_PANEL_SQL = f"""
WITH cells AS ({_per_wave(
    "SELECT hhidpn, {w} AS w, 'r{w}mstat' AS name, r{w}mstat AS code, r{w}agey_b AS age, h{w}itot AS inc FROM wide_core"
)})
SELECT {PADDED_ID} AS hhidpn, CAST(c.w AS DOUBLE) AS wave,
       CASE WHEN c.code > 100 THEN NULL ELSE coalesce(v.label, CAST(c.code AS VARCHAR)) END AS rmstat,
       CASE WHEN c.age > 32740 THEN NULL ELSE c.age END AS ragey_b,
       CASE WHEN c.inc >= {DOUBLE_MISSING} THEN NULL ELSE c.inc END AS hitot
FROM cells c
JOIN (SELECT DISTINCT file, name, label_set FROM dta_columns) d ON d.file = 'wide_core.dta' AND d.name = c.name
LEFT JOIN (SELECT DISTINCT file, label_set, code, label FROM value_labels) v
  ON v.file = 'wide_core.dta' AND v.label_set = d.label_set AND v.code = c.code
"""

WIDE_SUPPLEMENT_PANEL_SQL = "SELECT " + PADDED_ID + " AS hhidpn, CAST(w AS DOUBLE) AS wave, " + ", ".join(
    f"CASE WHEN h{f} >= {DOUBLE_MISSING} THEN NULL ELSE h{f} END AS h{f}" for f in SPENDING
) + " FROM (" + _per_wave(
    "SELECT hhidpn, {w} AS w, " + ", ".join(f"h{{w}}{f} AS h{f}" for f in SPENDING) + " FROM wide_supplement",
    SUPPLEMENT_WAVES,
) + ")"

SELECT_WIDE_COLUMNS_SQL = "SELECT hhidpn, " + ", ".join(
    [f"r{w}mstat" for w in CORE_WAVES] + [f"h{w}itot" for w in CORE_WAVES] + ["raracem"]
) + " FROM wide_core"

MELT_WIDE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT hhidpn, '{feat}' AS feature, CAST({w} AS DOUBLE) AS wave, "
    f"CAST(CASE WHEN {col} {test} THEN NULL ELSE {col} END AS DOUBLE) AS value FROM wide_core"
    for prefix, suffix, feat, test in (
        ("r", "mstat", "rmstat", "> 100"),
        ("r", "agey_b", "ragey_b", "> 32740"),
        ("h", "itot", "hitot", f">= {DOUBLE_MISSING}"),
    )
    for w in CORE_WAVES
    for col in [f"{prefix}{w}{suffix}"]
)


def _label_sql(column: str) -> str:
    """SQL decoding a labelled byte column of the wide core file: null for missing codes, the
    label of its code, or the code's digits when it has no label."""
    lookup = (
        "(SELECT v.label FROM (SELECT DISTINCT file, label_set, code, label FROM value_labels) v "
        "JOIN (SELECT DISTINCT file, name, label_set FROM dta_columns) d "
        "ON v.file = d.file AND v.label_set = d.label_set "
        f"WHERE d.file = 'wide_core.dta' AND d.name = '{column}' AND v.code = {column})"
    )
    return f"CASE WHEN {column} > 100 THEN NULL ELSE coalesce({lookup}, CAST({column} AS VARCHAR)) END"


def _value_sql(column: str, test: str) -> str:
    return f"CASE WHEN {column} {test} THEN NULL ELSE {column} END"


WIDE_CORE_RACE_PANEL_SQL = (
    _per_wave(
        f"SELECT {PADDED_ID} AS hhidpn, CAST({{w}} AS DOUBLE) AS wave, "
        + _label_sql("s{w}racem").replace("{", "{{").replace("}", "}}").replace("{{w}}", "{w}")
        + " AS sracem, CAST(NULL AS VARCHAR) AS raracem FROM wide_core"
    )
    + f" UNION ALL SELECT {PADDED_ID} AS hhidpn, CAST(NULL AS DOUBLE) AS wave, CAST(NULL AS VARCHAR) AS sracem, "
    + _label_sql("raracem")
    + " AS raracem FROM wide_core"
)

WIDE_CORE_LONG_ALL_SQL = " UNION ALL ".join(
    f"SELECT {PADDED_ID} AS hhidpn, CAST({w} AS DOUBLE) AS wave, "
    f"{_label_sql(f'r{w}iwstat')} AS riwstat, "
    f"{_label_sql(f'r{w}mstat')} AS rmstat, "
    f"{_value_sql(f'r{w}agey_b', '> 32740')} AS ragey_b, "
    f"{_label_sql(f'r{w}shlt')} AS rshlt, "
    f"{_value_sql(f'r{w}wtresp', '>= ' + DOUBLE_MISSING)} AS rwtresp, "
    f"CAST(DATE '1960-01-01' + CAST(floor({_value_sql(f'r{w}iwend', '>= ' + DOUBLE_MISSING)}) AS INTEGER) AS TIMESTAMP) AS riwend, "
    f"{_value_sql(f'h{w}itot', '>= ' + DOUBLE_MISSING)} AS hitot, "
    f"{_label_sql(f's{w}racem')} AS sracem "
    "FROM wide_core"
    for w in CORE_WAVES
)

# Numeric columns of the two wide files with their storage types, by the files' naming rule.
WIDE_CORE_NUMERIC = (
    [("hhidpn", "long"), ("ragender", "byte"), ("raracem", "byte"), ("rahispan", "byte"), ("rabyear", "int")]
    + [
        (f"{p}{w}{s}", t)
        for w in CORE_WAVES
        for p, s, t in (
            ("r", "iwstat", "byte"), ("r", "mstat", "byte"), ("r", "agey_b", "int"), ("r", "shlt", "byte"),
            ("r", "wtresp", "double"), ("r", "iwend", "double"), ("h", "itot", "double"), ("s", "racem", "byte"),
        )
    ]
)
WIDE_SUPPLEMENT_NUMERIC = [("hhidpn", "long")] + [(f"h{w}{f}", "double") for w in SUPPLEMENT_WAVES for f in SPENDING]
_FIRST_MISSING = {"byte": "101", "int": "32741", "long": "2147483621", "double": DOUBLE_MISSING}
_MISSING_STEP = {"byte": "1", "int": "1", "long": "1", "double": "pow(2.0, 1011)"}


def _missing_code_sql(column: str, typ: str, table: str, file: str) -> str:
    k = f"CAST(floor(({column} - {_FIRST_MISSING[typ]}) / {_MISSING_STEP[typ]}) AS INTEGER)"
    code = f"CASE WHEN {k} = 0 THEN '.' ELSE '.' || chr(96 + {k}) END"
    return (
        f"SELECT '{file}' AS file, '{column}' AS name, {code} AS code FROM {table} "
        f"WHERE {column} >= {_FIRST_MISSING[typ]}"
    )


STATA_MISSING_CODE_PROFILE_SQL = (
    "SELECT file, name, code, count(*) AS rows FROM ("
    + " UNION ALL ".join(
        [_missing_code_sql(c, t, "wide_core", "wide_core.dta") for c, t in WIDE_CORE_NUMERIC]
        + [_missing_code_sql(c, t, "wide_supplement", "wide_supplement.dta") for c, t in WIDE_SUPPLEMENT_NUMERIC]
    )
    + ") GROUP BY file, name, code"
)

UNLABELLED_CODE_REPORT_SQL = (
    "SELECT c.name, d.label_set, c.code, count(*) AS rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS name, CAST({c} AS INTEGER) AS code FROM wide_core WHERE {c} <= 100"
        for c, t in WIDE_CORE_NUMERIC
        if t == "byte"
    )
    + ") c JOIN (SELECT DISTINCT file, name, label_set FROM dta_columns) d "
    "ON d.file = 'wide_core.dta' AND d.name = c.name AND d.label_set IS NOT NULL "
    "WHERE NOT EXISTS (SELECT 1 FROM value_labels v WHERE v.file = d.file AND v.label_set = d.label_set "
    "AND v.code = c.code) GROUP BY c.name, d.label_set, c.code"
)
