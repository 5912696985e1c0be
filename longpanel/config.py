"""Naming conventions of the two fixed-width studies and the standard variable requests.

A request maps a variable code (as printed in the codebook, without the year letter) to the
name it takes in the assembled panel.  A study knows where each survey year keeps its layout
programs and data files, and how a code becomes the physical field name of that year.  All of
this is plain configuration: the Spark jobs in :mod:`longpanel.sources` and
:mod:`longpanel.plans` take it as arguments and never hard-code a year.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year letter that prefixes every core field name from 2002 on (there is no "I").
CORE_YEAR_LETTERS = {
    2002: "H",
    2004: "J",
    2006: "K",
    2008: "L",
    2010: "M",
    2012: "N",
    2014: "O",
    2016: "P",
    2018: "Q",
}

CORE_YEARS = list(range(1992, 2019, 2))
SUPPLEMENT_YEARS = list(range(2001, 2018, 2))

# The standard core request: codebook code -> panel column, in output order.
CORE_REQUEST = {
    "a500": "rmonth_survey",
    "a501": "ryear_survey",
    "b028": "hispanic",
    "b020m1m": "type_hispanic",
    "b089m1m": "race",
    "p197": "home_value_x_percent_fill_2016",
    "p170": "home_value_x_percent_fill_pre_2016",
    "p168": "rpr_home_value_x_percent",
    "p196": "home_value_change_fill",
    "p166": "rpr_home_value_change",
    "p167": "epistemic_home_value",
    "p169": "epistemic_assignment",
    "h004": "own_or_rent_home",
    "pn_fin": "pn_fin",
    "pn_fam": "pn_fam",
    "pn_cs": "pn_cs",
}

# Household asset questions added by the asset variant of the core panel.
ASSET_REQUEST = {"q015": "asset_flag", "q345": "asset_amount"}

# Before 2002 every year numbers its questions independently: legacy code -> panel column.
# Every code is tried in every legacy year.
LEGACY_REQUEST = {
    "v128": "rmonth_survey",
    "w120": "rmonth_survey",
    "e391": "rmonth_survey",
    "f704": "rmonth_survey",
    "g775": "rmonth_survey",
    "v127": "ryear_survey",
    "w122": "ryear_survey",
    "e393": "ryear_survey",
    "f703": "ryear_survey",
    "g774": "ryear_survey",
}

# A request on job loss, financial risk and hospital costs, and the codes of its first
# variable before 2002.
RISK_REQUEST = {
    "a500": "rmonth_survey",
    "a501": "ryear_survey",
    "p014": "rpr_lose_job",
    "lb032_2": "rrisk_financial",
    "n106": "rhosp_cost_oop",
}
RISK_LEGACY_REQUEST = {
    **LEGACY_REQUEST,
    "g4996": "rpr_lose_job",
    "f4583": "rpr_lose_job",
    "e3788": "rpr_lose_job",
    "w5801": "rpr_lose_job",
    "v3205": "rpr_lose_job",
}

# The standard mail-supplement request (physical name: code + "_" + two-digit year).
SUPPLEMENT_REQUEST = {
    "b1": "rauto_pur_f",
    "b2": "rrefrig_pur_f",
    "b3": "rwasherdrier_pur_f",
    "b4": "rdishwasher_pur_f",
    "b5": "rtv_pur_f",
}

# Household tiebreakers: the respondent numbers of the financial, family and coverscreen
# respondents.  Order used by the assembly code, and the order the documentation describes.
TIEBREAKERS = ("pn_fin", "pn_fam", "pn_cs")
CODE_ORDER = ("pn_cs", "pn_fin", "pn_fam")
DOCUMENTED_ORDER = ("pn_fin", "pn_fam", "pn_cs")

# Sections whose household-level files may hold a requested variable.
HOUSEHOLD_SECTIONS = ("H", "Q", "R", "U")

# Text tokens read as missing in text fields.
NA_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>")

# Shell-style column patterns of the two wide files.
RACE_PATTERNS = ("s*racem", "r*racem")
WIDE_CORE_PATTERNS = ("r*mstat", "r*agey_b", "h*itot")
WIDE_SUPPLEMENT_PATTERNS = ("h*ctots", "h*cdurs", "h*cndur", "h*ctotc")
WIDE_CORE_ALL_PATTERNS = (
    "r*iwstat",
    "r*mstat",
    "r*agey_b",
    "r*shlt",
    "r*wtresp",
    "r*iwend",
    "h*itot",
    "s*racem",
)


def _two_digit(year: Column) -> Column:
    return F.lpad((year % 100).cast("string"), 2, "0")


@dataclass(frozen=True)
class Study:
    """Where a study keeps its files and how it names fields.

    ``kind`` is ``"core"`` (even years, year-letter prefixes from 2002, legacy codes before)
    or ``"supplement"`` (odd years, ``CODE_YY`` names).
    """

    name: str
    kind: str
    years: tuple[int, ...]
    root: str = field(default="")

    # ---- folders -------------------------------------------------------------------------
    def layout_dir(self, year: Column) -> Column:
        if self.kind == "core":
            return F.concat(F.lit("core/h"), _two_digit(year), F.lit("sas"))
        return (
            F.when(year == 2001, F.lit("mail/mail01"))
            .when(year == 2009, F.lit("mail/mail2009/sas"))
            .otherwise(F.concat(F.lit("mail/mail"), year.cast("string")))
        )

    def data_dir(self, year: Column) -> Column:
        if self.kind == "core":
            return F.concat(F.lit("core/h"), _two_digit(year), F.lit("da"))
        return F.when(year == 2009, F.lit("mail/mail2009/data")).otherwise(self.layout_dir(year))

    def year_of_layout_dir(self, folder: Column) -> Column:
        """Survey year whose layout folder is ``folder``; null for any other folder."""
        if self.kind == "core":
            yy = F.regexp_extract(folder, r"^core/h([0-9]{2})sas$", 1)
            year = F.when(yy != "", year_from_two_digits(yy))
        else:
            short = F.regexp_extract(folder, r"^mail/mail([0-9]{2})$", 1)
            full = F.regexp_extract(folder, r"^mail/mail([0-9]{4})(/sas)?$", 1)
            year = (
                F.when(short != "", F.lit(2000) + short.cast("int"))
                .when(full != "", full.cast("int"))
            )
        return F.when(self.layout_dir(year) == folder, year)

    def year_of_data_path(self, path: Column) -> Column:
        """Survey year of a data file path, read from its folder."""
        folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
        if self.kind == "core":
            yy = F.regexp_extract(folder, r"^core/h([0-9]{2})da$", 1)
            return F.when(yy != "", year_from_two_digits(yy))
        short = F.regexp_extract(folder, r"^mail/mail([0-9]{2})$", 1)
        full = F.regexp_extract(folder, r"^mail/mail([0-9]{4})(/data)?$", 1)
        return F.when(short != "", F.lit(2000) + short.cast("int")).when(
            full != "", full.cast("int")
        )

    # ---- names ---------------------------------------------------------------------------
    def physical_name(self, year: int, code: str) -> str:
        code = code.upper()
        if self.kind == "supplement":
            return f"{code}_{year % 100:02d}"
        if year < 2002:
            return code
        if year not in CORE_YEAR_LETTERS:
            raise ValueError(f"no year letter is known for core year {year}")
        return CORE_YEAR_LETTERS[year] + code

    def request_for_year(self, year: int, request: dict, legacy: dict | None) -> dict:
        """The request that applies in ``year``: the legacy map before 2002 in the core study."""
        if self.kind == "core" and year < 2002:
            return dict(legacy or {})
        return dict(request)

    def prunes_sections(self, year: int) -> bool:
        """Whether only the sections that can hold a requested code are read in ``year``."""
        return self.kind == "core" and year > 2000


def year_from_two_digits(yy: Column) -> Column:
    """Two-digit folder year to a calendar year: 92-99 are 1900s, the rest 2000s."""
    n = yy.cast("int")
    return F.when(n >= 92, F.lit(1900) + n).otherwise(F.lit(2000) + n)


CORE = Study("core", "core", tuple(CORE_YEARS))
SUPPLEMENT = Study("supplement", "supplement", tuple(SUPPLEMENT_YEARS))
STUDIES = (CORE, SUPPLEMENT)


def wanted_sections(codes) -> set[str]:
    """Section letters that may hold the given codes: the first letter of each code, plus the
    first two letters of codes containing ``lb`` (for the two-letter section ``LB``)."""
    out: set[str] = set()
    for code in codes:
        c = code.lower()
        out.add(c[0].upper())
        if "lb" in c:
            out.add(c[:2].upper())
    return out
