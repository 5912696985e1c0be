"""Column functions: keys, waves, field parsing and Stata missing codes."""

from longpanel.functions.keys import pad_key, person_key
from longpanel.functions.stata import (
    is_stata_missing,
    stata_missing_code,
    without_stata_missing,
)
from longpanel.functions.text import (
    clean_field,
    is_decimal,
    is_sentinel,
    parse_number,
    parse_text,
    raw_field,
    record_bytes,
    tiebreak_text,
)
from longpanel.functions.waves import (
    align_wave,
    feature_from_name,
    survey_year_of_wave,
    wave_from_name,
    wave_from_year,
)

__all__ = [
    "align_wave",
    "clean_field",
    "feature_from_name",
    "is_decimal",
    "is_sentinel",
    "is_stata_missing",
    "pad_key",
    "parse_number",
    "parse_text",
    "person_key",
    "raw_field",
    "record_bytes",
    "stata_missing_code",
    "survey_year_of_wave",
    "tiebreak_text",
    "wave_from_name",
    "wave_from_year",
    "without_stata_missing",
]
