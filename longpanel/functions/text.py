"""Parsing of fixed-width field text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from longpanel.config import NA_TOKENS
from longpanel.functions.keys import _col

# Characters stripped from both ends of a field.
FIELD_BLANKS = " \t\r\n"

# \z is the end itself; $ would also match before a final line terminator such as 0x85.
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# A raw numeric field that is blank or a decimal number, surrounding blanks allowed.
RAW_NUMERIC_OK = r"^[ \t\r\n]*([+-]?[0-9]+([.][0-9]+)?)?[ \t\r\n]*\z"

# Records hold one character per byte, so their single-byte encoding slices in constant time.
RECORD_CHARSET = "ISO-8859-1"


def record_bytes(line) -> Column:
    """A record line as bytes, one byte per character (encode once per line)."""
    return F.encode(_col(line), RECORD_CHARSET)


def raw_field(record, start, length) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based) of a record given as bytes;
    empty past the end of a short record."""
    return F.decode(F.substring(_col(record), start, length), RECORD_CHARSET)


def clean_field(raw) -> Column:
    """Field text without surrounding blanks, tabs and line ends; null when nothing is left.

    A field that starts past the end of a short line comes out of ``substring`` as an empty
    string, so it is null here too.
    """
    return F.nullif(F.btrim(_col(raw), F.lit(FIELD_BLANKS)), F.lit(""))


def is_decimal(text) -> Column:
    """Whether cleaned text is a plain decimal number: optional sign, digits, optional fraction."""
    return _col(text).rlike(DECIMAL_PATTERN)


def parse_number(text) -> Column:
    """Cleaned text to a double; null when blank or not a decimal number."""
    t = _col(text)
    return F.when(is_decimal(t), t.try_cast("double"))


def parse_text(text, na_tokens=NA_TOKENS) -> Column:
    """Cleaned text with the usual missing-value tokens turned into null."""
    t = _col(text)
    return F.when(~t.isin(list(na_tokens)), t)


def tiebreak_text(value, kind, width: int = 3) -> Column:
    """A respondent number as zero-padded text, whether the field is stored as a number or text.

    ``kind`` is a column or literal holding ``"numeric"`` or ``"string"``.
    """
    v = _col(value)
    k = F.lit(kind) if isinstance(kind, str) and kind in ("numeric", "string") else _col(kind)
    num = parse_number(v)
    digits = num.cast("long").cast("string")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))
    # A numeric field that is not a number is missing, as for any other numeric field.
    as_number = F.when(num == F.floor(num), padded).otherwise(num.cast("string"))
    return F.when(k == "numeric", as_number).otherwise(parse_text(v))


def is_sentinel(value) -> Column:
    """Don't-know or refused codes: a whole number of at least two digits that is all nines,
    or all nines with a final eight (98, 99, 998, 9999998)."""
    v = _col(value)
    digits = F.when((v >= 0) & (v == F.floor(v)), v.cast("decimal(38,0)").cast("string"))
    return F.coalesce(digits.rlike(r"^9+[89]$"), F.lit(False))
