"""Strict parsing and comparison of input strings. Parsing does not trim whitespace, and invalid input becomes null."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

# Accepted format for each type. Spark's casts are much more lenient, allowing padding, exponents and date-only values.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TYPE_PATTERNS = {
    IntegralType: "-?[0-9]+",
    DecimalType: "-?[0-9]+([.][0-9]+)?",
    DateType: _DATE,
    TimestampNTZType: _TIME,
    TimestampType: _TIME,
}

# Matches one or more characters, '@', two or more, '.', then two or more. Committing to the first eligible '@' and '.'
# without backtracking never misses a match, and keeps matching linear on very long strings.
_EMAIL_PATTERN = r"(?s)\A.[^@]*+@..[^.]*+[.].."

# Unicode blocks for combining diacritical marks.
_ACCENT_PATTERN = r"[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\ufe20-\ufe2f]"


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null if it is malformed or out of range. `TimestampType` is read as UTC."""
    pattern = next(
        pattern
        for type_class, pattern in _TYPE_PATTERNS.items()
        if isinstance(data_type, type_class)
    )
    cast_input = (
        F.concat(text, F.lit("Z")) if isinstance(data_type, TimestampType) else text
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), cast_input.try_cast(data_type))


def is_email(text: Column) -> Column:
    return text.rlike(_EMAIL_PATTERN)


def full_name() -> Column:
    """Concatenate `first_name` and `last_name` with a single space, without trimming."""
    return F.concat("first_name", F.lit(" "), "last_name")


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the aligned `translate` strings that map precomposed accented letters to their base letters."""
    letters = (letter for letter in map(chr, range(0x3000)) if letter.isalpha())
    stripped = {
        letter: re.sub(_ACCENT_PATTERN, "", unicodedata.normalize("NFD", letter))
        for letter in letters
    }
    accent_map = {
        letter: base
        for letter, base in stripped.items()
        if len(base) == 1 and base != letter
    }
    return "".join(accent_map), "".join(accent_map.values())


def fold(text: Column) -> Column:
    """Normalize text into a comparison key that ignores case, accents and trailing spaces.

    A collation would compare the same way, but it forces Spark to sort where a plain key allows hashing.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    unaccented = F.translate(
        F.regexp_replace(text, _ACCENT_PATTERN, ""), *_build_accent_translation()
    )
    return F.rtrim(F.upper(F.when(is_ascii, text).otherwise(unaccented)))
