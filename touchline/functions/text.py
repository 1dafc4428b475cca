"""Strict parsers for scraped text.

Whitespace around a number is ignored. Unparseable text returns null instead of raising an error.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
INTEGER = "[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"

# Multipliers that convert Polish money units (billion, million, thousand) to millions, in matching
# order. The stored tables recognise only the first two.
MONEY_UNITS = {"mld": 1000.0, "mln": 1.0}
ALL_MONEY_UNITS = {**MONEY_UNITS, "tys.": 0.001}

# Maps Latin, Greek and Cyrillic letters with an accent or a stroke to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x500))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
} | {"đ": "d", "ı": "i", "ł": "l", "ø": "o"}


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def to_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits."""
    return _parse_number(text, f"({INTEGER})", "int")


def to_decimal(text: Column | str) -> Column:
    """Parse a double from an optional sign and ASCII digits with at most one decimal point."""
    return _parse_number(text, f"({DECIMAL})", "double")


def comma_decimal(text: Column | str) -> Column:
    """Parse a double that may use a decimal comma, e.g. `26,4` as 26.4."""
    return to_decimal(F.replace(text, F.lit(","), F.lit(".")))


def percent(text: Column | str) -> Column:
    """Parse a percentage on a 0-100 scale: `55%`, `55%%` and `55` all return 55.0."""
    return _parse_number(text, f"({DECIMAL})%*+", "double")


def ordinal(text: Column | str) -> Column:
    """Parse a league position: `4.` and `4` both return 4."""
    return _parse_number(text, rf"({INTEGER})\.?", "int")


def parse_goals(text: Column | str) -> tuple[Column, Column]:
    """Parse text such as `61:40` into goals for and goals against."""
    scored_pattern = f"({INTEGER}):{INTEGER}"
    conceded_pattern = f"{INTEGER}:({INTEGER})"
    return _parse_number(text, scored_pattern, "int"), _parse_number(
        text, conceded_pattern, "int"
    )


def money_millions(text: Column, units: dict[str, float] = MONEY_UNITS) -> Column:
    """Parse an amount into millions of euros, e.g. `1,25 mld €` as 1250.0.

    Text without any of `units` (`900 tys. €`, `-`) returns 0. An invalid number before a known
    unit returns null.
    """
    value = F.when(text.isNull(), F.lit(None).cast("double"))
    for unit, multiplier in units.items():
        amount = F.replace(F.replace(text, F.lit(unit)), F.lit("€"))
        value = value.when(text.contains(unit), comma_decimal(amount) * multiplier)
    return value.otherwise(0.0)


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and includes it in averages."""
    return F.nanvl(column, F.lit(None).cast("double"))


def normalized_words(name: Column | str) -> Column:
    """Split a name into lowercase words with accents, dots and apostrophes removed."""
    unaccented = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    cleaned = F.regexp_replace(unaccented, r"[\p{M}.'’]", "")
    return F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{N}]+"), 0)


def _parse_number(text: Column | str, pattern: str, data_type: str) -> Column:
    """Extract and cast the capture group of `pattern`, which must match the entire trimmed text."""
    digits = F.regexp_extract(text, rf"(?U)\A\s*+{pattern}\s*+\z", 1)
    return F.nullif(digits, F.lit("")).try_cast(data_type)
