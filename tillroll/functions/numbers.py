"""Parsing numbers and keys sent as text.

Feeds carry every field as text. These expressions trim, recognise null
tokens and accept only well-formed numbers; anything else becomes null
rather than failing the job, so one bad line never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" in the transaction feed, compared without case.
NULL_TOKENS = ("", "na", "n/a", "null")

# An optional minus, digits, and an optional '.' followed only by zeros.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+(\.0*)?\z"
# An optional minus, digits, and optionally '.' with one or two digits.
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# A key as the customer and product files send it: digits, optionally '.0'.
KEY_PATTERN = r"^[0-9]+(\.0)?\z"

PRICE_TYPE = "decimal(18,2)"


# Characters trimmed from both ends of numeric text: space, tab, line feed,
# carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def nullify_tokens(text: Column) -> Column:
    """Trimmed text, with empty, NA, N/A and null (any case) turned into null."""
    trimmed = strip_spaces(text)
    return F.when(~F.lower(trimmed).isin(*NULL_TOKENS), trimmed)


def parse_whole_number(text: Column, tokens_removed: bool = False) -> Column:
    """Feed text to bigint: trimmed, null tokens and malformed text to null.

    Pass ``tokens_removed=True`` when ``text`` already went through
    ``nullify_tokens`` (in an earlier projection, so it is computed once).
    """
    t = text if tokens_removed else nullify_tokens(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), F.substring_index(t, ".", 1).try_cast("bigint"))


def parse_price(text: Column, tokens_removed: bool = False) -> Column:
    """Feed text to decimal(18,2); thousands separators and words give null."""
    t = text if tokens_removed else nullify_tokens(text)
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast(PRICE_TYPE))


def parse_key(text: Column) -> Column:
    """A customer or product key sent as digits with an optional '.0'; else null. No trimming."""
    return F.when(text.rlike(KEY_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint"))


def clamp_non_negative(value: Column) -> Column:
    """Negative values become zero; null stays null (``greatest`` would turn null into 0)."""
    return F.when(value < 0, F.lit(0)).otherwise(value)
