"""Text expressions: personal-data masks, keyword tokens and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token per Han character, or per maximal run of other letters and digits (Java regex).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# A phone number inside a value: 11 consecutive digits, masked to 3 + '****' + 4.
PHONE_PATTERN = r"(\d{3})\d{4}(\d{4})"
PHONE_REPLACEMENT = "$1****$2"

DECIMAL_2_PATTERN = r"^[+-]?\d+(\.\d{1,2})?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def tokens(text: Column) -> Column:
    """Search tokens of a text, after lower-casing."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def mask_name(name: Column) -> Column:
    """First character followed by '**'; null stays null and empty stays empty."""
    return F.when(name == F.lit(""), name).otherwise(F.concat(F.substring(name, 1, 1), F.lit("**")))


def mask_phone(phone: Column) -> Column:
    """Each run of 11 digits keeps its first 3 and last 4 digits; other characters are kept."""
    return F.regexp_replace(phone, PHONE_PATTERN, PHONE_REPLACEMENT)


def parse_decimal2(text: Column, precision: int = 18) -> Column:
    """Trimmed text as DECIMAL(precision, 2) when it is a number with at most two decimals."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_2_PATTERN), t.try_cast(f"decimal({precision},2)"))


def is_decimal2(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(DECIMAL_2_PATTERN), F.lit(False))


def parse_int(text: Column) -> Column:
    """Trimmed text as INT when it is an integer that fits; else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
