"""Strict parsing of the extract's text fields.

Numbers are judged on their text form first (a regular expression over the
trimmed text), then converted with Spark's exact string-to-decimal cast, so
rounding to 4 decimals is done on the digits as written rather than on a
binary double.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebars.schema import PRICE

# ASCII white space trimmed around a number: space, tab, newline, vertical tab,
# form feed, carriage return.
ASCII_SPACE = " \t\n\u000b\f\r"

# Optional sign, ASCII digits, optional fraction, optional exponent.
PRICE_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Zero, however large its exponent.
ZERO_FORM = r"^[+-]?0+(\.0+)?([eE][+-]?[0-9]+)?\z"
# Optional sign and ASCII digits.
INTEGER_FORM = r"^[+-]?[0-9]+\z"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MISSING = "missing"
NOT_A_NUMBER = "not_a_number"
OUT_OF_RANGE = "out_of_range"


def trim_ascii(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_SPACE))


def price_value(text: Column) -> Column:
    """decimal(12,4) of a price field, NULL unless it parses and fits."""
    t = trim_ascii(text)
    return F.when(t.rlike(ZERO_FORM), F.lit(0).cast(PRICE)).when(t.rlike(PRICE_FORM), t.try_cast(PRICE))


def volume_value(text: Column) -> Column:
    """bigint of a volume field, NULL unless it parses and fits."""
    t = trim_ascii(text)
    return F.when(t.rlike(INTEGER_FORM), t.try_cast("bigint"))


def failure_reason(text: Column, value: Column, form: str) -> Column:
    """Why a field does not parse, NULL when it does."""
    return (
        F.when(text.isNull(), F.lit(MISSING))
        .when(value.isNotNull(), F.lit(None).cast("string"))
        .when(trim_ascii(text).rlike(form), F.lit(OUT_OF_RANGE))
        .otherwise(F.lit(NOT_A_NUMBER))
    )


def date_value(text: Column) -> Column:
    """Date of a yyyy-MM-dd text, NULL when the text is not a valid date."""
    return F.when(text.rlike(DATE_FORM), text.try_cast("date"))
