"""Strict parsers for raw strings. Each returns null for an invalid value and never fails the job.

Spark's casts are too lenient for a bank feed (they accept ``2026-7-4``, non-ASCII digits and tabs),
so a regex validates the format and the cast only converts the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tallylake.schemas import AMOUNT_TYPE, BALANCE_TYPE

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_POSITIVE_PATTERN = r"\A *+\+?[0.]*+[1-9]"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount or price to two decimal places, rounding ties away from zero."""
    return _parse_money(text, AMOUNT_TYPE)


def parse_balance(text: Column) -> Column:
    """Parse a balance like `parse_amount`, with two more digits of precision."""
    return _parse_money(text, BALANCE_TYPE)


def _parse_money(text: Column, decimal_type: str) -> Column:
    # Rounding a value like 1e-999999999 as a decimal would expand the power of ten and stall the
    # task, so detect values far below a cent by casting to double first.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    value = when(is_near_zero, lit(0).cast(decimal_type)).otherwise(
        text.try_cast(decimal_type)
    )
    return when(text.rlike(_NUMBER_PATTERN), value)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from digits with an optional sign and surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_positive_before_rounding(text: Column) -> Column:
    """Return whether a well-formed numeric string is positive, even if it rounds to 0.00."""
    return text.rlike(_POSITIVE_PATTERN)
