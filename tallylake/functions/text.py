"""Text standardization. Trims spaces only, not tabs, and preserves nulls and empty strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, initcap, lower, trim, upper, when


def upper_case(text: Column) -> Column:
    return upper(trim(text))


def lower_case(text: Column) -> Column:
    return lower(trim(text))


def title_case(text: Column) -> Column:
    """Trim and lowercase the text, then capitalize each space-separated word."""
    return initcap(lower_case(text))


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only whitespace."""
    return text.rlike(r"\A\s*+\z")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in order, as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
