"""Declarative row validation: parse strings, record the first failed rule, standardize valid rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallylake.functions.parsing import is_positive_before_rounding
from tallylake.operators.joins import flag_matched_keys

Conversion = Callable[[Column], Column]


def is_missing(field: str) -> Column:
    return col(field).isNull()


def is_unparsable(field: str) -> Column:
    return _parsed_column(field).isNull()


def is_not_positive(field: str) -> Column:
    """Check whether the value is unparsable, or was zero or negative before rounding."""
    return is_unparsable(field) | (
        (_parsed_column(field) <= 0) & ~is_positive_before_rounding(col(field))
    )


def is_orphan(field: str) -> Column:
    """Check whether the foreign key has no match in the parent dataset."""
    return ~col(f"known_{field}")


@dataclass(frozen=True)
class ValidationRule:
    """A reject reason, the field it applies to and the predicate that detects the failure."""

    reason: str
    field: str
    broken_if: Callable[[str], Column]


@dataclass(frozen=True)
class RuleSet:
    """The parsers, ordered validation rules and standardizers for a feed's fields."""

    parsers: Mapping[str, Conversion]
    rules: Sequence[ValidationRule]
    standardizers: Mapping[str, Conversion]

    def check(
        self,
        df: DataFrame,
        parent_df: DataFrame | None = None,
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``reject_reason`` from the first rule each row fails, or null for a valid row.

        Raw strings are kept alongside the parsed values for use by `accepted` and `rejected`.
        `parent_df` provides the keys for the orphan check. `origin` is the source of `df`; pass it
        if it is cheaper to scan for orphans.
        """
        foreign_keys = [
            rule.field for rule in self.rules if rule.broken_if is is_orphan
        ]
        for field in foreign_keys:
            if parent_df is None:
                raise ValueError(f"checking {field} needs the rows that it points to")
            df = flag_matched_keys(df, parent_df, field, f"known_{field}", origin)
        checked_df = self._with_parsed(df)
        reasons = (when(rule.broken_if(rule.field), rule.reason) for rule in self.rules)
        checked_df = checked_df.withColumn("reject_reason", coalesce(*reasons))
        return checked_df.drop(*(f"known_{field}" for field in foreign_keys))

    def typed(self, checked_df: DataFrame) -> DataFrame:
        """Replace the raw strings in all checked rows with parsed and standardized values."""
        columns = {field: _parsed_column(field) for field in self.parsers}
        columns |= {
            field: standardize(col(field))
            for field, standardize in self.standardizers.items()
        }
        return self._without_parsed(checked_df.withColumns(columns))

    def convert(self, df: DataFrame) -> DataFrame:
        """Parse and standardize raw rows without validation. Unparsable values become null."""
        return self.typed(self._with_parsed(df))

    def accepted(self, checked_df: DataFrame) -> DataFrame:
        """Return the valid rows, typed and standardized."""
        return (
            self.typed(checked_df)
            .filter(col("reject_reason").isNull())
            .drop("reject_reason")
        )

    def rejected(self, checked_df: DataFrame) -> DataFrame:
        """Return the invalid rows with their raw values and reject reason."""
        return self._without_parsed(checked_df.filter(col("reject_reason").isNotNull()))

    def bad_value(self) -> Column:
        """Return the raw value of the field that caused a row to be rejected."""
        reason = col("reject_reason")
        return coalesce(*(when(reason == r.reason, col(r.field)) for r in self.rules))

    def _with_parsed(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"parsed_{field}": parse(col(field))
                for field, parse in self.parsers.items()
            }
        )

    def _without_parsed(self, df: DataFrame) -> DataFrame:
        return df.drop(*(f"parsed_{field}" for field in self.parsers))


def _parsed_column(field: str) -> Column:
    return col(f"parsed_{field}")
