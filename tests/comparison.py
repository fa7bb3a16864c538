"""Compare Spark results with expected rows or with DuckDB results for the same export."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallylake.queries.statements import build_statement

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def parametrize_query(query: str, *exports: str) -> pytest.MarkDecorator:
    """Parametrize ``answer`` to run `query` on each export (``sample`` and ``odd`` by default)."""
    names = exports or ("sample", "odd")
    return pytest.mark.parametrize(
        ("export", "query"), [(e, query) for e in names], ids=names
    )


@dataclass(frozen=True)
class QueryResult:
    """A query's collected result and the export directory it was computed from."""

    frame: DataFrame
    table: pa.Table
    export_dir: str

    @classmethod
    def of(cls, df: DataFrame, export_dir: str) -> QueryResult:
        return cls(df, df.toArrow(), export_dir)

    def sql(self, statement: str) -> list[tuple]:
        """Run DuckDB SQL over the export's tables, the ``fact`` view and this result (``answer``)."""
        with duckdb.connect() as connection:
            for path in Path(self.export_dir).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            connection.execute(
                f"CREATE VIEW fact AS {build_statement('fact_transactions')}"
            )
            connection.register("answer", self.table)
            return connection.sql(statement).fetchall()

    def value(self, statement: str):
        [(value,)] = self.sql(statement)
        return value

    def assert_same(self, actual_sql: str, expected_sql: str) -> None:
        assert_same_rows(
            in_order(self.sql(actual_sql)), in_order(self.sql(expected_sql))
        )

    def assert_equals(self, expected_sql: str, ordered: bool = False) -> None:
        """Assert that the column names, types and rows match the result of `expected_sql`."""
        description = self.sql(f"DESCRIBE {expected_sql}")
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in description
        ]
        assert (
            self.frame.dtypes == expected_dtypes
        ), f"{self.frame.dtypes} != {expected_dtypes}"
        normalize = list if ordered else in_order
        rows = (tuple(row.values()) for row in self.table.to_pylist())
        assert_same_rows(normalize(rows), normalize(self.sql(expected_sql)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows sorted with nulls last, converting dates and decimals to strings."""
    rows = in_order((df.select(*columns) if columns else df).collect())
    return [
        tuple(str(v) if isinstance(v, date | Decimal) else v for v in row)
        for row in rows
    ]


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last. Doubles only break ties, as their last digits may differ."""

    def sort_key(row: tuple) -> list[tuple]:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, type(value).__name__, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After an action, it shows the final adaptive plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), mode)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
