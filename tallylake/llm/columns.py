"""Column expressions shared by the corpus operators. All of them run natively in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    zeroifnull,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_words(text: Column | str) -> Column:
    return regexp_extract_all(sanitize_text(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once even if `func` references it per element."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array by stride doubling, in n log n additions."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    def accumulate(values: Column) -> Column:
        max_power = log2(size(values) + 1).cast("int")
        return aggregate(sequence(lit(0), max_power), values, scan_step)

    return eval_once(numbers, accumulate)


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with `temp_columns`."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_columns.items())
    )


def unpack_columns(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `pack_columns`, adding or replacing `results` by name."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): col(f"new_{name}").alias(name) for name in results}
    computed = packed.select(
        "row", *(c.alias(f"new_{name}") for name, c in results.items())
    )
    return computed.select(*columns.values())
