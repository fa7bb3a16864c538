"""Tests for parsing, standardization, money and calendar expressions on hand-picked values."""

import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallylake.functions import money, parsing, text
from tallylake.functions.moments import stddev_cents, mean_cents, moment_terms
from tallylake.functions.months import (
    MonthRange,
    in_months,
    format_month_index,
    month_index,
)
from tests.builders import frame, transactions, make_txn
from tests.comparison import collect_sorted_rows


def apply_conversion(spark, convert, inputs) -> dict:
    df = frame(spark, "value string", [(value,) for value in inputs])
    return dict(collect_sorted_rows(df.select("value", convert(col("value")))))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_spark(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_parse_amount_rounds_half_up_and_returns_null_for_invalid_input(either_spark):
    expected = {
        "1.005": "1.01",
        "2.675": "2.68",
        "-1.005": "-1.01",
        " +7.5 ": "7.50",
        "1e3": "1000.00",
        "25E-1": "2.50",
        ".5": "0.50",
        "0.004": "0.00",
        "1e-999999999": "0.00",
        "0" * 60 + "1.5": "1.50",
        "1." + "0" * 60 + "1": "1.00",
        "9999999999.994": "9999999999.99",
        **dict.fromkeys(["9999999999.995", "1e10", "1e999999999", "NaN", "Infinity"]),
        **dict.fromkeys(
            ["", "abc", "10d", "1,5", "\t5", "5\n", "٣", "0x10", "- 1", None]
        ),
    }
    assert apply_conversion(either_spark, parsing.parse_amount, expected) == expected


def test_parse_balance_accepts_wider_range_than_parse_amount(spark):
    expected = {
        "-999999999999.99": "-999999999999.99",
        "1e10": "10000000000.00",
        "1e12": None,
    }
    assert apply_conversion(spark, parsing.parse_balance, expected) == expected


def test_parse_integer_accepts_only_32_bit_integer_literals(either_spark):
    expected = {" +4 ": 4, "-0": 0, "007": 7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(["2147483648", "5.7", "5.0", "1e2", "4\t", "", None])
    assert apply_conversion(either_spark, parsing.parse_integer, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(either_spark):
    expected = {
        day: day for day in ("2024-02-29", "1970-01-01", "0001-01-01", "9999-12-31")
    }
    expected |= dict.fromkeys(
        ["2026-02-29", "2026-04-31", "2026-13-01", "0000-01-01", "2026-7-4"]
    )
    expected |= dict.fromkeys(
        ["2026-07", " 2026-07-04", "2026-07-04\n", "2026-07-04 10:00", None]
    )
    assert apply_conversion(either_spark, parsing.parse_date, expected) == expected


@pytest.mark.parametrize(
    ("standardize", "expected"),
    [
        (text.upper_case, {" debit ": "DEBIT", "fee\t": "FEE\t", "é": "É", None: None}),
        (text.lower_case, {" A@Example.COM": "a@example.com", "É": "é", "  ": ""}),
        (
            text.title_case,
            {"REIT": "Reit", " éCLAIR  bar": "Éclair  Bar", "E-SHOP": "E-shop"},
        ),
        (
            text.title_case,
            {"o'NEIL": "O'neil", "24H\tSHOP": "24h\tshop", "": "", None: None},
        ),
    ],
)
def test_standardizing_trims_spaces_but_not_tabs(spark, standardize, expected):
    assert apply_conversion(spark, standardize, expected) == expected


def test_non_null_types_other_than_debit_count_as_inflow(spark):
    amounts_by_type = {
        "DEBIT": "1.00",
        "CREDIT": "20.00",
        "FEE": "300.00",
        "debit": "4000.00",
        None: "0.05",
    }
    df = transactions(
        spark,
        [
            make_txn(amount, "2026-01-01", amount, txn_type)
            for txn_type, amount in amounts_by_type.items()
        ],
    )
    totals_df = df.agg(*money.cash_flow_aggs(), F.sum(money.signed_amount()))
    assert collect_sorted_rows(totals_df) == [(5, "1.00", "4320.00", "4319.00")]


def test_percent_rounds_half_away_from_zero(spark):
    pairs = [("-1.005", "100"), ("1", "0"), ("1.005", "100")]
    df = frame(spark, "part decimal(12,3), whole decimal(12,3)", pairs)
    percentages_df = df.select("part", money.percent(col("part"), col("whole"), 2))
    assert collect_sorted_rows(percentages_df) == [
        ("-1.005", -1.01),
        ("1.000", None),
        ("1.005", 1.01),
    ]


@pytest.mark.parametrize(
    "cents", [[1, 2, 2, 10], [7, 7, 7], [10**12 - 1, 10**12 - 2, 10**12 - 4]]
)
def test_stddev_is_numerically_stable_for_large_amounts_with_low_variance(spark, cents):
    terms = moment_terms(col("cents"), lit(1))
    df = frame(spark, "cents bigint", [(value,) for value in cents])
    sums_df = df.agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    expected = statistics.mean(cents), statistics.stdev(cents)
    assert tuple(sums_df.select(mean_cents(), stddev_cents()).first()) == pytest.approx(
        expected
    )


def test_month_range_partition_and_date_filters_select_same_rows(spark):
    in_range = ["2025-10-01", "2025-12-31", "2026-01-01", "2026-02-28"]
    out_of_range = ["2025-01-15", "2025-09-30", "2026-03-01", "2026-11-15"]
    df = transactions(
        spark, [make_txn(day, day, "1.00") for day in in_range + out_of_range]
    )
    period = MonthRange((2025, 10), (2026, 2))
    assert collect_sorted_rows(df.filter(period.by_partition()), "txn_id") == [
        (day,) for day in in_range
    ]
    assert collect_sorted_rows(df.filter(period.by_date()), "txn_id") == [
        (day,) for day in in_range
    ]
    months_df = df.filter(in_months([(2025, 1), (2026, 11)])).select(
        format_month_index(month_index())
    )
    assert collect_sorted_rows(months_df) == [("2025-01",), ("2026-11",)]


def test_month_range_parses_years_months_and_ranges():
    assert MonthRange.parse("2026") == MonthRange((2026, 1), (2026, 12))
    assert MonthRange.parse("2026-03") == MonthRange((2026, 3), (2026, 3))
    assert MonthRange.parse("2025-10..2026") == MonthRange((2025, 10), (2026, 12))


@pytest.mark.parametrize(
    "written", ["", "2026-13", "2026-3", "2026..2025", "2026-01-01"]
)
def test_month_range_rejects_invalid_periods(written):
    with pytest.raises(ValueError):
        MonthRange.parse(written)
