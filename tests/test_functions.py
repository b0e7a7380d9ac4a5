from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit
from coinassay.functions.market import to_coin_symbol, price_diff_pct
from coinassay.functions.numbers import (
    is_positive,
    parse_integer,
    parse_number,
    parse_double,
    truncate_to_long,
)
from coinassay.functions.times import DateRange, utc_date, utc_hour
from tests.support import at, make_df, records


def evaluate_column(spark, data_type, values, column):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row["y"] for row in records(df.select(column.alias("y")))]


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid_inputs = {
        "0.0431": 0.0431,
        " 4.31000E-02 ": 0.0431,
        "+5": 5.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "N/A",
        "--",
        "12,50",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1 2",
        "5\n",
        "\t5",
        "٥",
    ]
    invalid_inputs += [
        "e",
        "1e",
        "e5",
        "1e+",
        "1e 5",
        "1e5.0",
        "+-1",
        "1-2",
        "- 1",
        "1.2.3",
        "+",
    ]
    inputs = [*valid_inputs, *invalid_inputs]
    expected = [*valid_inputs.values(), *[None] * len(invalid_inputs)]
    assert evaluate_column(spark, "string", inputs, parse_number("x")) == expected
    positive_flags = evaluate_column(
        spark, "string", inputs, is_positive(parse_double("x"))
    )
    assert [bool(flag) for flag in positive_flags] == [
        bool(number and number > 0) for number in expected
    ]


def test_parse_integer_preserves_64_bit_precision(spark):
    inputs = [
        str(2**63 - 1),
        " -7 ",
        str(2**63),
        "1.0",
        "1e3",
        "",
        " ",
        "-",
        "- 1",
        "1 2",
        "+-1",
    ]
    assert evaluate_column(spark, "string", inputs, parse_integer("x")) == [
        2**63 - 1,
        -7,
        *[None] * 9,
    ]


def test_truncate_to_long_rounds_toward_zero_and_returns_null_on_overflow(spark):
    values = [1.9, -1.9, -(2.0**63), 2.0**63, -1e19, math.nan, math.inf, None]
    assert evaluate_column(spark, "double", values, truncate_to_long("x")) == [
        1,
        -1,
        -(2**63),
        None,
        None,
        None,
        None,
        None,
    ]


def test_to_coin_symbol_strips_one_usdt_suffix_before_uppercasing(spark):
    symbols = {
        "abcUSDT": "ABC",
        "abcusdt": "ABCUSDT",
        "USDT": "",
        "AUSDTUSDT": "AUSDT",
        "AUSDT\n": "AUSDT\n",
    }
    assert evaluate_column(spark, "string", [*symbols, None], to_coin_symbol("x")) == [
        *symbols.values(),
        None,
    ]


def test_price_differences_round_half_away_from_zero(spark):
    assert evaluate_column(
        spark, "double", [127.0, 129.0, None], price_diff_pct(lit(128.0), "x")
    ) == [0.7813, -0.7813, None]


def test_dates_and_hours_use_utc_including_before_epoch(spark):
    timestamps = [
        at("03-10 23:59:59.999999"),
        at("03-11 00:00"),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    assert evaluate_column(spark, "timestamp", timestamps, utc_date("x")) == [
        ts.date() for ts in timestamps
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate_column(spark, "timestamp", timestamps, utc_hour("x")) == hours


def test_date_range_bounds_are_inclusive(spark):
    date_range = DateRange(date(2024, 3, 1), date(2024, 3, 2))
    timestamps = [
        at("02-29 23:59:59.999999"),
        at("03-01 00:00"),
        at("03-02 23:59:59.999999"),
        at("03-03 00:00"),
    ]
    assert evaluate_column(spark, "timestamp", timestamps, date_range.covers("x")) == [
        False,
        True,
        True,
        False,
    ]
    assert [ts.date() in date_range for ts in timestamps] == [False, True, True, False]
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date_range.last, date_range.first)
