"""Tests for column functions, using Python's built-in conversions as the reference."""

import csv
import math
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df
from yardmart.functions.aggregates import mode_from_counts, sum_if
from yardmart.functions.csv import split_fields, text_lines
from yardmart.functions.numbers import (
    has_fraction,
    safe_divide,
    whole_amount,
    whole_part,
)
from yardmart.functions.text import format_template, iso_date

NUMERIC_STRINGS = [
    *[
        "0",
        "-0",
        "+5",
        " 7 ",
        "007",
        "12.0",
        "12.7",
        "-3.8",
        ".5",
        "-.5",
        "5.",
        "1e2",
        "1E+2",
    ],
    *["140e-1", "145e-1", "-19e-1", "1.25e1", "-1e-5", "0.00012e5", "1e-400", "0e999"],
    *["0." + "9" * 40, "1." + "0" * 40 + "1", "0" * 30 + "12", "999999999999999.9"],
    *["9" * 30 + "e-28", "0." + "0" * 30 + "45e32"],
]
# Synthetic malformed values.
INVALID_NUMERIC_STRINGS = [
    "",
    " ",
    "NaN",
    "inf",
    "1,050",
    "12 yds",
    "5d",
    "0x10",
    "\t7",
    "7\n",
    "٣",
    "1e",
    ".",
    "--",
]


def evaluate(column_fn, data_type, values):
    df = make_df(f"at int, value {data_type}", enumerate(values))
    results = df.select("at", column_fn(col("value"))).collect()
    return [result for _, result in sorted(results)]


def test_whole_part_truncates_toward_zero_exactly():
    expected = [math.trunc(Fraction(text)) for text in NUMERIC_STRINGS]
    assert evaluate(whole_part, "string", NUMERIC_STRINGS) == expected


def test_has_fraction_detects_arbitrarily_small_fractions():
    expected = [Fraction(text).denominator != 1 for text in NUMERIC_STRINGS]
    assert evaluate(has_fraction, "string", NUMERIC_STRINGS) == expected


def test_whole_part_returns_null_for_invalid_input_and_overflow():
    values = [*INVALID_NUMERIC_STRINGS, None, "9" * 30, "1e400", "1e" + "9" * 400]
    assert evaluate(whole_part, "string", values) == [None] * len(values)


def test_whole_amount_returns_zero_for_invalid_amounts():
    values = [2.9, -2.9, None, math.nan, math.inf, 1e12, -1e12, 1e12 - 1]
    assert evaluate(whole_amount, "double", values) == [
        2,
        -2,
        0,
        0,
        0,
        0,
        0,
        10**12 - 1,
    ]


def test_safe_divide_returns_null_for_zero_divisor_and_avoids_negative_zero():
    undefined, zero = evaluate(
        lambda divisor: safe_divide(lit(0), divisor), "long", [0, -5]
    )
    assert undefined is None
    assert math.copysign(1, zero) == 1


def test_iso_date_parses_only_valid_dates_in_strict_format():
    invalid_dates = [
        "2025-02-29",
        "2025-9-7",
        "2025",
        "2025-09-07 ",
        "2025-09-07\n",
        "0000-01-01",
        "TBD",
        "",
    ]
    assert (
        evaluate(iso_date, "string", ["2024-02-29", *invalid_dates])
        == [date(2024, 2, 29)] + [None] * 8
    )


def test_format_template_matches_python_number_formatting():
    ratios = [
        n / divisor
        for divisor in (8, 40, 200, 400, 1000, 2000)
        for n in range(-250, 2100)
    ]
    ratios += [1234567.891, -1e-9]
    template = "{value:.2f}, {value:.1f} or {value:.0%}"
    expected = [template.format(value=ratio) for ratio in ratios]
    assert evaluate(lambda _: format_template(template), "double", ratios) == expected


def test_format_template_interpolates_strings_verbatim():
    names = [None, "", " %s {x} \\ ' "]
    template = "100% {{{value}}} no. {at:02d}"
    expected = [template.format(value=name, at=i) for i, name in enumerate(names)]
    assert evaluate(lambda _: format_template(template), "string", names) == expected
    with pytest.raises(ValueError, match="format"):
        format_template("{value:>10}")


def test_text_lines_skips_leading_bom_and_empty_lines():
    contents = ["\ufeffa\r\n\r\nb\n", "a\n \n\ufeffb", "\n\n", ""]
    assert evaluate(text_lines, "string", contents) == [
        ["a", "b"],
        ["a", " ", "\ufeffb"],
        [],
        [],
    ]


def test_split_fields_matches_python_csv_reader():
    long_field = '"' + 'x,""' * 20000 + '"'
    lines = [
        "a,b",
        ",",
        "a,,",
        '"a,b",c',
        '"""",""',
        '"a ""b"", c", d ',
        f"1,{long_field},2",
    ]
    assert evaluate(split_fields, "string", lines) == list(csv.reader(lines))


def test_mode_ignores_nulls_and_breaks_ties_by_value():
    counts_df = make_df(
        "name string, uses long", [(None, 9), ("b", 2), ("a", 2), ("A", 1)]
    )
    summary_df = counts_df.agg(
        mode_from_counts("name", "uses"), sum_if(col("name") == "z", col("uses"))
    )
    assert tuple(summary_df.first()) == ("a", 0)
