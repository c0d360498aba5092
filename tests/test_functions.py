import csv
import io
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskloom.functions import csv_fields, rowwise, scalar
from riskloom.functions.names import sanitize_names, string_array
from riskloom.operators.reshape import create_local_frame
from tests.tables import EDGE_CASE_TEXTS, NAN

INFINITY = float("inf")


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_local_frame(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_smoothed_ratio_returns_null_when_undefined(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    rows = [
        (10, 4),
        (10, 0),
        (10, None),
        (10, -1),
        (0, -1),
        (NAN, 1),
        (INFINITY, INFINITY),
    ]
    actual = evaluate(
        spark, scalar.smoothed_ratio("a", "b"), rows, "a double, b double"
    )
    assert actual == [2, 10, None, None, None, None, None]


def test_integer_inputs_do_not_overflow(spark):
    rows = [(-(2**31), 2**31 - 1)]
    schema = "a int, b int"
    assert evaluate(spark, scalar.smoothed_ratio("a", "b"), rows, schema) == [-1]
    assert evaluate(spark, scalar.column_difference("a", "b"), rows, schema) == [
        1 - 2**32
    ]


def test_clipped_difference_returns_null_for_null_or_nan(spark):
    rows = [(-5, -10), (-12, -10), (None, -10), (NAN, -10)]
    actual = evaluate(
        spark, scalar.clipped_difference("a", "b"), rows, "a double, b double"
    )
    assert actual == [5, 0, None, None]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (rowwise.row_mean, [0.4, 0.4, 0.4, None]),
        (rowwise.row_std, [0.2, 0.08**0.5, None, None]),
        (rowwise.row_product, [0.048, None, None, None]),
        (rowwise.row_sum, [1.2, 0.8, 0.4, 0]),
        (rowwise.row_null_count, [0, 1, 1, 3]),
    ],
)
def test_row_statistics(spark, function, expected):
    rows = [(0.2, 0.4, 0.6), (0.2, None, 0.6), (NAN, 0.4, None), (None, None, None)]
    actual = evaluate(
        spark, function("a", "b", "c.d"), rows, "a double, b double, `c.d` double"
    )
    assert actual == pytest.approx(expected)


def test_row_sum_of_no_columns_is_zero(spark):
    assert evaluate(spark, rowwise.row_sum(), [(1,)], "a int") == [0]


def test_sanitize_names_adds_numeric_suffix_to_duplicates():
    assert sanitize_names(["a b", "a/b", "a, b"], 180) == ["a_b", "a_b_1", "a_b_2"]
    assert sanitize_names(["a", "a", "a_1", "A"], 180) == ["a", "a_1", "a_1_1", "A_2"]
    assert sanitize_names(["abcdef", "abcdeg"], 5) == ["abcde", "abc_1"]


@given(st.lists(st.text("aA_1 é", min_size=1, max_size=8), max_size=40))
def test_sanitized_names_are_ascii_unique_and_within_max_length(names):
    sanitized = sanitize_names(names, 6)
    assert len({name.lower() for name in sanitized}) == len(names)
    assert all(re.fullmatch("[A-Za-z0-9_]{1,6}", name) for name in sanitized)


def test_string_array_preserves_special_characters(spark):
    assert (
        spark.range(1).select(string_array(EDGE_CASE_TEXTS)).first()[0]
        == EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_record_round_trips_csv_writer_output(spark, quoting):
    texts = [*EDGE_CASE_TEXTS, '"', '""', ",", '",', '"' * 50_000]
    records = [[first, second, "end"] for first in texts for second in ("", '"', "a,b")]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        lines.append([buffer.getvalue().removesuffix("\r\n")])
    assert (
        evaluate(spark, csv_fields.split_record(col("x"), 3), lines, "x string")
        == records
    )


def test_split_record_returns_null_for_malformed_lines(spark):
    lines = [["a"], ["a,b,c"], ['"a,b'], ['a"b,c'], ['"a"b,c'], [' "a",b'], [None]]
    assert set(
        evaluate(spark, csv_fields.split_record(col("x"), 2), lines, "x string")
    ) == {None}


def test_parse_number_accepts_only_decimal_notation_and_booleans(spark):
    cases = {" 1.5 ": 1.5, "+2.": 2, "-.5e1": -5, "True": 1, "False": 0}
    cases |= dict.fromkeys(["1d", "inf", "NaN", "0x1", "true", "1\n", ".", "١"])
    actual = evaluate(spark, csv_fields.parse_number(col("x")), zip(cases), "x string")
    assert actual == list(cases.values())


def test_parse_identifier(spark):
    cases = {"007": 7, "12.0": 12, "9" * 18: int("9" * 18)}
    cases |= dict.fromkeys(["9" * 19, "12.00", "-1", " 1", "1\n", "pending", ""])
    actual = evaluate(
        spark, csv_fields.parse_identifier(col("x")), zip(cases), "x string"
    )
    assert actual == list(cases.values())
