from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from crashlens.functions.delimited import split_fields
from crashlens.functions.numbers import is_bad_number, rounded_rate, wilson_interval
from crashlens.functions.records import building_number
from crashlens.functions.text import normalise_name
from crashlens.functions.times import (
    month_start,
    parse_time,
    local_epoch_micros,
    local_epoch_seconds,
)

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_maps(spark, expression, schema, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, schema, expected))) == expected
    )


def test_parse_time_requires_strict_day_first_format(strained):
    invalid = [
        *(
            "05/03/2021",
            "2021-03-05 07:08",
            "5/3/21 7:08",
            "5/3/2021  7:08",
            "5/3/2021 7:08:09.5",
        ),
        *(
            "29/02/2021 1:00",
            "1/13/2021 1:00",
            "1/1/2021 24:00",
            "1/1/2021 1:60",
            "1/1/0000 1:00",
        ),
        *(
            "1/1/2021 1:00:60",
            "1/1/2021 1:00\n",
            "\t1/1/2021 1:00",
            "١/١/2021 1:00",
            "",
            None,
        ),
    ]
    valid = {
        "05/03/2021 07:08:09": datetime(2021, 3, 5, 7, 8, 9),
        "  5/3/2021 7:8 ": datetime(2021, 3, 5, 7, 8),
        "29/02/2020 23:59": datetime(2020, 2, 29, 23, 59),
        "04/11/2018 00:30": datetime(2018, 11, 4, 0, 30),
        "10/10/1582 00:00": datetime(1582, 10, 10),
    }
    assert_maps(
        strained, parse_time("text"), "text STRING", valid | dict.fromkeys(invalid)
    )


@few_examples
@given(st.lists(st.datetimes(), min_size=50))
def test_formatted_timestamps_round_trip(strained, times):
    texts = [
        f"{t.day}/{t.month:02d}/{t.year:04d} {t.hour}:{t.minute}:{t.second}"
        for t in times
    ]
    parsed = evaluate(strained, parse_time("text"), "text STRING", texts)
    assert parsed == [t.replace(microsecond=0) for t in times]


def test_local_time_arithmetic_ignores_daylight_saving(strained):
    times = [
        datetime(2018, 11, 3, 23, 30),
        datetime(2018, 11, 4, 0, 30, 0, 7),
        datetime.max,
    ]
    elapsed = [t - datetime(1970, 1, 1) for t in times]
    schema = "t TIMESTAMP_NTZ"
    seconds = timedelta(seconds=1)
    micros = timedelta(microseconds=1)
    assert evaluate(strained, local_epoch_seconds("t"), schema, times) == [
        d // seconds for d in elapsed
    ]
    assert evaluate(strained, local_epoch_micros("t"), schema, times) == [
        d // micros for d in elapsed
    ]
    assert evaluate(strained, month_start("t"), schema, times[1:2]) == [
        date(2018, 11, 1)
    ]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "int",
            [" 5 ", "+7", "-2147483648"],
            ["5.0", "x", "2147483648", "\t5", "5\n", "+"],
        ),
        ("bigint", ["2147483648"], ["9223372036854775808", "1e3"]),
        ("decimal(12,2)", ["5", "-0.005"], ["1,5", ".5", "1e3"]),
        ("decimal(12,2)", ["9999999999.994"], ["9999999999.995"]),
    ],
)
def test_is_bad_number_flags_malformed_and_out_of_range_values(
    spark, data_type, good, bad
):
    expected = dict.fromkeys([*good, "", "  ", None], False) | dict.fromkeys(bad, True)
    assert_maps(spark, is_bad_number("text", data_type), "text STRING", expected)


def test_rates_round_half_up_without_floating_point_artefacts(spark):
    counts_df = spark.range(20_001).selectExpr("id AS part", "20000 AS whole")
    actual = counts_df.select(
        rounded_rate("part", "whole", per=100).cast("string")
    ).collect()
    expected = [
        (Decimal(n) / 200).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for n in range(20_001)
    ]
    assert [row[0] for row in actual] == [str(float(value)) for value in expected]


def test_rate_is_null_for_zero_denominator_or_null_input(spark):
    expected = {(23, 4000): 0.58, (1, 0): None, (None, 5): None, (1, None): None}
    assert_maps(spark, rounded_rate("a", "b", per=100), "a BIGINT, b BIGINT", expected)


def test_wilson_interval(spark):
    bounds = array(*wilson_interval("k", "n"))
    half, zero, empty = evaluate(
        spark, bounds, "k INT, n INT", [(50, 100), (0, 10), (0, 0)]
    )
    assert half == pytest.approx([0.4038, 0.5962], abs=1e-4)
    assert zero == [0.0, pytest.approx(0.2775, abs=1e-4)]
    assert empty == [None, None]


def test_building_number_parses_valid_values_and_nulls_invalid_ones(spark):
    invalid = dict.fromkeys(
        ["0", "000", "120A", " 5", "5\n", "-5", "1234567890", "", None]
    )
    valid = {"00120": 120, "999999999": 999_999_999}
    assert_maps(spark, building_number(), "numero_imovel STRING", valid | invalid)


def test_normalise_name_uppercases_strips_accents_and_collapses_spaces(spark):
    expected = {"  são   João ": "SAO JOAO", "é\tç": "E\tC", "   ": "", None: None}
    assert_maps(
        spark,
        normalise_name("name"),
        "name STRING",
        {**expected, " rua  a\t": "RUA A\t"},
    )


def test_parse_time_tries_custom_formats_in_order_as_local_time(strained):
    expected = {
        " 2018-11-04 00:30 ": datetime(2018, 11, 4, 0, 30),
        "1.2.1960 3h": datetime(1960, 2, 1, 3),
        "4/11/2018 00:30": None,
        "2018-02-30 00:30": None,
    }
    parsed = parse_time("text", ["yyyy-MM-dd HH:mm", "d.M.yyyy H'h'"])
    assert_maps(strained, parsed, "text STRING", expected)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a;" \\é', max_size=5), min_size=2, max_size=5), min_size=40
    )
)
def test_quoted_fields_round_trip(spark, rows):
    def quote_field(field):
        return '"' + field.replace('"', '""') + '"' if set(field) & set(';"') else field

    lines = [";".join(map(quote_field, row)) for row in rows]
    parsed_rows = evaluate(spark, split_fields("line", 5, ";"), "line STRING", lines)
    assert [[field or "" for field in row] for row in parsed_rows] == rows
