from __future__ import annotations

import base64
import math
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_compact, col

from reelcart.functions import dates, encoding, labels, numbers, parsing
from reelcart.functions.parsing import BYTE_ORDER_MARK as BOM
from reelcart.ratings.dimensions import age_band, normalize_gender, split_genres
from tests.support import make_df, settings

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
cents_and_counts = st.tuples(st.integers(-(10**20), 10**20), st.integers(1, 10**12))


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_column_mapping(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_clean_line_trims_whitespace_then_strips_one_bom(spark):
    expected = {
        " \ta b\t ": "a b",
        f" {BOM}1": "1",
        f"{BOM} 1": " 1",
        BOM * 2: BOM,
        "": "",
    }
    assert_column_mapping(spark, parsing.clean_line, expected)


def test_split_fields_handles_all_delimiters_and_keeps_empty_fields(spark):
    expected = {
        "a::b\tc, \td;e": ["a", "b", "c", "d", "e"],
        "a,,": ["a", "", ""],
        "a:::b": ["a", ":b"],
        "a:b c": ["a:b c"],
        "a ; b::c, d": ["a", "b", "c", "d"],
    }

    def extract_fields(line):
        fields = parsing.split_fields(line)
        return array_compact(
            array(*(parsing.field(fields, index) for index in range(6)))
        )

    assert_column_mapping(spark, extract_fields, expected)


@few_examples
@given(
    texts=st.lists(st.text("0123456789+-.eEd \n", max_size=6), min_size=60, max_size=60)
)
@example(
    texts=[
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "0" * 40 + "7",
        "1e999",
        "NaN",
        "inf",
    ]
)
def test_numeric_parsing_accepts_only_valid_literals(spark, texts):
    def parse_integer(text):
        is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        return int(text) if is_valid else None

    def parse_number(text):
        match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        return float(text) if match and math.isfinite(float(text)) else None

    assert apply_column_function(spark, parsing.to_integer, texts) == list(
        map(parse_integer, texts)
    )
    assert apply_column_function(spark, parsing.to_number, texts) == list(
        map(parse_number, texts)
    )


def test_timestamps_must_be_complete_and_valid(spark):
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-02-29 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01": None,
        " 2024-01-01 00:00:00": None,
    }
    assert_column_mapping(spark, parsing.to_timestamp, expected)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    expected_dates = {
        1_609_459_199: date(2020, 12, 31),
        1_609_459_200: date(2021, 1, 1),
        -1: date(1969, 12, 31),
        dates.MIN_EPOCH_SECONDS: date.min,
        dates.MAX_EPOCH_SECONDS: date.max,
        dates.MAX_EPOCH_SECONDS + 1: None,
        2**63 - 1: None,
    }
    expected_seconds = {
        datetime(2024, 3, 10, 2, 30, 0, 1500): Decimal("1710037800.001500")
    }
    expected_in_year = {
        datetime(2023, 12, 31, 23, 59, 59): False,
        datetime(2024, 1, 1): True,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_column_mapping(spark, dates.utc_date, expected_dates, "bigint")
        assert_column_mapping(
            spark, dates.to_epoch_seconds, expected_seconds, "timestamp_ntz"
        )
        assert_column_mapping(
            spark, lambda ts: dates.in_year(ts, 2024), expected_in_year, "timestamp_ntz"
        )


@few_examples
@given(pairs=st.lists(cents_and_counts, min_size=9))
@example(
    pairs=[(1, 2), (-1, 2), (3, 2), (10**9, 2 * 10**9 + 1), (-(10**9), 2 * 10**9 + 1)]
)
def test_rounded_ratio_is_exact_to_two_decimals(spark, pairs):
    def divide_half_up(cents, count):
        magnitude = math.floor(Fraction(abs(cents), count) + Fraction(1, 2))
        return Decimal(magnitude if cents >= 0 else -magnitude).scaleb(-2)

    rows = [(Decimal(cents).scaleb(-2), count) for cents, count in pairs]
    ratio = numbers.rounded_ratio(col("amount"), col("count"), 2)
    result = (
        make_df(spark, rows, "amount decimal(38,2), count bigint")
        .select(ratio)
        .collect()
    )
    assert [row[0] for row in result] == [divide_half_up(*pair) for pair in pairs]


def test_fixed_point_rounds_half_up(spark):
    expected = {
        3.625: "3.63",
        107 / 40: "2.68",
        -0.125: "-0.13",
        4.0: "4.00",
        None: "NA",
    }
    assert_column_mapping(
        spark, lambda value: numbers.fixed_point(value, 2), expected, "double"
    )
    assert_column_mapping(
        spark, lambda value: numbers.fixed_point(value, 1), {4.25: "4.3"}, "double"
    )


def test_age_band_lower_bound_is_inclusive(spark):
    expected = {
        -1: "0-18",
        17: "0-18",
        18: "18-35",
        35: "35-50",
        49: "35-50",
        50: "50+",
    }
    assert_column_mapping(spark, age_band, {**expected, None: None}, "int")
    assert_column_mapping(
        spark, lambda age: age_band(age, [65]), {64: "0-65", 65: "65+"}, "int"
    )


def test_bucketize_rejects_wrong_label_count():
    with pytest.raises(ValueError):
        labels.bucketize(None, [1, 2], ["a", "b"])


def test_tier_upper_bound_is_inclusive(spark):
    expected = {1: "Low", 2: "Mid", 3: "Mid", 4: "High", None: None}
    assert_column_mapping(
        spark, lambda value: labels.tier(value, 1, 3), expected, "int"
    )


def test_normalize_gender_uses_first_letter(spark):
    expected = {"M": "M", " female": "F", "m": "M", "X": None, "": None, None: None}
    assert_column_mapping(spark, normalize_gender, expected)


def test_split_genres_preserves_order_case_and_duplicates(spark):
    expected = {
        " War |war||War": ["War", "war", "War"],
        "(No Genres Listed)": [],
        None: [],
    }
    assert_column_mapping(spark, split_genres, expected)


def test_base64_encodes_without_line_breaks_and_decodes_strictly(spark):
    content = bytes(range(256))
    encoded = base64.b64encode(content).decode()
    assert_column_mapping(spark, encoding.to_base64, {content: encoded}, "binary")
    invalid = dict.fromkeys(["QQ", "QQ=", "Q===", "QQ==QQ==", "QUJ\n", "QU J", "QU-_"])
    assert_column_mapping(
        spark, encoding.from_base64, {encoded: content, "": b"", **invalid}
    )


def test_base_name_prevents_path_traversal(spark):
    assert_column_mapping(
        spark, encoding.base_name, {"../a": "a", "..\\b/..\\c": "c", "d/": "", "e": "e"}
    )
