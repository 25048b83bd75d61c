"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from gaugeflow.functions import documents, numbers, text, times
from tests.build import at, make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_cases(column_fn, input_type, cases):
        input_df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
        results = (
            input_df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_uri_id_returns_last_path_segment(check):
    cases = {
        "http://x/id/A1": "A1",
        "A1": "A1",
        "x/ a ": " a ",
        "x/A1/": None,
        "": None,
    }
    check(text.uri_id, "string", {**cases, None: None})


def test_name_normalisation_only_uppercases_and_trims_spaces(check):
    check(
        text.normal_name,
        "string",
        {" Weiße  elster ": "WEISSE  ELSTER", "\ta": "\tA", "": ""},
    )


def test_int_or_default_truncates_toward_zero_or_returns_default(check):
    valid = {
        "12.7": 12,
        "-12.7": -12,
        " 5 ": 5,
        "1e3": 1000,
        "2147483647.9": 2147483647,
    }
    invalid = dict.fromkeys(
        ["2147483648", "NaN", "Infinity", "12d", "0x10", "", None], 0
    )
    check(numbers.int_or_default, "string", {**valid, **invalid})


def test_clamp_preserves_null(check):
    cases = {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, None: None}
    check(lambda value: numbers.clamp(value, 0.0, 1.0), "double", cases)


def test_parse_instant_requires_strict_format_and_valid_timestamp(check):
    valid = {"2025-01-01T00:00:00Z": at(), "2024-12-31T20:30:00-03:30": at()}
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        "2025-01-01T00:00:00+25:00",
        "2025-01-01T00:00:00.5Z",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01T00:00:00Z\n",
        "now",
        None,
    ]
    check(times.parse_instant, "string", {**valid, **dict.fromkeys(invalid)})


def test_date_range_prefilter_allows_any_utc_offset(check):
    in_range = [
        "2024-12-31T06:00:00-18:00",
        "2025-01-01T12:00:00Z",
        "2025-01-02T17:59:59+18:00",
    ]
    out_of_range = ["2024-12-30T23:59:59Z", "2025-01-03T00:00:00Z"]
    cases = {**dict.fromkeys(in_range, True), **dict.fromkeys(out_of_range, False)}
    check(
        lambda value: times.may_be_in_date_range(value, at().date(), at().date()),
        "string",
        cases,
    )


def test_calendar_fields_use_utc_before_and_after_epoch(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, UTC)
    check(
        times.utc_date,
        "timestamp",
        {at(): date(2025, 1, 1), before_epoch: date(1969, 12, 31)},
    )
    check(times.utc_hour, "timestamp", {at(): 0, before_epoch: 23})
    check(
        times.format_instant,
        "timestamp",
        {before_epoch: "1969-12-31T23:59:59Z", None: None},
    )


def test_months_in_range_includes_start_and_end_months():
    assert times.months_in_range(date(2024, 12, 31), date(2025, 1, 1)) == [
        (2024, 12),
        (2025, 1),
    ]
    with pytest.raises(ValueError, match="after its end"):
        times.months_in_range(date(2025, 1, 2), date(2025, 1, 1))


def test_is_valid_json_requires_exactly_one_standard_value(check):
    valid = ["{}", ' {"a": 1, "a": 2}\n', "[]", "1", '"text"', "null"]
    # These inputs are deliberately malformed.
    invalid = [
        '{"a": 1',
        "{} x",
        "{},{}",
        "1,2",
        "{}]",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        " ",
        "",
        None,
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    check(documents.is_valid_json, "string", cases)


@pytest.mark.parametrize(
    ("shape", "cases"),
    [
        ("string", {'"1"': "1", "1": None, "true": None, '["a"]': None, "{}": None}),
        ("double", {"1": 1.0, "-2.5e1": -25.0, '"1"': None, "true": None, "[1]": None}),
        ("int", {"2": 2, "2.5": None, '"2"': None, "3000000000": None}),
        ("boolean", {"false": False, "0": None, '"true"': None}),
        (
            documents.NUMBER_OR_TEXT,
            {"12": "12", '"east"': "east", "true": None, "[1]": None},
        ),
        (["string"], {'["a", 1, null]': ["a", None, None], '"a"': None}),
        (
            {"A": ("a", "int")},
            {'{"A": 1}': {"a": 1}, '{"a": 1}': {"a": None}, '"uri"': None},
        ),
    ],
)
def test_mismatched_json_type_decodes_as_null(check, shape, cases):
    def parse_and_decode(json_text):
        parsed = documents.parse_json(
            json_text, as_type=documents.intermediate_type(shape)
        )
        return documents.decode(parsed, shape)

    check(parse_and_decode, "string", {**cases, "null": None})
