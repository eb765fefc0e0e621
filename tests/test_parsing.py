"""Tests for parsing numbers and timestamps from strings. The malformed inputs are synthetic."""

from datetime import datetime

from gridtide.functions.numbers import parse_number
from gridtide.functions.times import parse_plain_time, parse_zoned_time
from gridtide.sources.tables import create_small_df


def parse_texts(spark, parser, texts):
    df = create_small_df(spark, zip(texts), "text string")
    return dict(df.select("text", parser("text")).collect())


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {" 0.25 ": 0.25, "-2": -2.0, "+.5e1": 5.0, "3.": 3.0, "1E-2": 0.01}
    invalid_texts = [
        None,
        "",
        "Null",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "0x1p3",
        "1,5",
        "1 2",
        "\t1",
        "e",
    ]
    expected = valid_cases | dict.fromkeys(invalid_texts)
    assert parse_texts(spark, parse_number, expected) == expected


def test_timestamps_with_offsets_are_normalized_to_utc(spark):
    # This time falls in a daylight saving gap in the session time zone.
    instant = datetime(2024, 3, 10, 2, 30)
    naive_text = "2024-03-10 02:30:00"
    zoned_texts = [
        "2024-03-10T02:30:00Z",
        " 2024-03-10 08:00:00+05:30 ",
        "2024-03-09T23:00:00-03:30",
    ]
    invalid_texts = [
        None,
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10",
        f"{naive_text} UTC",
    ]
    all_null = dict.fromkeys([naive_text, *zoned_texts, *invalid_texts])

    assert parse_texts(spark, parse_plain_time, all_null) == all_null | {
        naive_text: instant
    }
    valid_cases = dict.fromkeys([naive_text, *zoned_texts], instant)
    assert parse_texts(spark, parse_zoned_time, all_null) == all_null | valid_cases
