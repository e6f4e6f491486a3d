"""Tests for amount, date and time parsing. All malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tallyworks.functions import parsing
from tests.awkward import BAD_AMOUNTS, BAD_DATETIMES
from tests.support import make_df


def evaluate(spark, expression, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.selectExpr("text", expression).collect())


def test_amounts_round_half_up_to_four_decimal_places(spark):
    expected = {
        "12": Decimal("12"),
        "007.50": Decimal("7.5"),
        "0.00005": Decimal("0.0001"),
        "0.000049999999999999999999999999999999999999999999": Decimal("0"),
        "999999999999.99995": Decimal("1000000000000"),
    }
    assert set(evaluate(spark, parsing.is_amount("text"), expected).values()) == {True}
    assert evaluate(spark, parsing.to_amount("text"), expected) == expected


def test_is_amount_rejects_malformed_values_and_propagates_null(spark):
    expected = dict.fromkeys(BAD_AMOUNTS, False) | {None: None}
    assert evaluate(spark, parsing.is_amount("text"), expected) == expected


def test_datetimes_parse_day_first_and_ignore_session_time_zone(spark):
    expected = {
        "01.02.2022 9:05:00": datetime(2022, 2, 1, 9, 5),
        "29.02.2020 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        "13.03.2022 02:30:00": datetime(2022, 3, 13, 2, 30),
    }
    assert set(evaluate(spark, parsing.is_datetime("text"), expected).values()) == {
        True
    }
    assert evaluate(spark, parsing.to_datetime("text"), expected) == expected


def test_is_datetime_rejects_malformed_values_and_propagates_null(spark):
    invalid_dates = [
        "29.02.2021",
        "29.02.1900",
        "31.04.2022",
        "32.01.2022",
        "00.01.2022",
        "01.13.2022",
        "01.01.0000",
    ]
    malformed = [
        *BAD_DATETIMES,
        *(f"{day} 10:00:00" for day in invalid_dates),
        "01.01.2022 10:00:00\n",
    ]
    expected = dict.fromkeys(malformed, False) | {None: None}
    assert evaluate(spark, parsing.is_datetime("text"), expected) == expected


def test_parse_clock_treats_seconds_as_optional(spark):
    expected = {
        "0:00": 0,
        "09:05": 32_700,
        "23:59:59": 86_399,
        "10:00:01.75": 36_001,
        "24:00": None,
        "9": None,
    }
    assert evaluate(spark, parsing.parse_clock("text"), expected) == expected


def test_date_and_integer_parsing_is_strict(spark):
    dates = {
        "2022-01-31": date(2022, 1, 31),
        "2022-1-31": None,
        "2022-02-30": None,
        "2022-01-31 ": None,
    }
    integers = {
        "-7": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "+7": None,
        "7.0": None,
        " 7": None,
    }
    assert evaluate(spark, parsing.parse_date("text"), dates) == dates
    assert evaluate(spark, parsing.parse_integer("text", "int"), integers) == integers
