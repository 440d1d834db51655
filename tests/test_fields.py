"""Tests for raw field parsing and date arithmetic."""

from datetime import date, timedelta

import pytest

from filingworks.functions.days import week_start, parse_day, weekdays_between
from filingworks.functions.fields import (
    as_date,
    as_integer,
    as_number,
    format_legacy_date,
    parse_owner_roles,
)


def evaluate_expression(spark, expression, texts):
    return dict(
        spark.createDataFrame([(text,) for text in texts], "text string")
        .selectExpr("text", expression)
        .collect()
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "not-ansi"])
def either_mode(request, configure):
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


def test_parses_numbers(spark, either_mode):
    expected = {
        "12": 12.0,
        " +1.5 ": 1.5,
        "-.5": -0.5,
        "5.": 5.0,
        "9.04E+02": 904.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "1,200.0",
        "$5",
        "N/A",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1\n",
        "\t1",
        "١",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert evaluate_expression(spark, as_number("text"), expected) == expected


def test_parses_integers(spark, either_mode):
    expected = {"007": 7, "9" * 18: int("9" * 18)} | dict.fromkeys(
        ["1" * 19, "-1", " 1", "1.0", "", None]
    )
    assert evaluate_expression(spark, as_integer("text"), expected) == expected


def test_parses_dates(spark, either_mode):
    expected = dict.fromkeys(
        [
            "05-JAN-2025",
            "5-jAn-2025",
            "5-1-2025",
            "05-01-2025",
            "2025-01-05",
            "20250105",
        ],
        date(2025, 1, 5),
    )
    expected |= {
        "29-FEB-2024": date(2024, 2, 29),
        "1-1-0025": date(25, 1, 1),
        "99991231": date(9999, 12, 31),
    }
    expected |= dict.fromkeys(
        [
            "29-FEB-2025",
            "31-4-2025",
            "5-JANUARY-2025",
            "5-XYZ-2025",
            "5-JAN-25",
            "2025-1-5",
            "2025105",
        ]
    )
    expected |= dict.fromkeys(
        ["01/05/2025", " 05-JAN-2025", "2025-01-05\n", "00000101", "0-1-2025", "", None]
    )
    assert evaluate_expression(spark, as_date("text"), expected) == expected


def test_formats_legacy_dates(spark, either_mode):
    expected = {
        "05-JAN-2025": "2025105",
        "15-OCT-2024": "20241015",
        "1-2-0025": "0025201",
        "?": None,
    }
    assert (
        evaluate_expression(spark, format_legacy_date(as_date("text")), expected)
        == expected
    )


def test_parses_owner_roles(spark):
    expected = {
        " Officer , Director,Officer,, ": ["Officer", "Director"],
        "Ten Percent": ["Ten Percent"],
        ",": [],
        None: [],
    }
    assert evaluate_expression(spark, parse_owner_roles("text"), expected) == expected


def test_weekdays_between_and_week_start_across_unix_epoch(spark):
    days = [date(1969, 12, 20) + timedelta(n) for n in range(25)]
    pairs = spark.createDataFrame(
        [(a, b) for a in days for b in days], "a date, b date"
    )
    for a, b, n_weekdays, monday in pairs.selectExpr(
        "*", weekdays_between("a", "b"), week_start("a")
    ).collect():
        assert n_weekdays == sum(day.weekday() < 5 for day in days if a < day <= b)
        assert monday == a - timedelta(a.weekday())


def test_parse_day_rejects_non_iso_dates():
    with pytest.raises(ValueError, match="ISO date"):
        parse_day("04/01/2025")
