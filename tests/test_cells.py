"""Tests for parsing and normalizing cell values and match keys."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df
from tieout.functions.amounts import parse_accounting_amount, parse_amount
from tieout.functions.dates import (
    clean_month_text,
    format_period,
    parse_date,
    to_spark_date_format,
)
from tieout.functions.keys import concat_key, parse_match_key
from tieout.functions.text import folded, is_filled, normalize_header
from tieout.operators.dating import parse_date_column


def read(spark, transform, cells) -> dict:
    df = make_df(spark, "cell string", [(cell,) for cell in cells])
    return dict(df.select("cell", transform(F.col("cell"))).collect())


def test_parses_default_day_and_month_formats(spark):
    days = [
        "2025-01-05",
        "2025-1-5",
        "2025-01-05 10:30:00.179575",
        "2025-01-05T9:30:00",
        "1/5/2025",
    ]
    days += [
        "01-05-2025",
        "2025/1/05",
        "5-jan-2025",
        "\xa02025-01-05 23:59:59\t",
        "2025_01_05",
    ]
    months = [
        "2025-01",
        "2025_1",
        "1-2025",
        "January_2025",
        "JAN 2025",
        "2025-january",
        "Jan-2025",
    ]
    expected = dict.fromkeys(days, date(2025, 1, 5)) | dict.fromkeys(
        months, date(2025, 1, 1)
    )
    assert (
        read(spark, lambda cell: parse_date(clean_month_text(cell)), expected)
        == expected
    )


def test_invalid_dates_parse_to_null(spark):
    cells = [
        "Total",
        "",
        " ",
        None,
        "2/30/2025",
        "31/12/2024",
        "1/5/25",
        "45672",
        "202501",
        "2025",
    ]
    cells += [
        "2025-13-01",
        "0000-01-01",
        "2025-01-05T",
        "2025-01-05 24:00:00",
        "2025-01-05 10:30",
    ]
    cells += [
        "5-January-2025",
        "Sept 2025",
        "1/5-2025",
        "2025_01",
        "29-Feb-2025",
        "2025-01-05\x01",
    ]
    assert read(spark, parse_date, cells) == dict.fromkeys(cells)


def test_custom_date_patterns_override_defaults(spark):
    expected = {
        "5.1.2025": date(2025, 1, 5),
        "5/1/2025": date(2025, 1, 5),
        "5x1x2025": None,
    }
    expected |= {
        "March 7, 2025": date(2025, 3, 7),
        "2025-01-05": date(2025, 1, 5),
        "2025-01": None,
    }
    patterns = ["d.M.yyyy", "d/M/yyyy", "MMMM d, yyyy"]
    assert read(spark, lambda cell: parse_date(cell, patterns), expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.dates(date(1000, 1, 1)) | st.dates(date(2020, 1, 1), date.today()),
        min_size=20,
    )
)
def test_dates_round_trip_with_and_without_calendar_lookup(spark, spark_at_scale, days):
    formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%m-%d-%Y",
        "%Y/%m/%d",
        "%d-%b-%Y",
        " %Y-%m-%dT00:00:01",
    ]
    expected = {day.strftime(fmt): day for day in days for fmt in formats} | {
        "Total": None
    }
    for session in (spark, spark_at_scale):
        cells_df = make_df(session, "cell string", [(cell,) for cell in expected])
        actual = parse_date_column(cells_df, "day", F.col("cell")).collect()
        assert len(actual) == len(expected) and dict(actual) == expected


def test_date_patterns_support_times_padded_fields_and_two_digit_years(spark):
    patterns = [
        "M/d/yyyy H:mm",
        "M/d/yy",
        "yyyyMMdd",
        "dd.MM.yyyy hh:mm:ss a",
        "ddMMMyy",
        "yyyyMMdd'T'HHmm",
    ]
    cells = [
        "1/15/2025 9:30",
        "1/15/25",
        "20250115",
        "15.01.2025 09:30:00 pm",
        "15JAN25",
        "20250115T0930",
    ]
    expected = dict.fromkeys(cells, date(2025, 1, 15)) | {
        "1/2/69": date(1969, 1, 2),
        "1/2/68": date(2068, 1, 2),
    }
    expected |= dict.fromkeys(
        ["1/15/2025 24:00", "2025115", "20250230", "5.1.2025 09:30:00 pm"]
    )
    assert read(spark, lambda cell: parse_date(cell, patterns), expected) == expected


@pytest.mark.parametrize("label", ["%Y-%W", "week %W of %Y", "%-d/%-m/%Y"])
def test_week_and_unpadded_labels_match_strftime(spark, label):
    days = [
        date(year, month, day)
        for year in (2023, 2024, 2025)
        for month in (1, 12)
        for day in range(1, 32)
    ]
    expected = {day.isoformat(): day.strftime(label) for day in days}
    assert (
        read(spark, lambda cell: format_period(cell.cast("date"), label), expected)
        == expected
    )


@pytest.mark.parametrize(
    "label", ["%Y-%m", "%B_%Y", "%d %b '%y", "day %j of %Y", "%Y%m", "%Y%%'"]
)
def test_period_labels_match_strftime(spark, label):
    labels = read(
        spark, lambda cell: format_period(cell.cast("date"), label), ["2025-04-09"]
    )
    assert labels == {"2025-04-09": date(2025, 4, 9).strftime(label)}


@pytest.mark.parametrize("label", ["%Y-%U", "%Y %H", "%", "", "month", "%m%B"])
def test_rejects_unsupported_date_formats(label):
    with pytest.raises(ValueError, match="date format"):
        to_spark_date_format(label)


def test_parses_plain_amounts_and_rounds_half_away_from_zero(spark):
    numbers = {
        " 12.5\xa0": "12.5",
        "+7": "7",
        ".5": "0.5",
        "5.": "5",
        "1.5E+2": "150",
        "-0": "0",
    }
    numbers |= {
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0e99": "0",
        "1e-999999999": "0",
    }
    numbers |= {"99999999999999.9999": "99999999999999.9999"}
    assert read(spark, parse_amount, numbers) == {
        cell: Decimal(n) for cell, n in numbers.items()
    }


def test_invalid_amounts_parse_to_null(spark):
    cells = [
        "$1,200",
        "(45.00)",
        "12,50",
        "5-",
        "NaN",
        "Infinity",
        "1e14",
        "1e999999999",
        "",
        None,
    ]
    cells += [
        "99999999999999.99995",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "1 2",
        ".",
        "1d",
        "\x011",
    ]
    assert read(spark, parse_amount, cells) == dict.fromkeys(cells)


def test_parses_only_unambiguous_accounting_notation(spark):
    expected = dict.fromkeys(["$1,200.00", " 1,200 ", "$1200"], 1200)
    expected |= dict.fromkeys(
        ["(45.00)", "($45)", "45.00-", "45 CR", "$-45", "-$45"], -45
    )
    expected |= dict.fromkeys(["12,50", "-45 CR", "(45", "1,20,000", "$", "NaN", None])
    assert read(spark, parse_accounting_amount, expected) == expected


def test_whitespace_only_cells_are_blank(spark):
    expected = {
        None: False,
        "": False,
        " \t\xa0\N{IDEOGRAPHIC SPACE}": False,
        " x": True,
        "0": True,
    }
    assert read(spark, is_filled, expected) == expected


def test_headers_are_trimmed_and_title_cased():
    headers = [
        " CHARGES\t",
        "net-balance",
        "PostingDate",
        "gross  charges",
        "\xa0",
        None,
    ]
    normalized = ["Charges", "Net-Balance", "Postingdate", "Gross  Charges", None, None]
    assert list(map(normalize_header, headers)) == normalized


def test_normalizes_case_whitespace_and_unicode(spark):
    expected = {
        " CLI\N{COMBINING ACUTE ACCENT}NICA\xa0\tSol ": "cl\xednica sol",
        "": "",
        None: None,
    }
    assert read(spark, folded, expected) == expected


def test_concat_key_renders_null_as_nan(spark):
    keys = read(spark, lambda cell: concat_key(F.lit("007"), cell), ["2025-01", None])
    assert keys == {"2025-01": "007_2025-01", None: "007_nan"}


def test_splits_match_key_at_month_suffix(spark):
    expected = {
        "A_B_2025-04 ": ("iso", "A_B", "2025-04"),
        "Dr X _APRIL_2025": ("named", "Dr X ", "2025-04"),
        "May_2024_2025-12": ("iso", "May_2024", "2025-12"),
    }
    invalid = [
        "_2025-04",
        "X_2025-13",
        "X_Apr_2025",
        "April_2025",
        "X_2025-4",
        "TOTAL",
        None,
    ]
    expected |= dict.fromkeys(invalid, ("invalid", None, None))
    assert (
        read(spark, lambda cell: F.struct(*parse_match_key(cell).values()), expected)
        == expected
    )
