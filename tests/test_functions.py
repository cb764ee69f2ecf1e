"""Tests for the date, timestamp, numeric and string functions."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows
from tests.samples import make_df
from tillroll.functions import times
from tillroll.functions.numbers import amount, percent_of, calculate_royalty
from tillroll.functions.text import catalog_category_id, folded, object_name

CASES = {
    times.month_of: {
        "2024-01-31T23:30:00-07:00": "2024-01",
        "pending": "pending",
        "": "",
    },
    times.zone_of: {
        "2024-01-19T02:54:18-07:00": "-07:00",
        "2024-01-19T02:54:18Z": "Z",
        "2024-01-19T02:54:18.123-07:00": ".123-0",
        "2024-01-19": "",
        None: None,
    },
    times.utc_seconds: {
        "1970-01-01T05:30:00+05:30": 0,
        "1969-12-31T23:59:59.999999999Z": -1,
        "1970-01-01T00:00:00-18:00": 64_800,
        "1970-01-01T00:00:00-18:01": None,
        "1970-01-01T00:00:00": None,
        "1970-01-01T00:00:60Z": None,
        "1970-01-01T00:00:00Z\n": None,
        "1970-02-29T00:00:00Z": None,
    },
    times.clock_seconds: {
        "1970-01-01T01:00:00+05:30": 3_600,
        "1970-01-01T01:00:00": None,
    },
    times.real_date: {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-30": None,
        "2024-2-9": None,
    },
    amount: {
        "-999999999.9999": Decimal("-999999999.9999"),
        "5": Decimal(5),
        **dict.fromkeys(
            ["4,99", " 5", "5\n", "5.", ".5", "1e3", "0.00001", "1000000000", ""]
        ),
    },
    catalog_category_id: {
        "CAT.06": "CAT.006",
        "CAT.006": "CAT.0006",
        "CAT.7.2": "CAT.07.02",
        "CAT.misc": "CAT.misc",
    },
    folded: {"  AÉ\t ": "aÉ\t"},
    object_name: {"a": "events/event-a.json", None: "events/event-None.json"},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_on_string_input(spark, function):
    cases = CASES[function].items()
    assert_rows(
        make_df(spark, "text string", cases).select("text", function("text")), cases
    )


def test_percent_of_returns_null_for_zero_denominator_or_null_input(spark):
    df = make_df(spark, "part long, whole long", [(1, 4), (1, 0), (1, None), (None, 4)])
    assert_rows(
        df.select(percent_of("part", "whole")), [(25.0,), (None,), (None,), (None,)]
    )


def test_royalties_are_not_rounded(spark):
    revenue = Decimal("123456789012345.6789")
    rate = Decimal("0.3333")
    df = make_df(spark, "revenue decimal(38,4), rate decimal(18,4)", [(revenue, rate)])
    assert_rows(df.select(calculate_royalty("revenue", "rate")), [(revenue * rate,)])


def test_month_helpers_handle_year_boundary():
    assert times.previous_month(date(2024, 1, 1)) == "2023-12"
    assert times.next_month_start(date(2023, 12, 31)) == date(2024, 1, 1)
