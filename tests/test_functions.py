import datetime as dt

import pytest
from pyspark.sql import functions as F
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.text import feature_map, flag, license_names, set_items
from tallyhouse.functions.times import to_naive_utc, utc


@pytest.fixture
def apply(frame):
    """Return a helper that applies a column function to strings and maps each input to its result."""
    return lambda func, inputs: dict(
        frame("s string", zip(inputs)).select("s", func(F.col("s"))).collect()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_parses_timestamps_to_naive_utc_in_any_session_timezone(apply, settings, zone):
    expected = {
        "2024-01-01 01:30:00+02": dt.datetime(2023, 12, 31, 23, 30),
        "2024-01-01 20:00:00.000001-08": dt.datetime(2024, 1, 2, 4, 0, 0, 1),
        "2024-01-01 05:30:00.5+05:30": dt.datetime(2024, 1, 1, 0, 0, 0, 500_000),
        "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        "2024-11-03 09:30:00+00": dt.datetime(2024, 11, 3, 9, 30),
        **dict.fromkeys(
            [None, "", "2024", "now", "2024-02-30 00:00:00", "2024-01-01 00:00:00+99"]
        ),
    }
    with settings({"spark.sql.session.timeZone": zone}):
        assert apply(utc, expected) == expected


def test_converts_aware_datetime_to_naive_utc():
    assert to_naive_utc(
        dt.datetime.fromisoformat("2025-01-01 01:00+02:00")
    ) == dt.datetime(2024, 12, 31, 23)


def test_parses_only_t_and_f_as_booleans(apply):
    expected = {"t": True, "f": False, "T": None, "true": None, " t": None, None: None}
    assert apply(flag, expected) == expected


def test_set_items(apply):
    expected = {"{}": [], "{a, b,,a}": ["a", "b"], "{A,a}": ["A", "a"], None: None}
    assert apply(set_items, expected) == expected


def test_feature_map_returns_null_unless_fully_valid(apply):
    # The malformed JSON values are synthetic test data.
    invalid_inputs = [
        None,
        "",
        "[]",
        '{"a": [',
        '{"a": 5, "b": ["c"]}',
        '{"b": ["c"], "a": "x"}',
    ]
    expected = {
        '{"a": ["b"], "b": []}': {"a": ["b"], "b": []},
        "{}": {},
        **dict.fromkeys(invalid_inputs),
    }
    assert apply(feature_map, expected) == expected


def test_license_names(apply):
    expected = {
        "MIT/Apache-2.0": ["mit", "apache-2.0"],
        "(A OR B) AND a WITH c": ["a", "b"],
        "or": ["(none)"],
        None: ["(none)"],
    }
    assert apply(license_names, expected) == expected


def test_percent_rounds_half_to_even_and_handles_zero_denominator(frame):
    percent_df = frame("part long, whole long", [(1, 800), (3, 800), (1, 0)]).select(
        percent("part", "whole", 2)
    )
    assert [row[0] for row in percent_df.collect()] == [0.12, 0.38, None]
