"""Tests for column expressions against known values. Emails and malformed strings are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from hailyard.functions import clock
from hailyard.functions.fares import demand_band, dynamic_fare
from hailyard.functions.money import AMOUNT_TYPE
from hailyard.functions.text import fold, is_email, parse_as_type
from hailyard.sources.schemas import DATE, TIMESTAMP_NTZ
from tests.compare import collect_by_key, values


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a column expression and maps each input string to its result."""

    def evaluate(expression, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return collect_by_key(
            df.withColumn("value", expression(F.col("text"))), "text", "value"
        )

    return evaluate


@pytest.mark.parametrize(
    "km, minutes, factor, fare",
    [
        ("10", 20, 1, "24.00"),
        ("10", 20, 1.5, "36.00"),
        ("10", 20, "0.80", "19.20"),
        ("10", 20, 1.255, "30.24"),
        ("1.01", 1, 1.5, "10.08"),
        ("60000000", 0, 1.5, None),
        (None, 20, 1, None),
    ],
)
def test_known_fares(spark, km, minutes, factor, fare):
    assert values(spark.range(1), dynamic_fare(F.lit(km), F.lit(minutes), factor)) == [
        (fare,)
    ]


def test_fares_match_decimal_arithmetic(spark):
    def round_to_cents(amount):
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)

    randrange = Random(3).randrange
    trips = [
        (
            Decimal(randrange(-2000, 9000)) / 100,
            randrange(-60, 300),
            Decimal(randrange(1, 300)) / 100,
        )
        for _ in range(2000)
    ]
    df = spark.createDataFrame(
        trips, "km decimal(8,2), minutes long, factor decimal(3,2)"
    )
    actual = [
        fare for (fare,) in df.select(dynamic_fare(*map(F.col, df.columns))).collect()
    ]
    assert actual == [
        round_to_cents(round_to_cents(5 + km * 3 / 2 + Decimal(minutes) / 5) * factor)
        for km, minutes, factor in trips
    ]


def test_demand_band_hour_ranges_are_inclusive(apply):
    bands = {
        "06:59:59": "low",
        "07:00:00": "peak",
        "09:59:59": "peak",
        "22:59:59": "normal",
        "23:00:00": "low",
    }
    assert (
        apply(
            lambda time: demand_band(
                F.concat(F.lit("2026-03-08 "), time).cast(TIMESTAMP_NTZ)
            ),
            bands,
        )
        == bands
    )


def test_parses_numbers_only_in_plain_decimal_format(apply):
    valid = {
        "12.345": "12.35",
        "-0.005": "-0.01",
        "007": "7.00",
        "999999.994": "999999.99",
    }
    invalid = dict.fromkeys(
        ["999999.995", "1.2e1", "1,5", "+1", ".5", "5.", " 1", "1\n", "１２", "", None]
    )
    assert (
        apply(lambda text: parse_as_type(text, AMOUNT_TYPE), valid | invalid)
        == valid | invalid
    )


def test_parses_only_valid_timestamps_and_dates(apply):
    timestamps = {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)}
    timestamps |= dict.fromkeys(
        [
            "2026-02-29 10:00:00",
            "2026-05-01 24:00:00",
            "2026-05-01T10:00:00",
            "2026-05-01",
        ]
    )
    assert (
        apply(lambda text: parse_as_type(text, TIMESTAMP_NTZ), timestamps) == timestamps
    )
    dates = {
        "2024-02-29": date(2024, 2, 29),
        "2026-02-29": None,
        "2026-5-1": None,
        "2026-05-01 ": None,
    }
    assert apply(lambda text: parse_as_type(text, DATE), dates) == dates


def test_is_email_matches_reference_regex_on_all_short_strings(apply):
    texts = [
        "".join(chars)
        for length in range(10)
        for chars in product("a@.", repeat=length)
    ]
    texts += ["a b@@c.de", "\n@\n\n.\n\n", "a@🚕.de", "a@🚕🚕.de"]
    assert apply(is_email, texts) == {
        text: bool(re.fullmatch(r"(?s).+@..+\...+", text)) for text in texts
    }


def test_rejects_long_invalid_email_without_backtracking(apply):
    assert list(apply(is_email, ["@" * 300_000]).values()) == [False]


def test_folding_ignores_case_accents_and_trailing_spaces_only(apply):
    equivalent_texts = ["José", "jose ", "JOSÉ", "jOsÈ  "]
    distinct_texts = ["jose", " jose", "jose\t", "josé\n", "joze"]
    assert len(set(apply(fold, equivalent_texts).values())) == 1
    assert len(set(apply(fold, distinct_texts).values())) == len(distinct_texts)


def test_elapsed_minutes_truncates_wall_clock_time_toward_zero(apply):
    start = F.lit("2026-03-08 01:59:30").cast(TIMESTAMP_NTZ)
    minutes = {
        "2026-03-08 02:00:29.9": 0,
        "2026-03-08 02:01:29": 1,
        "2026-03-08 03:59:30": 120,
        "2026-03-08 01:58": -1,
    }
    assert (
        apply(
            lambda end: clock.elapsed_minutes(start, end.cast(TIMESTAMP_NTZ)), minutes
        )
        == minutes
    )


def test_moment_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        clock.moment(datetime(2026, 6, 1))
