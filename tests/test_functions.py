import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, transform

from tests.builders import csv_line, create_df
from tillsight.functions.csv_text import field_at, parse_field, split_fields
from tillsight.functions.flags import is_approved, is_authorised
from tillsight.functions.periods import month_label, slot_start
from tillsight.functions.ratios import fraction, percent, percentage_point_change
from tillsight.model import DATE, INT, MONEY, TIMESTAMP


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in create_df(spark, schema, rows).select(expression).collect()
    ]


def round_half_away_from_zero(value: Fraction) -> float:
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return (hundredths if value >= 0 else -hundredths) / 100


def test_percent_rounds_small_ratios_exactly(spark):
    pairs = [
        (n, d) for d in (1, 3, 7, 32, 160, 800, 20_000, -32) for n in range(-210, 210)
    ]
    expected = [round_half_away_from_zero(Fraction(100 * n, d)) for n, d in pairs]
    assert evaluate(spark, "n long, d long", pairs, percent("n", "d")) == expected


def test_percent_distinguishes_rounding_ties_from_near_ties_in_large_totals(spark):
    total = Decimal(2 * 10**20)
    tie = Decimal(10**16)
    cent = Decimal("0.01")
    rows = [(tie, total), (tie - cent, total)]
    assert evaluate(
        spark, "n decimal(25,2), d decimal(25,2)", rows, percent("n", "d")
    ) == [0.01, 0]


def test_percentage_point_change_does_not_overflow_on_large_counts(spark):
    counts = (
        3_600_000_000_001,
        4_000_000_000_000,
        1_700_000_000_000,
        2_000_000_000_003,
    )
    expected = round_half_away_from_zero(
        100 * (Fraction(*counts[2:]) - Fraction(*counts[:2]))
    )
    change = percentage_point_change("a", "b", "c", "d")
    assert evaluate(spark, "a long, b long, c long, d long", [counts], change) == [
        expected
    ]


@pytest.mark.parametrize("ratio", [fraction, percent])
def test_ratios_are_null_on_a_zero_denominator(spark, ratio):
    assert evaluate(spark, "n long, d long", [(1, 0), (0, 0)], ratio("n", "d")) == [
        None,
        None,
    ]


def test_is_approved_and_is_authorised_accept_different_status_variants(spark):
    rows = [
        ("Approved",),
        ("APPROVED",),
        ("Approved ",),
        (" Approved",),
        ("Authorized",),
    ]
    schema = "authorisation_status string"
    assert evaluate(spark, schema, rows, is_approved()) == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert evaluate(spark, schema, rows, is_authorised()) == [
        True,
        True,
        False,
        False,
        True,
    ]


def test_periods_ignore_session_time_zone_dst_transitions(spark):
    rows = [
        (datetime(2025, 3, 9, 2, 44, 59),),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999),),
    ]
    assert evaluate(spark, "t timestamp_ntz", rows, slot_start("t", 30)) == [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 30),
    ]
    assert evaluate(spark, "t timestamp_ntz", rows, month_label("t")) == [
        "2025-03",
        "1969-12",
    ]


def test_slot_length_must_evenly_divide_an_hour():
    with pytest.raises(ValueError):
        slot_start("t", 45)


def parse_csv_fields(spark, lines):
    fields = split_fields(col("line"))
    values = transform(fields, lambda _, index: field_at(fields, index))
    return evaluate(spark, "line string", [(line,) for line in lines], values)


def test_csv_fields_round_trip_with_any_quoting(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('",\\ aé😀', k=rng.randrange(5)))
            for _ in range(2 + i % 4)
        ]
        for i in range(2000)
    ]
    assert (
        parse_csv_fields(
            spark, [csv_line(record, rng.randrange(2)) for record in records]
        )
        == records
    )


def test_malformed_quoting_returns_null(spark):
    assert (
        parse_csv_fields(spark, ['a,"b', 'a,b"c', '"a"b,c', '"a"",b', ' "a",b'])
        == [None] * 5
    )


def test_splits_long_lines_without_truncation(spark):
    records = [['"' * 200_000, "end"], ["a,b"] * 3_000]
    assert parse_csv_fields(spark, map(csv_line, records)) == records


@pytest.mark.parametrize(
    ("kind", "good", "value", "bad"),
    [
        (INT, "-007", -7, ["+7", "7.0", " 7", "7\n", "2147483648", "٧", ""]),
        (
            MONEY,
            "1204.5",
            Decimal("1204.50"),
            ["1,204.50", "1.005", "1e3", "10000000000000"],
        ),
        (
            DATE,
            "2024-02-29",
            date(2024, 2, 29),
            ["2025-02-29", "2025-2-9", "0000-01-01", "2025"],
        ),
        (
            TIMESTAMP,
            "2025-03-09 02:30:00",
            datetime(2025, 3, 9, 2, 30),
            [
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30:00Z",
            ],
        ),
    ],
)
def test_parse_field_enforces_strict_formats(spark, kind, good, value, bad):
    rows = [(text,) for text in (good, *bad)]
    parsed = evaluate(spark, "text string", rows, parse_field(col("text"), kind))
    assert parsed == [value, *[None] * len(bad)]
