"""Test row-level rules against hand-computed cases and exact Python arithmetic."""

from datetime import date, timedelta
from fractions import Fraction
from itertools import product
from math import floor

import pytest
from pyspark.sql.functions import arrays_overlap, col, struct

from tests.awkward_data import HIGHEST, LOWEST
from tests.support import create_df, settings
from tillhouse.functions import codes, dates, measures, names
from tillhouse.plans.silver import map_code_to_label

MEASURES_SCHEMA = "amount long, quantity long, price long"


def apply(spark, rule, schema, inputs):
    """Evaluate ``rule`` on each input (a tuple or a scalar) and return the results keyed by input."""
    inputs = list(inputs)
    df = create_df(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
        schema,
    )
    return dict(
        zip(
            inputs, (row[0] for row in df.select(rule(*map(col, df.columns))).collect())
        )
    )


def assert_rule_output(spark, rule, schema, expected):
    assert apply(spark, rule, schema, expected) == expected


def int64_or_none(value):
    return value if LOWEST <= value <= HIGHEST else None


def test_amount_and_price_repairs_both_use_raw_values(spark):
    def repair_measures(*columns):
        return struct(
            measures.repaired_amount(*columns), measures.repaired_price(*columns)
        )

    cases = {
        (50, 2, 25): (50, 25),
        (None, 2, 25): (50, 25),
        (0, 2, 25): (50, 25),
        (-50, 2, 25): (50, 25),
        (40, 2, 25): (50, 25),
        (50, 2, None): (50, 25),
        (50, 2, -25): (50, 25),
        (40, 2, -25): (50, 20),
        (50, 2, 0): (0, 25),
        (None, 2, -25): (50, None),
        (-50, 2, None): (None, -25),
        (None, 2, None): (None, None),
        (50, 0, None): (50, None),
        (50, 0, 25): (0, 25),
        (50, None, 25): (50, 25),
        (5, 2, None): (5, 3),
        (-5, 2, None): (None, -3),
    }
    assert_rule_output(spark, repair_measures, MEASURES_SCHEMA, cases)
    assert_rule_output(
        spark,
        measures.measures_conflict,
        MEASURES_SCHEMA,
        {row: row != (50, 2, 25) for row in cases},
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_arithmetic_is_exact_at_int64_boundaries(spark, ansi):
    def expected_amount(amount, quantity, price):
        computed = int64_or_none(quantity * abs(price))
        return computed if computed is not None else amount if amount > 0 else None

    def expected_price(amount, quantity, price):
        if price > 0 or quantity == 0:
            return price if price > 0 else None
        exact_price = Fraction(amount, quantity)
        return int64_or_none(
            floor(abs(exact_price) + Fraction(1, 2)) * (1 if exact_price > 0 else -1)
        )

    rows = list(
        product(
            [LOWEST, -HIGHEST, -2, -1, 0, 1, 2, 2**53 + 1, 2**62 - 1, 2**62, HIGHEST],
            repeat=3,
        )
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rule_output(
            spark,
            measures.repaired_amount,
            MEASURES_SCHEMA,
            {row: expected_amount(*row) for row in rows},
        )
        assert_rule_output(
            spark,
            measures.repaired_price,
            MEASURES_SCHEMA,
            {row: expected_price(*row) for row in rows},
        )
        assert_rule_output(
            spark,
            measures.margin,
            MEASURES_SCHEMA,
            {(a, q, c): int64_or_none(a - q * c) for a, q, c in rows},
        )


def test_int_to_date_matches_python_dates(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = product(
        [1000, 1582, 1900, 2000, 2023, 2024, 9999],
        [*range(14), 99],
        [0, 1, 10, *range(28, 33), 99],
    )
    leap_days = ((year, 2, 29) for year in range(1000, 10_000))
    expected = {
        y * 10_000 + m * 100 + d: date_or_none(y, m, d)
        for y, m, d in (*date_parts, *leap_days)
    }
    wrong_length = dict.fromkeys(
        [None, 0, 5489, 9991231, -20210315, 202103151, LOWEST, HIGHEST]
    )
    assert_rule_output(
        spark,
        lambda _: dates.int_to_date("value"),
        "value long",
        expected | wrong_length,
    )


def test_is_impossible_date_flags_only_eight_character_values(spark):
    flagged = dict.fromkeys([20230229, 20231301, 10000000, -2021031, -1000000], True)
    not_flagged = dict.fromkeys(
        [20240229, None, 0, 2021031, -999999, -20210315, 202103151], False
    )
    assert_rule_output(
        spark,
        lambda _: dates.is_impossible_date("value"),
        "value long",
        flagged | not_flagged,
    )


def test_null_if_after_defaults_cutoff_to_today(spark):
    past = date.today() - timedelta(days=2)
    future = date.today() + timedelta(days=2)
    assert_rule_output(
        spark, dates.null_if_after, "day date", {past: past, future: None, None: None}
    )
    assert_rule_output(
        spark,
        lambda day: dates.null_if_after(day, past),
        "day date",
        {past: past, past + timedelta(days=1): None},
    )


def test_age_increments_on_birthday(spark):
    birthdate = date(2000, 2, 29)
    age_by_date = {
        birthdate: 0,
        date(2010, 2, 28): 9,
        date(2010, 3, 1): 10,
        date(2000, 2, 28): None,
        None: None,
    }
    assert_rule_output(
        spark,
        dates.age_on,
        "born date, day date",
        {(birthdate, day): age for day, age in age_by_date.items()},
    )


@pytest.mark.parametrize(
    "column, expected",
    [
        (
            "cst_gndr",
            {
                " f": "Female",
                "M": "Male",
                "Female": "n/a",
                "F\t": "n/a",
                "": "n/a",
                None: "n/a",
            },
        ),
        ("cst_marital_status", {"s ": "Single", "M": "Married", "Single": "n/a"}),
        (
            "prd_line",
            {
                "M ": "Mountain",
                "r": "Road",
                "S": "Other Sales",
                "t ": "Touring",
                "X": "n/a",
            },
        ),
        ("gen", {" male ": "Male", "F": "Female", "U": "n/a", None: "n/a"}),
        (
            "cntry",
            {
                " US ": "United States",
                "DE": "Germany",
                "de": "de",
                "France ": "France",
                " ": "n/a",
                None: "n/a",
            },
        ),
    ],
)
def test_codes_are_mapped_to_labels(spark, column, expected):
    assert_rule_output(
        spark, lambda _: map_code_to_label(column), f"{column} string", expected
    )


def test_keys_are_parsed_by_position_without_trimming(spark):
    assert_rule_output(
        spark,
        codes.category_id,
        "key string",
        {"AB-CD-E-1": "AB_CD", " AB-CD": " AB_C", "A": "A", None: None},
    )
    assert_rule_output(
        spark,
        codes.product_number,
        "key string",
        {"AB-CD-E-1 ": "E-1 ", "AB-CD": "", None: None},
    )
    prefix_cases = {
        "NASK1": "K1",
        "NASNAS1": "NAS1",
        "NAS": "",
        "nasK1": "nasK1",
        " NAS1": " NAS1",
        None: None,
    }
    assert_rule_output(
        spark, lambda key: codes.strip_prefix(key, "NAS"), "key string", prefix_cases
    )
    assert_rule_output(
        spark,
        lambda key: codes.remove_separator(key, "-"),
        "key string",
        {"K-0-1": "K01", "K–1": "K–1"},
    )


def test_names_are_normalized_to_unaccented_lowercase_letters(spark):
    cases = {
        " José\t": "jose",
        "José": "jose",
        "\xa0D'Arcy": "darcy",
        " - ": None,
        None: None,
    }
    assert_rule_output(spark, names.comparable_name, "name string", cases)


def test_names_within_one_edit_share_a_deletion_variant(spark):
    def variants_overlap(left, right):
        return arrays_overlap(
            names.deletion_variants(left), names.deletion_variants(right)
        )

    cases = {
        "marta": True,
        "martha": True,
        "mrata": True,
        "marte": True,
        "mar": False,
        "berta": False,
    }
    assert_rule_output(
        spark,
        variants_overlap,
        "one string, other string",
        {("marta", name): is_match for name, is_match in cases.items()},
    )
