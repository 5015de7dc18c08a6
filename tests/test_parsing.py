"""Tests for parsing numbers and category paths from listing text, and for exact arithmetic."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from shelfscout.functions import exact, parsing
from shelfscout.sources.tables import small_table


def evaluate_sql_expr(spark, sql_expr, texts):
    df = small_table(spark, [(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", sql_expr).collect())


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            parsing.parse_money,
            {
                "₹1,39,900": Decimal(139900),
                " ₹012.505 ": Decimal("12.51"),
                "-₹0.005": Decimal("-0.01"),
                "₹99,999,999.99": Decimal("99999999.99"),
                **dict.fromkeys(
                    [
                        None,
                        "",
                        "₹",
                        ".",
                        "$14.50",
                        "₹1-₹2",
                        "₹१२",
                        "1\n",
                        "₹100,000,000",
                        "1 000",
                    ]
                ),
            },
        ),
        (
            parsing.parse_percent,
            {
                "64%": 0.64,
                "-5%": -0.05,
                "130": 1.3,
                "1000%": None,
                "half": None,
                None: None,
            },
        ),
        (
            parsing.parse_rating,
            {"4.3": Decimal("4.3"), "5.004": 5, "4,3": 0, "n/a": 0, None: 0},
        ),
        (
            parsing.parse_count,
            {
                "12,345": 12345,
                "-3": -3,
                "7.5": 0,
                "7.": 0,
                "1.2K": 0,
                "2147483648": 0,
                None: 0,
            },
        ),
    ],
)
def test_parsers(spark, parse, cases):
    assert evaluate_sql_expr(spark, parse("text"), cases) == cases


def test_parsers_match_python_reference_on_random_input(spark):
    rng = random.Random(3)
    texts = {
        "".join(rng.choices("0123456789" * 2 + "..,+- ₹\t٣e", k=rng.randrange(12)))
        for _ in range(20_000)
    }

    def parse_money_reference(text):
        text = re.sub("[₹,]", "", text).strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
            return None
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return amount if abs(amount) < 10**8 else None

    def parse_count_reference(text):
        text = text.replace(",", "").strip(" ")
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else 0
        )

    assert evaluate_sql_expr(spark, parsing.parse_money("text"), texts) == {
        text: parse_money_reference(text) for text in texts
    }
    assert evaluate_sql_expr(spark, parsing.parse_count("text"), texts) == {
        text: parse_count_reference(text) for text in texts
    }


def test_parses_and_converts_other_currencies(spark):
    usd_expr = parsing.convert_currency(
        parsing.parse_money("text", symbols="€'"), Decimal("1.085")
    )
    assert evaluate_sql_expr(spark, usd_expr, ["€1'000", "₹5"]) == {
        "€1'000": 1085,
        "₹5": None,
    }


def test_path_parsing_preserves_whitespace_and_empty_levels(spark):
    levels_expr = f"array({', '.join(parsing.path_level('text', level, '?') for level in (1, 2, 3))})"
    cases = {
        "a|b|c|d": ["a", "b", "c"],
        "a": ["a", "?", "?"],
        "a|": ["a", "", "?"],
        " a ||c": [" a ", "", "c"],
        "": ["", "?", "?"],
        None: ["?", "?", "?"],
    }
    assert evaluate_sql_expr(spark, levels_expr, cases) == cases
    assert evaluate_sql_expr(spark, parsing.split_path("text"), ["a||", None]) == {
        "a||": ["a", "", ""],
        None: None,
    }


def test_percentages_round_half_up_without_double_rounding(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-40, 41)
        for denominator in (-2000, -16, -3, 0, 7, 16, 2000, 10**6)
    ]
    df = small_table(spark, pairs, "part bigint, whole bigint")
    for numerator, denominator, result in df.select(
        "*", exact.rounded_percent(df.part, df.whole, 1)
    ).collect():
        expected = (
            float(
                (Decimal(100 * numerator) / denominator).quantize(
                    Decimal("0.1"), ROUND_HALF_UP
                )
            )
            + 0.0
            if denominator
            else None
        )
        assert repr(result) == repr(expected)


def test_comparable_mean_gives_same_comparison_results_as_exact_mean(spark):
    pairs = [(Decimal(total), count) for total in range(-30, 31) for count in (1, 3, 7)]
    df = small_table(spark, pairs, "total decimal(28,0), count bigint")
    for total, count, mean in df.select(
        "*", exact.mean_as_comparable_decimal("total", "count")
    ).collect():
        exact_mean, comparable_mean = (
            Fraction(total) / count,
            Fraction(mean) * exact.FIXED_POINT_SCALE,
        )
        assert all(
            (units < exact_mean, units == exact_mean)
            == (units < comparable_mean, units == comparable_mean)
            for units in range(-31, 32)
        )
