"""Test column expressions on hand-computed boundary values, and on generated values against a Python reference."""

from datetime import date, datetime, time
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuadra.functions import bands, dates, masks, numbers, text
from cuadra.policy import PURCHASE_TIERS
from cuadra.reports.retail import NET_AMOUNT_BANDS, DEFAULT_NET_AMOUNT_LABEL
from tests.support import create_df, collect_rows

BIGINTS = st.integers(-(2**63), 2**63 - 1)
DECIMAL_TYPE = "decimal(20,2)"

CASES = {
    "money": (
        DECIMAL_TYPE,
        lambda x: masks.money(x, 5),
        {
            Decimal(0): "      $0",
            Decimal("2.5"): "      $3",
            Decimal("-0.4"): "      $0",
            Decimal(-4321): " -$4.321",
            Decimal("99999.4"): " $99.999",
            Decimal(-99999): "-$99.999",
            Decimal("99999.5"): "########",
            None: None,
        },
    ),
    "money with commas": (
        "bigint",
        lambda x: masks.money(x, 7, ","),
        {1_000_000: " $1,000,000", 100: "       $100"},
    ),
    "grouped": (
        "bigint",
        lambda x: masks.grouped(x, 8),
        {7_654_321: "  7.654.321", -(2**63): "#" * 11},
    ),
    "zero filled": (
        "bigint",
        lambda x: masks.zero_filled(x, 8),
        {4321: " 00.004.321", -7_654_321: "-07.654.321"},
    ),
    "decimal comma": (
        "decimal(9,3)",
        lambda x: masks.format_decimal_comma(x, 4),
        {
            Decimal("0.5"): "    0,50",
            Decimal("-1.005"): "   -1,01",
            Decimal("9999.995"): "########",
            None: None,
        },
    ),
    "national id": (
        "string",
        lambda x: masks.format_national_id(F.lit(12), x),
        {"K": "12-K", None: "12-"},
    ),
    "right aligned": (
        "string",
        lambda x: masks.right_align(x, 3, "*"),
        {"a": "**a", "abcd": "abc", None: None},
    ),
    "long date": (
        "date",
        masks.long_date,
        {
            date(2021, 5, 3): "03 DE MAYO       2021",
            date(987, 9, 30): "30 DE SEPTIEMBRE 0987",
            None: None,
        },
    ),
    "short date": (
        "timestamp_ntz",
        masks.short_date,
        {datetime(2023, 9, 3, 0, 30): "03.sep.2023"},
    ),
    "spaced": (
        "string",
        lambda x: text.spaced(F.lit("a"), x, F.lit("b")),
        {None: "a  b", "": "a  b", "m": "a m b"},
    ),
    "concatenated": (
        "string",
        lambda x: text.concat_text(x, x),
        {None: None, "": None, "a": "aa"},
    ),
    "title case": (
        "string",
        text.title_case,
        {
            "ana-luz o'brien av.sur": "Ana-Luz O'Brien Av.Sur",
            "ÑANDÚ 2B": "Ñandú 2b",
            "a| b|c-  d\ne": "A| B|C-  D\nE",
            None: None,
        },
    ),
    "text after": (
        "string",
        lambda x: text.text_after(x, "@"),
        {"a@b@c": "b@c", "abc": "abc", "abc@": None},
    ),
    "ascii upper": ("string", text.ascii_upper, {"añb": "AñB"}),
    "contains": (
        "string",
        lambda x: text.contains_ignore_case(x, "ó%"),
        {"Ó%": True, "o%": False, "óx": False},
    ),
    "rate": (
        "bigint",
        lambda x: numbers.multiply_rounded(x, Decimal("1.15")),
        {50: 58, -50: -58, 10: 12},
    ),
    "number": (
        "string",
        lambda x: numbers.parse_number(x, 3),
        {
            "-2.5": -3,
            "999.49": 999,
            "999.5": None,
            "1e2": None,
            "1\n": None,
            " 1": None,
            "1.": None,
        },
    ),
    "date": (
        "string",
        dates.parse_date,
        {
            "1-2-2024": date(2024, 2, 1),
            "29-02-2023": None,
            "01-01-0000": None,
            "1-2-24": None,
            "1-2-2024\n": None,
        },
    ),
    "after hours": (
        "string",
        lambda x: dates.is_after(x, time(17, 15)),
        {
            "17:15": False,
            "17:16": True,
            "9:05": False,
            "19:5": True,
            "24:00": None,
            " 18:00": None,
        },
    ),
    "a year back": (
        "date",
        lambda x: dates.shift_months(x, -12),
        {
            date(2021, 2, 28): date(2020, 2, 29),
            date(2020, 2, 28): date(2019, 2, 28),
        },
    ),
    "started years": (
        "date",
        lambda x: dates.started_years(F.lit(date(2000, 3, 15)), x),
        {
            date(2020, 3, 15): 20,
            date(2020, 3, 16): 21,
        },
    ),
    "completed years": (
        "date",
        lambda x: dates.completed_years(F.lit(date(2020, 2, 29)), x),
        {
            date(2021, 2, 27): 0,
            date(2021, 2, 28): 1,
            date(2024, 2, 28): 3,
        },
    ),
    "days across a clock change": (
        "timestamp_ntz",
        lambda x: dates.days_between(F.lit(date(2023, 9, 2)), x),
        {
            datetime(2023, 9, 3): 1,
            datetime(2023, 9, 3, 12): Decimal("1.5"),
        },
    ),
    "last year": (
        "timestamp_ntz",
        lambda x: dates.in_last_year(x, date(2025, 1, 1)),
        {
            datetime(2024, 1, 1): True,
            datetime(2024, 12, 31, 23, 59): True,
            datetime(2025, 1, 1): False,
        },
    ),
    "bands with a gap": (
        DECIMAL_TYPE,
        lambda x: bands.lookup_band(x, NET_AMOUNT_BANDS, DEFAULT_NET_AMOUNT_LABEL),
        {
            Decimal(50_000): "BAJO",
            Decimal("50000.5"): "ALTO",
            Decimal(50_001): "MEDIO",
            None: "ALTO",
        },
    ),
    "tiers with a gap": (
        DECIMAL_TYPE,
        lambda x: F.when(
            bands.in_any_band(x, PURCHASE_TIERS),
            bands.apply_tier_rate(x, PURCHASE_TIERS),
        ),
        {
            Decimal(199_999): None,
            Decimal(200_000): 210_000,
            Decimal("300000.5"): None,
            Decimal(300_001): 321_001,
            Decimal(500_001): 500_001,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_boundary_values(spark, name):
    data_type, expression, expected = CASES[name]
    df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(collect_rows(df.select("x", expression(F.col("x"))))) == expected


def test_multiply_exact_rejects_float_rate(spark):
    with pytest.raises(TypeError):
        numbers.multiply_exact("x", 1.15)


@settings(max_examples=10, deadline=None, database=None)
@given(
    amounts=st.lists(st.decimals(-(10**9), 10**9, places=2), min_size=30),
    digits=st.integers(1, 9),
)
def test_money_matches_python_formatting(spark, amounts, digits):
    width = len(f"-${10**digits - 1:,}")
    df = create_df(spark, f"x {DECIMAL_TYPE}", [(amount,) for amount in amounts])
    for amount, formatted in collect_rows(
        df.select("x", masks.money("x", digits, ","))
    ):
        rounded = int(amount.to_integral_value(ROUND_HALF_UP))
        expected = f"{'-' if rounded < 0 else ''}${abs(rounded):,}".rjust(width)
        assert formatted == (expected if abs(rounded) < 10**digits else "#" * width)


@settings(max_examples=10, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(BIGINTS, st.integers(1, 10**13)), min_size=30))
def test_division_avoids_double_rounding(spark, pairs):
    just_below_half = (4_999_999_999_999, 10**13)
    df = create_df(
        spark, "total bigint, n bigint", [*pairs, just_below_half, (-5, 2), (5, 2)]
    )
    total = numbers.widen_to_decimal("total")
    quotients_df = df.select(
        "total",
        "n",
        numbers.divide_rounded(total, "n"),
        numbers.divide_ceiling(total, "n"),
    )
    for total, count, rounded, ceiling in collect_rows(quotients_df):
        exact = Fraction(total, count)
        assert rounded == floor(abs(exact) + Fraction(1, 2)) * (-1 if exact < 0 else 1)
        assert ceiling == ceil(exact)
