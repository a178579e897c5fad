"""Test column expressions against exact reference calculations in Python."""

import itertools
import math
import re
import sys
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from cohortspark.functions.arithmetic import (
    rounded_quotient,
    round_half_even,
    to_utc_date,
)
from cohortspark.functions.cleaning import (
    WHITE_SPACE,
    missing_to_null,
    normalize_sex,
    strip,
    parse_whole_number,
)
from cohortspark.functions.distributions import (
    chi_square_tail,
    exact_u_p_value,
    two_sided_normal_tail,
)
from cohortspark.functions.sql_text import identifier, literal
from cohortspark.session import create_small_dataframe


def evaluate(spark, expression, rows, schema):
    column = expr(expression) if isinstance(expression, str) else expression
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema).select(column).collect()
    ]


def evaluate_on_strings(spark, expression, texts):
    return evaluate(spark, expression, [(text,) for text in texts], "x string")


def parse_numbers(spark, texts):
    return [
        "bad" if value != value else value
        for value in evaluate_on_strings(spark, parse_whole_number("x"), texts)
    ]


def test_missing_tokens_are_matched_case_sensitively_before_stripping(spark):
    cleaned = evaluate_on_strings(
        spark,
        strip(missing_to_null("x")),
        ["NA", " NA ", "None", "none", "", " \t", None],
    )
    assert cleaned == [None, "NA", None, "none", None, "", None]


def test_strip_removes_all_and_only_unicode_whitespace(spark):
    separators = {chr(code) for code in range(0x1C, 0x20)}
    assert (
        set(WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )
    texts = [f"{WHITE_SPACE}a b{WHITE_SPACE}", "\N{ZERO WIDTH SPACE}à"]
    assert evaluate_on_strings(spark, strip("x"), texts) == ["a b", texts[1]]


def test_normalize_sex_returns_first_character_after_uppercasing(spark):
    texts = ["female", "unknown", "ß", "女", "", None]
    assert evaluate_on_strings(spark, normalize_sex("x"), texts) == [
        "F",
        "U",
        "S",
        "女",
        None,
        None,
    ]


def test_parse_whole_number_handles_edge_cases(spark):
    cases = {
        **{
            "3": 3,
            "+3": 3,
            "3.": 3,
            "3.0": 3,
            "0057": 57,
            "-4": -4,
            "1e3": 1000,
            ".5e1": 5,
            "1200E-2": 12,
        },
        **{"1\n": 1, "\N{NO-BREAK SPACE}12e1\t": 120, "NA": None},
        **{
            "0e99999999999999999999": 0,
            "0.0e-7": 0,
            "999999999999999": 10**15 - 1,
            "0" * 50 + "1": 1,
        },
        **dict.fromkeys(
            [
                "3.5",
                "1e15",
                "-1e15",
                "1e400",
                "1e-400",
                "3.00000000000000000001",
                "9" * 60,
            ],
            "bad",
        ),
        **dict.fromkeys(
            [
                "",
                ".",
                "e3",
                "1e",
                "12d",
                "1,234",
                "1 2",
                "0x1F",
                "Infinity",
                "--1",
                "1\n2",
                "٣",
                None,
            ]
        ),
    }
    assert parse_numbers(spark, cases) == list(cases.values())


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0159]{0,9}\.?[05]{0,4}([eE][+-]?[0-9]{0,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_whole_number_matches_exact_fractions(spark, texts):
    def reference_parse(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            return None
        value = Fraction(text)
        return value if value.denominator == 1 and abs(value) < 10**15 else "bad"

    assert parse_numbers(spark, texts) == list(map(reference_parse, texts))


def test_rounded_quotient_rounds_half_away_from_zero(spark):
    pairs = [(count, 20_000) for count in range(-50, 2000)]
    pairs += [
        (1, 800),
        (1, -800),
        (0, 5),
        (2**62, 2**63 - 1),
        (-(2**63), 2**62),
        (10**16, 8 * 10**18),
        (3, 0),
    ]

    def reference_percentage(count, total):
        hundredths = Fraction(10_000 * count, total)
        return (
            math.copysign(math.floor(abs(hundredths) + Fraction(1, 2)), hundredths)
            / 100
        )

    rounded = evaluate(
        spark, rounded_quotient("a", "b", times=100), pairs, "a bigint, b bigint"
    )
    assert rounded == [
        reference_percentage(count, total) if total else None for count, total in pairs
    ]


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.375, 1.015, 2.675, -0.125, 24.725]
    assert evaluate(
        spark, round_half_even("x"), [(x,) for x in values], "x double"
    ) == list(np.round(values, 2))


def test_to_utc_date_ignores_session_time_zone(crowded):
    micros = [(-1,), (0,), (86_400_000_000 - 1,), (None,)]
    dates = evaluate(crowded, to_utc_date("timestamp_micros(x)"), micros, "x bigint")
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), None]


def test_literal_and_identifier_escape_special_characters(spark):
    text = "it's a \\ `test` ${spark.master}"
    df = spark.range(1).selectExpr(f"{literal(text)} AS {identifier('a`b.c')}")
    assert df.first().asDict() == {"a`b.c": text}


def test_normal_tail_is_accurate_for_extreme_z_scores(spark):
    z_scores = [*np.linspace(-37, 37, 593), 2.4999, 1e-9]
    p_values = evaluate(
        spark, two_sided_normal_tail("z"), [(z,) for z in z_scores], "z double"
    )
    np.testing.assert_allclose(
        p_values, [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], rtol=1e-12
    )


def test_chi_square_tail_matches_tabulated_values(spark):
    critical_values = {
        1: 3.841458820694124,
        2: 5.991464547107979,
        9: 16.918977604620448,
        100: 124.34211340400407,
    }
    critical_cases = [(statistic, dof) for dof, statistic in critical_values.items()]
    cases = [*critical_cases, (0.0, 3), (1200.0, 2), (2000.0, 2000)]
    p_values = evaluate(spark, chi_square_tail("x", "k"), cases, "x double, k bigint")
    np.testing.assert_allclose(
        p_values[:-1], [0.05] * 4 + [1, math.exp(-600)], rtol=1e-10
    )
    assert p_values[-1] == pytest.approx(0.4958, abs=1e-4)


def exact_p_values(spark, cases):
    return evaluate(
        spark,
        exact_u_p_value(col("m"), col("n"), col("u")),
        cases,
        "m bigint, n bigint, u bigint",
    )


def test_exact_u_p_value_matches_full_enumeration(spark):
    expected = {}
    for m, n in [(1, 1), (1, 30), (2, 60), (3, 40), (4, 35), (5, 9), (8, 8), (8, 10)]:
        u_values = np.array(
            [
                sum(ranks) - m * (m - 1) // 2
                for ranks in itertools.combinations(range(m + n), m)
            ]
        )
        expected |= {
            (m, n, u): min(1, 2 * np.mean(u_values <= u)) for u in range(m * n // 2 + 1)
        }
    np.testing.assert_allclose(
        exact_p_values(spark, list(expected)), list(expected.values()), rtol=1e-12
    )


def test_exact_u_p_value_scales_to_very_large_arm(spark):
    # For large n, U / n converges to a sum of m uniform variables, which is below 1 with probability 1 / m!.
    n = 10**12
    assert exact_p_values(spark, [(8, n, n)]) == [
        pytest.approx(2 / math.factorial(8), rel=1e-9)
    ]
