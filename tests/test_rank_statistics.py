"""Test rank statistics, false discovery rate correction and box plots against known results."""

import numpy as np
import pytest
from pytest import approx

from cohortspark.operators.false_discovery import benjamini_hochberg, flag_significant
from cohortspark.operators.quantiles import BoxPlot, exact_quantiles
from cohortspark.operators.rank_tests import (
    Arms,
    kruskal_wallis,
    mann_whitney,
    van_elteren,
)
from cohortspark.plans.comparisons import compare_populations
from cohortspark.session import create_small_dataframe
from tests.compare import collect_rows, collect_sorted_rows


def make_two_arm_df(spark, groups):
    rows = [
        (name, arm, value)
        for name, arms in groups.items()
        for arm, values in zip(("yes", "no"), arms)
        for value in values
    ]
    return create_small_dataframe(
        spark, rows, "population string, response string, percentage double"
    )


def test_mann_whitney_exact_asymptotic_and_degenerate_cases(spark):
    cases = {
        "separated": (([1, 2, 3], [4, 5, 6]), (0, True, 0.1)),
        "interleaved": (([10, 20], [5, 15]), (3, True, 2 / 3)),
        "one small arm": (([1, 2], range(3, 13)), (0, True, 1 / 33)),
        "both above eight": (
            (range(1, 10), range(10, 19)),
            (0, False, 0.0004122948020616911),
        ),
        "ties": (([1, 2, 2, 3], [2, 3, 4, 5]), (2.5, False, 0.13665824773814753)),
        "all equal": (([5, 5], [5, 5]), (2, False, 1)),
        "empty arm": (([1, 2], [None, float("nan")]), (None, None, None)),
    }
    df = make_two_arm_df(spark, {name: arms for name, (arms, _) in cases.items()})
    results = mann_whitney(df, ["population"], Arms("response"), "percentage").collect()
    assert {row.population: (row.u, row.is_exact, row.p_value) for row in results} == {
        name: approx(expected, abs=1e-15) for name, (_, expected) in cases.items()
    }


def test_u_statistic_matches_pair_count_and_p_value_is_symmetric(either_session):
    rng = np.random.default_rng(2)
    groups = {
        str(n): (rng.integers(0, n, n), rng.integers(0, n + 3, 2 * n))
        for n in (1, 2, 5, 40, 300)
    }
    df = make_two_arm_df(either_session, groups)
    original, swapped = (
        mann_whitney(df, ["population"], Arms("response", *arms), "percentage")
        .toPandas()
        .set_index("population")
        for arms in (("yes", "no"), ("no", "yes"))
    )
    for name, (yes, no) in groups.items():
        assert (
            original.u[name]
            == (yes[:, None] > no).sum() + (yes[:, None] == no).sum() / 2
        )
        assert original.u[name] + swapped.u[name] == len(yes) * len(no)
        assert original.p_value[name] == approx(swapped.p_value[name], rel=1e-12)
        assert (original.median_yes[name], original.median_no[name]) == (
            np.median(yes),
            np.median(no),
        )


def test_compare_populations_matches_scipy_p_values_for_large_arms(spark):
    # U, p-value and adjusted p-value for five tests of 993 vs. 975 values without ties, ordered by p-value.
    expected = [
        ("cd4_t_cell", 515276, 0.013344218813937624, 0.06672109406968812),
        ("b_cell", 459971, 0.055702309738266245, 0.1392557743456656),
        ("nk_cell", 464546, 0.1210507982042857, 0.20175133034047618),
        ("monocyte", 466510, 0.16315013268752876, 0.20393766585941095),
        ("cd8_t_cell", 478176, 0.6390858847346418, 0.6390858847346418),
    ]
    groups = {
        name: ([(u + i) // 993 - (i + 1) / 1000 for i in range(993)], range(975))
        for name, u, _, _ in expected
    }
    comparison_df = compare_populations(make_two_arm_df(spark, groups))
    results = collect_rows(comparison_df.select("population", "u", "p_value", "p_adj"))
    assert results == [approx(row, abs=1e-14) for row in expected]
    assert comparison_df.where("significant").isEmpty()


def test_benjamini_hochberg_takes_cumulative_minimum_and_skips_nulls(spark):
    p_values = [0.01, 0.03, 0.04, 0.04, 0.5, None]
    adjusted_df = benjamini_hochberg(
        create_small_dataframe(spark, enumerate(p_values), "id int, p_value double")
    )
    assert [row[2] for row in collect_sorted_rows(adjusted_df)] == approx(
        [0.05, 0.05, 0.05, 0.05, 0.5, None]
    )


def test_benjamini_hochberg_never_lowers_p_values_and_preserves_maximum(spark):
    p_values = np.random.default_rng(16).random(500)
    df = create_small_dataframe(
        spark, zip(np.arange(500) // 5, p_values), "family bigint, p_value double"
    )
    adjusted = benjamini_hochberg(df, ["family"]).toPandas()
    family_max = adjusted.groupby("family").max()
    assert (adjusted.p_adj >= adjusted.p_value).all() and family_max.p_adj.equals(
        family_max.p_value
    )


def test_significance_threshold_is_exclusive(spark):
    df = create_small_dataframe(
        spark, [("a", 0.05), ("b", 0.049), ("c", None)], "family string, p_value double"
    )
    assert [
        row[-1] for row in collect_sorted_rows(flag_significant(df, ["family"]))
    ] == [False, True, False]


def test_constant_values_give_p_value_of_one(spark):
    df = make_two_arm_df(spark, {"a": ([1, 1], [1]), "b": ([1], [1, 1])}).selectExpr(
        "*", "'all' AS everything"
    )
    pooled_df = van_elteren(
        df, ["everything"], "population", Arms("response"), "percentage"
    )
    assert collect_rows(pooled_df) == [("all", 2, 6, 0, 1)]
    assert collect_rows(
        kruskal_wallis(df, ["everything"], "population", "percentage")
    ) == [("all", 2, 6, 0, 1)]


@pytest.mark.parametrize("fraction", [0, 0.1, 0.5, 0.999, 1])
def test_quantiles_interpolate_like_numpy(crowded, fraction):
    values = np.random.default_rng(3).lognormal(size=500).round(1)
    result_df = exact_quantiles(
        make_two_arm_df(crowded, {"a": (values, [None])}),
        ["population"],
        "percentage",
        {"q": fraction},
    )
    assert collect_rows(result_df) == [
        ("a", 500, approx(np.quantile(values, fraction)))
    ]


def test_whiskers_end_at_observed_value_or_quartile(spark):
    groups = {
        "a": [1, 2, 3, 4, 100],
        "b": [1, 2, 3, 10],
        "c": [0, 100, 100, 100],
        "d": [7],
    }
    df = make_two_arm_df(
        spark, {name: (values, []) for name, values in groups.items()}
    ).drop("response")
    box_plot = BoxPlot(df, ["population"], "percentage")
    assert collect_sorted_rows(box_plot.summary()) == [
        ("a", 5, 1, 2, 3, 4, 4),
        ("b", 4, 1, 1.75, 2.5, 4.75, 4.75),
        ("c", 4, 75, 75, 100, 100, 100),
        ("d", 1, 7, 7, 7, 7, 7),
    ]
    assert collect_sorted_rows(box_plot.outliers()) == [
        ("a", 100, "high"),
        ("b", 10, "high"),
        ("c", 0, "low"),
    ]
