"""Test approximate queries, resampling and the Hodges-Lehmann estimator against brute-force references."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from cohortspark.operators import ordered
from cohortspark.operators.permutation import sample_hypergeometric, permutation_test
from cohortspark.operators.rank_tests import Arms
from cohortspark.operators.shift import hodges_lehmann
from cohortspark.queries import comparisons, measurements, sheets
from cohortspark.queries.shared_sql import CLEANED_CTE, COHORT_PREDICATE
from tests.compare import assert_same_rows, open_duckdb, query_trial


def arms_by_group(shares: pd.DataFrame, keys) -> dict:
    """Return the responder and non-responder percentages for each group that has both arms."""
    groups = {
        name: tuple(
            rows.percentage[rows.response == arm].to_numpy() for arm in ("yes", "no")
        )
        for name, rows in shares.groupby(keys)
    }
    return {
        name: (yes, no) for name, (yes, no) in groups.items() if len(yes) and len(no)
    }


def reference_hodges_lehmann(yes: np.ndarray, no: np.ndarray) -> tuple:
    differences = np.sort((yes[:, None] - no).ravel())
    k = int(
        np.floor(
            differences.size / 2
            - 1.96 * np.sqrt(differences.size * (len(yes) + len(no) + 1) / 12)
        )
    )
    ci_bounds = (differences[k - 1], differences[-k]) if k >= 1 else (None, None)
    return len(yes), len(no), np.median(differences), *ci_bounds


def test_shift_estimate_matches_pairwise_reference(trial_run):
    session, trial_dir = trial_run
    groups = arms_by_group(query_trial(trial_dir, "FROM cohort_shares"), "population")
    shifts = {
        row[0]: row[1:]
        for row in comparisons.shift_estimate(session, trial_dir).collect()
    }
    assert shifts == {
        name: approx(reference_hodges_lehmann(*arms), abs=1e-7)
        for name, arms in groups.items()
    }


def test_hodges_lehmann_handles_edge_case_distributions(either_session, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 4)
    rng = np.random.default_rng(4)
    groups = {
        "single values": ([1.5], [0.25]),
        "constant": ([2.0] * 90, [2.0] * 70),
        "two far modes": ([0.0] * 50 + [1e6] * 50, rng.normal(size=200)),
        "one against many": ([0.1], rng.normal(size=900)),
        "tiny against wide": (rng.normal(0, 1e-5, 300), rng.standard_cauchy(400)),
        "decimal grid": (
            rng.integers(0, 300, 500) / 10,
            rng.integers(0, 300, 500) / 10,
        ),
    }
    rows = [
        (name, arm, float(x))
        for name, arms in groups.items()
        for arm, xs in zip(("yes", "no"), arms)
        for x in xs
    ]
    df = either_session.createDataFrame(
        pd.DataFrame(rows, columns=["name", "arm", "x"])
    )
    shifts = {
        row[0]: row[1:]
        for row in hodges_lehmann(df, "name", Arms("arm"), "x").collect()
    }
    for name, (yes, no) in groups.items():
        assert shifts[name] == approx(
            reference_hodges_lehmann(np.array(yes), np.array(no)), abs=1e-7
        ), name


def test_bootstrap_interval_matches_subject_level_resampling(trial_run):
    session, trial_dir = trial_run
    shares = query_trial(trial_dir, "FROM cohort_shares")
    shares["who"] = pd.factorize(shares.subject)[0]
    n_subjects = shares.who.max() + 1
    weights = np.random.default_rng(5).multinomial(
        n_subjects, np.full(n_subjects, 1 / n_subjects), size=2000
    )

    result = comparisons.bootstrap_median_difference(session, trial_dir).collect()
    assert {row.population for row in result} == set(
        arms_by_group(shares, "population")
    )
    assert any(row.ci_low is not None for row in result)
    for row in result:
        group = shares[shares.population == row.population]
        arms = group[group.response == "yes"], group[group.response == "no"]
        yes, no = ((arm.percentage.to_numpy(), arm.who.to_numpy()) for arm in arms)
        assert (row.n_subjects, row.median_diff) == (
            group.who.nunique(),
            approx(np.median(yes[0]) - np.median(no[0])),
        )
        if min(len(set(yes[1])), len(set(no[1]))) < 20:
            assert (row.ci_low, row.ci_high) == (None, None)
            continue
        resampled = [
            np.median(yes[0].repeat(w[yes[1]])) - np.median(no[0].repeat(w[no[1]]))
            for w in weights
        ]
        bounds = np.quantile(resampled, [0.005, 0.06, 0.94, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def monte_carlo_error(p: float) -> float:
    return 0.003 + 5 * np.sqrt(p * (1 - p) / 2000)


def test_permutation_p_value_matches_reference_stratified_by_project(trial_run):
    session, trial_dir = trial_run
    shares = query_trial(
        trial_dir,
        f"""FROM shares WHERE project IS NOT NULL AND sample_id IN (
            SELECT min(sample_id) FROM described
            WHERE {COHORT_PREDICATE} AND time_from_treatment_start = 0 AND response IN ('yes', 'no') GROUP BY subject)""",
    )
    groups = arms_by_group(shares, "population")
    rng = np.random.default_rng(6)
    result = comparisons.subject_permutation_test(session, trial_dir).collect()
    assert {row.population for row in result} == set(groups)
    for row in result:
        yes, no = groups[row.population]
        yes_sums, expected_sum = np.zeros(10_000), 0
        for _, project in shares[shares.population == row.population].groupby(
            "project"
        ):
            labels = np.tile(project.response == "yes", (len(yes_sums), 1))
            yes_sums += rng.permuted(labels, axis=1) @ project.percentage.to_numpy()
            expected_sum += labels[0].sum() * project.percentage.mean()
        p = np.mean(
            np.abs(yes_sums - expected_sum) >= abs(yes.sum() - expected_sum) - 1e-9
        )
        assert (row.n_subjects, row.mean_diff) == (
            len(yes) + len(no),
            approx(yes.mean() - no.mean()),
        )
        assert row.p_value == approx(p, abs=monte_carlo_error(p))


def test_permutations_stay_uniform_when_stratum_is_split_into_blocks(crowded):
    crowded.conf.set("spark.cohortspark.taskRows", "3")
    values = np.arange(14.0) ** 2
    yes_units = [3, 8, 10, 11, 13]
    pdf = pd.DataFrame(
        {
            "g": 1,
            "stratum": 1,
            "unit": range(14),
            "arm": np.isin(range(14), yes_units),
            "x": values,
        }
    )
    df = crowded.createDataFrame(pdf)
    arms = Arms("arm", yes=True, no=False)
    result = permutation_test(df, ["g"], "stratum", "unit", arms, "x", shuffles=40_000)
    sums = np.array(
        [sum(subset) for subset in itertools.combinations(values, len(yes_units))]
    )
    exact_p_value = np.mean(
        abs(sums - sums.mean()) >= values[yes_units].sum() - sums.mean()
    )
    assert result.first().p_value == approx(exact_p_value, abs=0.007)


@pytest.mark.parametrize(
    ("good", "bad", "n_draws"),
    [(5, 9, 6), (3, 4, 7), (3 * 10**9, 10**12, 400), (2, 1, 0)],
)
def test_hypergeometric_samples_match_exact_pmf(good, bad, n_draws):
    samples = sample_hypergeometric(
        np.random.default_rng(0), good, bad, np.full(200_000, n_draws)
    )
    combination_counts = [
        math.comb(good, k) * math.comb(bad, n_draws - k)
        for k in range(min(n_draws, 8) + 1)
    ]
    exact_pmf = [count / math.comb(good + bad, n_draws) for count in combination_counts]
    assert [np.mean(samples == k) for k in range(len(exact_pmf))] == approx(
        exact_pmf, abs=0.004
    )


@pytest.mark.parametrize(
    "query",
    [comparisons.bootstrap_median_difference, comparisons.subject_permutation_test],
)
def test_resampling_is_deterministic_across_partitionings(spark, small_trial, query):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    assert_same_rows(
        query(other_session, small_trial), query(spark, small_trial).toArrow()
    )


def test_approx_rank_effects_are_within_tolerance(trial_run):
    session, trial_dir = trial_run
    groups = arms_by_group(
        query_trial(trial_dir, "FROM shares"),
        ["condition", "treatment", "sample_type", "population"],
    )
    effects = {
        row[:4]: row[4:]
        for row in comparisons.approx_rank_effects(session, trial_dir).collect()
    }
    assert effects == {
        name: (
            len(yes),
            len(no),
            approx((np.sign(yes[:, None] - no).mean() + 1) / 2, abs=0.01),
        )
        for name, (yes, no) in groups.items()
    }


def test_approx_quantiles_have_rank_error_within_one_percent(trial_run):
    session, trial_dir = trial_run
    shares = query_trial(trial_dir, "FROM shares WHERE condition IS NOT NULL")
    groups = dict(list(shares.groupby(["condition", "population"]).percentage))
    groups |= {
        (None, name): values for name, values in shares.groupby("population").percentage
    }
    result = measurements.approx_share_quantiles(session, trial_dir).collect()
    assert {row[:2]: row.n for row in result} == {
        name: len(values) for name, values in groups.items()
    }
    for row in result:
        values, estimates = groups[row[:2]], list(row[3:])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.05, 0.25, 0.5, 0.75, 0.95], estimates):
            assert (values < estimate).sum() <= (quantile + 0.01) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * row.n - 1


def test_approx_distinct_counts_are_within_five_percent(trial_run):
    session, trial_dir = trial_run
    exact_counts = open_duckdb(trial_dir).sql(f"""WITH {CLEANED_CTE},
        rows AS (
            SELECT unnest([project, NULL]) AS scope, subject, sample,
                date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month
            FROM cleaned WHERE project != '' AND subject != '' AND sample != '')
        SELECT DISTINCT scope, month, count(*) OVER w, count(DISTINCT subject) OVER w, count(DISTINCT sample) OVER w
        FROM rows WINDOW w AS (PARTITION BY scope ORDER BY month)""")
    estimates = {
        row[:3]: row[3:]
        for row in sheets.approx_distinct_subjects(session, trial_dir).collect()
    }
    assert estimates == {
        row[:3]: approx(row[3:], rel=0.05, abs=2) for row in exact_counts.fetchall()
    }
