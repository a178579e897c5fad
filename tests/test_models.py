"""Test regression models against in-memory reference fits and simulations with known parameters."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from cohortspark.errors import NotConvergedError
from cohortspark.jobs.models import train_classifier
from cohortspark.models.logistic import fit_logistic
from cohortspark.models.negative_binomial import fit_negative_binomial
from cohortspark.models.random_intercept import fit_random_intercept
from cohortspark.plans.response_models import predict_response
from cohortspark.queries import models
from cohortspark.queries.shared_sql import COHORT_PREDICATE
from cohortspark.schema import CORE_POPULATIONS
from cohortspark.scratch import materialize
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables
from tests.compare import load_profiles, query_trial


def logistic(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def reference_logistic_fit(
    design: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        probs = logistic(design @ beta)
        covariance = np.linalg.inv(design.T * (probs * (1 - probs)) @ design)
        beta += covariance @ design.T @ (labels - probs)
    return beta, np.sqrt(np.diag(covariance))


def test_adjusted_odds_match_reference_fit(trial_run):
    session, trial_dir = trial_run
    shares = query_trial(
        trial_dir,
        f"""FROM shares WHERE sex IN ('M', 'F') AND age BETWEEN 0 AND 120 AND sample_id IN (
            SELECT min(sample_id) FROM described
            WHERE {COHORT_PREDICATE} AND time_from_treatment_start = 0 AND response IN ('yes', 'no') GROUP BY subject)""",
    )
    expected = {}
    for population, rows in shares.groupby("population"):
        labels = (rows.response == "yes").to_numpy()
        if min(labels.sum(), (~labels).sum()) >= 10:
            design = np.column_stack(
                [np.ones(len(rows)), rows.percentage, rows.age, rows.sex == "M"]
            ).astype(float)
            beta, std_errors = reference_logistic_fit(design, labels)
            expected[population] = approx(
                (len(rows), *beta[1:], std_errors[1]), abs=1e-7
            )
    assert expected
    assert {
        row[0]: row[1:]
        for row in models.adjusted_response_odds(session, trial_dir).collect()
    } == expected


def test_logistic_regression_returns_no_estimate_for_separated_or_collinear_data(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=60)
    bernoulli = rng.random(60) < 0.5
    rare_flag = np.arange(60) < 3
    nearly_separated = (x > 0) ^ (np.abs(x) < np.sort(np.abs(x))[4])
    cases = [
        {"x": x, "z": bernoulli, "y": x > 0},
        {"x": x, "z": rare_flag, "y": bernoulli | rare_flag},
        {"x": x, "z": 1, "y": bernoulli},
        {"x": x, "z": 3 * x + 1, "y": bernoulli},
        {"x": x, "z": rng.normal(size=60), "y": nearly_separated},
        {"x": 1e-6 * x + 5, "z": 1e6 * rng.normal(size=60), "y": bernoulli},
    ]
    pdf = pd.concat(
        pd.DataFrame(case).assign(model=i).astype({"z": float})
        for i, case in enumerate(cases)
    )
    fits = fit_logistic(
        materialize(spark.createDataFrame(pdf).coalesce(1)), "model", "y", ["x", "z"]
    )
    assert [fits[i].coefficients is not None for i in range(6)] == [False] * 4 + [
        True
    ] * 2


def mixed_deviance(
    clusters: list, beta: np.ndarray, var_subject: float, var_error: float
) -> float:
    """Compute -2 * log-likelihood, up to a constant, using each cluster's full covariance matrix."""
    total = 0.0
    for design, outcome in clusters:
        covariance = var_subject + var_error * np.eye(len(outcome))
        residuals = outcome - design @ beta
        total += np.linalg.slogdet(covariance)[1] + residuals @ np.linalg.solve(
            covariance, residuals
        )
    return total


def test_repeated_measures_estimates_maximise_full_likelihood(trial_run):
    session, trial_dir = trial_run
    shares = query_trial(
        trial_dir,
        """SELECT population, subject, percentage, 1 AS one, (response = 'yes')::INT AS r,
            time_from_treatment_start AS t, r * t AS rt FROM cohort_shares WHERE t >= 0""",
    )
    sizes = shares.groupby(["population", "subject"]).size().groupby("population")
    result = models.repeated_measures_model(session, trial_dir).collect()
    assert {row[0]: row[1:3] for row in result} == {
        name: (n.sum(), len(n)) for name, n in sizes if (n > 1).sum() >= 20
    }
    for row in sorted(result)[::4]:
        subjects = shares[shares.population == row.population].groupby("subject")
        clusters = [
            (rows[["one", "r", "t", "rt"]].to_numpy(float), rows.percentage.to_numpy())
            for _, rows in subjects
        ]
        estimates = np.array(row[3:])
        fitted_deviance = mixed_deviance(clusters, estimates[:4], *estimates[4:])
        sd = np.sqrt(row.var_error)
        steps = 1e-4 * np.diag([sd, sd, sd / 10, sd / 10, sd**2, sd**2])
        for perturbed in np.vstack([estimates + steps, estimates - steps]):
            assert (
                perturbed[4] < 0
                or mixed_deviance(clusters, perturbed[:4], *perturbed[4:])
                > fitted_deviance
            )


def test_random_intercept_handles_boundary_and_degenerate_cases(spark):
    rng = np.random.default_rng(11)
    cluster = np.repeat(range(30), 2)
    x = np.tile([0.0, 1.0], 30)
    noise = rng.normal(size=30).repeat(2)
    cases = {
        "no error": {"x": x, "y": noise + 2 * x},
        "constant feature": {"x": 1.0, "y": rng.normal(size=60)},
        "no cluster variance": {"x": x, "y": noise * (2 * x - 1)},
    }
    pdf = pd.concat(
        pd.DataFrame(case).assign(name=name, cluster=cluster)
        for name, case in cases.items()
    )
    fits_df = fit_random_intercept(
        spark.createDataFrame(pdf), ["name"], "cluster", "y", ["x"]
    )
    fits = dict(fits_df.select("name", "estimates").collect())
    assert fits["no error"] is None and fits["constant feature"] is None
    assert fits["no cluster variance"] == approx(
        [-noise.mean(), 2 * noise.mean(), 0, noise.var()]
    )


def simulate_counts(
    rng, n_clusters: int, intercept: float, effect: float, variance_params: tuple
) -> pd.DataFrame:
    """Simulate counts with three rows per cluster, except for one skewed cluster with a third of all rows."""
    dispersion, var_site, var_cluster = variance_params
    cluster = np.append(
        np.repeat(range(n_clusters), 3), np.zeros(3 * n_clusters // 2, dtype=int)
    )
    site = cluster % 61
    treated = rng.random(n_clusters)[cluster] < 0.4
    exposure = rng.lognormal(9, 1, len(cluster)).astype(int) + 1
    random_effects = (
        rng.normal(0, var_site**0.5, 61)[site]
        + rng.normal(0, var_cluster**0.5, n_clusters)[cluster]
    )
    mean = exposure * np.exp(intercept + effect * treated + random_effects)
    count = rng.poisson(
        mean * rng.gamma(1 / dispersion, dispersion, len(mean)) if dispersion else mean
    )
    return pd.DataFrame(
        {
            "site": site,
            "cluster": cluster,
            "treated": treated,
            "count": count,
            "exposure": exposure,
        }
    )


def fit_simulations(spark, simulations: list[pd.DataFrame]) -> pd.DataFrame:
    pdf = pd.concat(
        simulation.assign(group=i) for i, simulation in enumerate(simulations)
    )
    return (
        fit_negative_binomial(spark.createDataFrame(pdf))
        .toPandas()
        .sort_values("group")
    )


def test_count_model_recovers_simulated_parameters(spark):
    rng = np.random.default_rng(12)
    true_params = [
        (-2, 0.3, (0.05, 0.04, 0.09)),
        (-8, -0.5, (0.3, 0.1, 0.2)),
        (-4, 0.1, (0, 0, 0)),
    ]
    fits = fit_simulations(
        spark, [simulate_counts(rng, 3000, *params) for params in true_params]
    )
    for fit, (intercept, effect, (dispersion, var_site, var_cluster)) in zip(
        fits.itertuples(), true_params
    ):
        assert fit.effect == approx(effect, abs=3.5 * fit.se) and fit.se < 0.03
        assert fit.intercept == approx(intercept, abs=0.15)
        assert (fit.dispersion, fit.var_cluster) == approx(
            (dispersion, var_cluster), rel=0.2, abs=1e-3
        )
        assert fit.var_site == approx(var_site, rel=0.6, abs=1e-3)


def test_count_model_is_calibrated_under_null_hypothesis(spark):
    rng = np.random.default_rng(13)
    fits = fit_simulations(
        spark, [simulate_counts(rng, 150, -3, 0, (0.05, 0.05, 0.1)) for _ in range(150)]
    )
    z = (fits.effect / fits.se).to_numpy()
    assert abs(z.mean()) < 0.25 and 0.8 < z.std() < 1.2


def test_count_model_returns_no_estimate_for_arm_with_all_zero_counts(spark):
    pdf = simulate_counts(np.random.default_rng(14), 100, -3, 0, (0.05, 0.05, 0.1))
    fits = fit_simulations(spark, [pdf.assign(count=pdf["count"] * pdf.treated)])
    assert (
        fits.n_clusters[0] == 100
        and fits.effect.isna().all()
        and fits.status[0] == "too_few_clusters"
    )


def test_fits_report_non_convergence_at_max_passes(spark):
    counts = simulate_counts(np.random.default_rng(14), 100, -3, 0, (0.05, 0.05, 0.1))
    df = materialize(spark.createDataFrame(counts.assign(group=0)))
    fit = fit_negative_binomial(df, max_passes=1).first()
    assert (fit.status, fit.effect) == ("not_converged", None)
    with pytest.raises(NotConvergedError):
        fit_logistic(df, "group", "treated", ["count"], max_passes=1)


def test_count_model_fits_every_population_with_enough_subjects(trial_run):
    session, trial_dir = trial_run
    fits = (
        models.count_mixed_model(session, trial_dir).toPandas().set_index("population")
    )
    sizes = query_trial(
        trial_dir,
        """SELECT population, count(*) AS n FROM cohort_shares
        WHERE project IS NOT NULL AND count >= 0 AND total_count > 0 GROUP BY ALL""",
    )
    assert fits.n_samples.to_dict() == dict(zip(sizes.population, sizes.n))
    assert fits.p_adj[fits.n_subjects >= 50].between(0, 1).all()


def roc_auc_and_log_loss(labels: np.ndarray, probs: np.ndarray) -> tuple[float, float]:
    auc = (np.sign(probs[labels == 1, None] - probs[labels == 0]).mean() + 1) / 2
    return auc, -np.log(np.where(labels == 1, probs, 1 - probs).clip(min=1e-15)).mean()


def test_classifier_matches_logistic_regression_on_same_folds(trial_run, tmp_path):
    session, trial_dir = trial_run
    cohort_filter = (
        "condition == 'melanoma' and treatment == 'miraclib' and sample_type == 'pbmc'"
    )
    baseline = load_profiles(trial_dir).query(
        f"{cohort_filter} and time_from_treatment_start == 0"
    )
    subjects = (
        baseline.dropna(subset="project")
        .drop_duplicates("subject")
        .sort_values("subject")
    )
    folds = pd.factorize(subjects.project, sort=True)[0] % 5
    labels = subjects.response.map({"yes": 1, "no": 0}).to_numpy(float)
    design = subjects[list(CORE_POPULATIONS[1:])].assign(intercept=1).to_numpy()
    has_label = ~np.isnan(labels)
    reference_probs = np.zeros(len(subjects))
    for fold in range(5):
        beta, _ = reference_logistic_fit(
            design[has_label & (folds != fold)], labels[has_label & (folds != fold)]
        )
        reference_probs[folds == fold] = logistic(design[folds == fold] @ beta)

    tables = TrialTables.open(session, trial_dir)
    store = Store(session, tmp_path)
    scores = train_classifier(tables, store).toPandas().sort_values("subject")
    assert list(scores.subject) == list(subjects.subject) and list(scores.fold) == list(
        folds
    )
    np.testing.assert_array_equal(scores.label, labels)
    auc, loss = roc_auc_and_log_loss(
        labels[has_label], scores.probability.to_numpy()[has_label]
    )
    reference_auc, reference_loss = roc_auc_and_log_loss(
        labels[has_label], reference_probs[has_label]
    )
    assert auc >= reference_auc - 0.04 and loss <= reference_loss + 0.03
    assert store.snapshot().read("response_model_quality").first() == approx(
        (has_label.sum(), loss, auc)
    )

    predictions = predict_response(
        tables, tables["samples"], store.snapshot().read("response_model")
    ).toPandas()
    in_sample_probs = predictions.set_index("sample_id").probability[
        subjects.sample_id[has_label]
    ]
    assert in_sample_probs.mean() == approx(labels[has_label].mean())


def test_classifier_predicts_one_half_when_trained_on_single_class(
    spark, awkward_trial, tmp_path
):
    tables = TrialTables.open(spark, awkward_trial)
    single_class_tables = tables.replacing(
        samples=tables["samples"].where("response != 'no'")
    )
    scores = train_classifier(single_class_tables, Store(spark, tmp_path))
    assert {row.probability for row in scores.collect()} == {0.5}
