"""Regression models of treatment response, for analyses that rank tests do not support."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortspark.functions.distributions import two_sided_normal_tail
from cohortspark.functions.sql_text import (
    columns,
    dot_product,
    double_array,
    double_array_by_key,
)
from cohortspark.models.logistic import fit_logistic
from cohortspark.models.negative_binomial import fit_negative_binomial
from cohortspark.models.random_intercept import fit_random_intercept
from cohortspark.operators.deduplicate import first_per_key
from cohortspark.operators.false_discovery import DEFAULT_ALPHA, flag_significant
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.ordered import number_rows
from cohortspark.operators.rank_tests import Arms
from cohortspark.operators.roc import roc_area
from cohortspark.plans.cohorts import (
    DEFAULT_COHORT,
    Cohort,
    get_cohort_samples,
    get_first_baseline_samples,
    get_samples_with_outcome,
)
from cohortspark.plans.frequencies import get_counts_with_totals, shares
from cohortspark.plans.profiles import compute_profiles
from cohortspark.schema import CORE_POPULATIONS, TIME, VALID_AGE, VALID_SEX
from cohortspark.scratch import materialize
from cohortspark.session import create_small_dataframe
from cohortspark.sources.tables import TrialTables

MIN_SUBJECTS_PER_ARM = 10
MIN_REPEATED_SUBJECTS = 20

_CLASSIFIER_TERMS = {"intercept": "1", **{name: name for name in CORE_POPULATIONS}}
# A weak normal prior (standard deviation 2.5) on the standardised slopes keeps the coefficients finite.
_CLASSIFIER_RIDGE_PENALTY = 1 / 2.5**2


def estimate_adjusted_odds(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Fit a logistic regression of response on baseline share, age and sex for each population.

    Estimates are null when undefined, e.g. if all subjects have the same sex or a share perfectly separates the arms.
    """
    subjects_df = get_first_baseline_samples(tables, cohort).filter(
        f"{VALID_AGE} AND {VALID_SEX}"
    )
    input_df = shares(tables, subjects_df, selective=True).selectExpr(
        "population_id",
        "response = 'yes' AS responded",
        "percentage",
        "age",
        "int(sex = 'M') AS male",
    )
    fits = fit_logistic(
        materialize(input_df),
        "population_id",
        "responded",
        ["percentage", "age", "male"],
        fewest=MIN_SUBJECTS_PER_ARM,
    )
    estimate_columns = ["beta_share", "beta_age", "beta_male", "se_share"]
    result_rows = [
        (
            population_id,
            fit.n_positive + fit.n_negative,
            *(
                [None] * len(estimate_columns)
                if fit.coefficients is None
                else [*fit.coefficients[1:], fit.standard_errors[1]]
            ),
        )
        for population_id, fit in fits.items()
    ]
    schema = ", ".join(
        [
            "population_id bigint, n_subjects bigint",
            *(f"{name} double" for name in estimate_columns),
        ]
    )
    results_df = tables.with_names(
        create_small_dataframe(tables.spark, result_rows, schema), "population"
    )
    return results_df.select("population", "n_subjects", *estimate_columns)


def fit_longitudinal_model(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Regress each population's share on response, time and their interaction, with a random intercept per subject."""
    input_df = shares(
        tables,
        get_samples_with_outcome(tables, cohort).filter(col(TIME) >= cohort.baseline),
        selective=True,
    )
    response_expr = "int(response = 'yes')"
    fits_df = fit_random_intercept(
        input_df,
        ["population"],
        "subject_id",
        "percentage",
        [response_expr, TIME, f"{response_expr} * {TIME}"],
    )
    estimate_columns = [
        "intercept",
        "beta_response",
        "beta_time",
        "beta_interaction",
        "var_subject",
        "var_error",
    ]
    return fits_df.filter(f"n_repeated >= {MIN_REPEATED_SUBJECTS}").selectExpr(
        "population",
        "n_rows AS n_samples",
        "n_clusters AS n_subjects",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(estimate_columns)),
    )


def estimate_differential_abundance(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Run a Wald test of response on each population's raw counts, with random effects for project and subject.

    Unlike a test of shares, this accounts for 3 in 30 cells being a less precise estimate than 3,000 in 30,000.
    ``log_fold`` is the natural log fold change in abundance of responders over non-responders. Negative counts and
    samples from unknown projects are excluded. If there is no estimate, ``status`` gives the reason.
    """
    counts_df = get_counts_with_totals(
        tables,
        tables.with_names(get_samples_with_outcome(tables, cohort), "project"),
        selective=True,
    )
    input_df = counts_df.filter("count >= 0 AND total_count > 0").selectExpr(
        "population_id AS group",
        "project_id AS site",
        "subject_id AS cluster",
        "response = 'yes' AS treated",
        "count",
        "total_count AS exposure",
    )
    fits_df = fit_negative_binomial(input_df).selectExpr(
        "*", "group AS population_id", "effect / se AS z"
    )
    results_df = tables.with_names(fits_df, "population").selectExpr(
        "population",
        "n_rows AS n_samples",
        "n_clusters AS n_subjects",
        "n_sites AS n_projects",
        "intercept",
        "effect AS log_fold",
        "se",
        "dispersion",
        "var_site AS var_project",
        "var_cluster AS var_subject",
        "status",
        f"{two_sided_normal_tail('z')} AS p_value",
    )
    return flag_significant(results_df, alpha=alpha)


class ClassifierResult(NamedTuple):
    """Out-of-fold scores per subject, and the ``term`` and ``coefficient`` rows of the model trained on all folds."""

    scores: DataFrame
    model: DataFrame


def cross_validate_classifier(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT, n_folds: int = 5
) -> ClassifierResult:
    """Cross-validate a logistic regression that predicts response from the first baseline profile.

    Projects are assigned to folds round-robin in code order, and each subject is scored out of fold, so
    project-level leakage cannot inflate performance. The score is 0.5 if the training data lacks either class.
    """
    baseline_df = tables.with_names(
        get_cohort_samples(tables, cohort).filter(col(TIME) == cohort.baseline),
        "project",
    )
    label_expr = "CASE response WHEN 'yes' THEN 1L WHEN 'no' THEN 0L END AS label"
    profiles_df = compute_profiles(tables, baseline_df).selectExpr(
        "subject", "project", "sample_id", label_expr, *CORE_POPULATIONS
    )
    subjects_df = materialize(
        first_per_key(profiles_df, ["subject", "project"], "sample_id")
    )
    projects_df = number_rows(
        subjects_df.select("project").distinct(), [], ["project"], "position"
    )
    folds_df = projects_df.selectExpr(
        "project", f"(position - 1) % {n_folds:d} AS fold"
    )
    subjects_df = materialize(
        join_many_to_one(subjects_df, folds_df, ["project"], spread_by="subject")
    )

    # Model i holds out fold i. The last model has no matching fold, so it trains on all labelled subjects.
    model_ids_expr = f"explode(array_remove(sequence(0L, {n_folds:d}L), fold)) AS model"
    training_df = subjects_df.filter("label IS NOT NULL").selectExpr(
        "*", model_ids_expr
    )
    fits = fit_logistic(
        training_df,
        "model",
        "label = 1",
        CORE_POPULATIONS,
        ridge=_CLASSIFIER_RIDGE_PENALTY,
    )
    coefficients_by_model = {
        model_id: fit.coefficients
        for model_id, fit in fits.items()
        if fit.coefficients is not None
    }

    scores_df = subjects_df.selectExpr(
        "*", f"{double_array_by_key('fold', coefficients_by_model)} AS coefficients"
    ).selectExpr(
        "subject",
        "project",
        "label",
        "fold",
        f"{_build_probability_expr('coefficients')} AS probability",
    )
    final_model_rows = zip(
        _CLASSIFIER_TERMS,
        coefficients_by_model.get(n_folds, [0.0] * len(_CLASSIFIER_TERMS)),
    )
    return ClassifierResult(
        scores_df,
        create_small_dataframe(
            tables.spark, final_model_rows, "term string, coefficient double"
        ),
    )


def _build_probability_expr(coefficients_expr: str) -> str:
    return f"coalesce(1 / (1 + exp(-{dot_product(coefficients_expr, _CLASSIFIER_TERMS.values())})), 0.5D)"


def evaluate_held_out_scores(scores_df: DataFrame) -> DataFrame:
    """Return one row with the number of labelled subjects and the ROC AUC and mean log loss of their scores."""
    labelled_df = scores_df.filter("label IS NOT NULL")
    auc = (
        roc_area(labelled_df, [], Arms("label", yes=1, no=0), "probability")
        .select("auc")
        .scalar()
    )
    log_loss_expr = (
        "-avg(ln(greatest(IF(label = 1, probability, 1 - probability), 1e-15)))"
    )
    return labelled_df.agg(
        *columns(n_subjects="count(*)", log_loss=log_loss_expr)
    ).withColumn("roc_area", auc)


def predict_response(
    tables: TrialTables, samples_df: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Add the response ``probability`` predicted by a saved model, dropping samples without a profile."""
    coefficients_by_term = dict(model_df.select("term", "coefficient").collect())
    coefficients_expr = double_array(
        coefficients_by_term[term] for term in _CLASSIFIER_TERMS
    )
    return compute_profiles(tables, samples_df).select(
        *samples_df.columns,
        *columns(probability=_build_probability_expr(coefficients_expr)),
    )
