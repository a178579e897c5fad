"""Subject-level analyses: attrition, response rates, covariate balance, age matching and retention."""

from pyspark.sql import DataFrame

from cohortspark.functions.distributions import Z_95
from cohortspark.functions.sql_text import columns, literal, stack
from cohortspark.operators.deduplicate import first_per_key
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.ordered import SortedGroups
from cohortspark.plans.cohorts import (
    COHORT_ID_COLUMNS,
    COHORT_NAME_COLUMNS,
    DEFAULT_COHORT,
    Cohort,
    get_first_baseline_samples,
    get_samples,
    get_subjects,
)
from cohortspark.schema import HAS_OUTCOME, TIME, VALID_AGE, VALID_SEX
from cohortspark.scratch import materialize
from cohortspark.sources.tables import TrialTables, total_per_sample


def compute_attrition(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count the samples and subjects remaining per project as each cohort filter is applied.

    ``step_no`` 0 covers all samples. Later steps filter cumulatively on condition, treatment, sample type, a yes/no
    response and a non-zero total count. Samples without a known project are grouped under a null project.
    """
    samples = tables.with_names(
        get_samples(tables), "treatment", "sample_type", how="left"
    )
    samples = samples.join(total_per_sample(tables["cell_counts"]), "sample_id", "left")
    criteria = [
        "true",
        f"treatment = {literal(cohort.treatment)}",
        f"sample_type = {literal(cohort.sample_type)}",
        HAS_OUTCOME,
        "total_count != 0",
    ]
    steps = range(1, len(criteria) + 1)
    count_exprs = {
        f"left_{step}": f"count_if({' AND '.join(criteria[:step])})" for step in steps
    }
    counts_by_subject = samples.groupBy("subject_id").agg(*columns(**count_exprs))

    subjects = tables.with_names(
        get_subjects(tables), "project", "condition", how="left"
    )
    condition_exprs = (
        f"IF(condition = {literal(cohort.condition)}, {name}, 0)"
        for name in count_exprs
    )
    return (
        counts_by_subject.join(subjects, "subject_id", "left")
        .selectExpr(
            "project",
            f"posexplode(array(left_1, {', '.join(condition_exprs)})) AS (step, n_left)",
        )
        .groupBy("project", *columns(step_no="bigint(step)"))
        .agg(*columns(n_samples="sum(n_left)", n_subjects="count_if(n_left > 0)"))
    )


def compute_response_rate_intervals(tables: TrialTables) -> DataFrame:
    """Compute the subject response rate and its 95% Wilson interval per condition and treatment.

    A subject's outcome for a treatment comes from their latest sample with a yes/no response under that treatment.
    """
    latest_expr = f"max(IF({HAS_OUTCOME}, struct({TIME}, sample_id, response = 'yes' AS responded), NULL))"
    outcomes = (
        tables["samples"]
        .groupBy("subject_id", "treatment_id")
        .agg(*columns(latest=latest_expr))
    )
    rates = (
        outcomes.join(tables["subjects"], "subject_id")
        .groupBy("condition_id", "treatment_id")
        .agg(
            *columns(
                n_subjects="count(*)",
                n_evaluable="count(latest)",
                n_responders="count_if(latest.responded)",
            )
        )
        .selectExpr("*", "try_divide(n_responders, n_evaluable) AS rate")
    )
    centre = f"n_responders + {Z_95**2 / 2}D"
    margin = f"{Z_95}D * sqrt(n_responders * (1 - rate) + {Z_95**2 / 4}D)"
    return tables.with_names(rates, "condition", "treatment").selectExpr(
        "condition",
        "treatment",
        "n_subjects",
        "n_evaluable",
        "n_responders",
        "rate",
        f"IF(rate = 0, 0D, ({centre} - {margin}) / (n_evaluable + {Z_95**2}D)) AS ci_low",
        f"IF(rate = 1, 1D, ({centre} + {margin}) / (n_evaluable + {Z_95**2}D)) AS ci_high",
    )


def compute_covariate_balance(tables: TrialTables) -> DataFrame:
    """Compare age and sex between responders and non-responders at time 0, counting each subject once per cohort.

    ``smd`` is the standardised mean difference; a large value flags the covariate as a potential confounder.
    """
    keys = ["subject_id", "treatment_id", "sample_type_id"]
    samples = tables["samples"].filter(f"{TIME} = 0 AND {HAS_OUTCOME}")
    arms = first_per_key(
        samples.selectExpr(*keys, "sample_id", "response = 'yes' AS responded"),
        keys,
        "sample_id",
    )
    age_expr = f"IF({VALID_AGE}, age, NULL)"
    male_expr = f"IF({VALID_SEX}, bigint(sex = 'M'), NULL)"
    unpivot_expr = stack(
        [("'age'", age_expr), ("'male'", male_expr)], "covariate", "value"
    )
    resp = "IF(responded, value, NULL)"
    nonresp = "IF(responded, NULL, value)"
    # Compare min and max, since the variance of a constant may not be exactly 0 after merging partial aggregates.
    has_variance = f"min({resp}) < max({resp}) OR min({nonresp}) < max({nonresp})"
    agg_exprs = {
        "n_resp": f"count({resp})",
        "n_nonresp": f"count({nonresp})",
        "mean_resp": f"avg({resp})",
        "mean_nonresp": f"avg({nonresp})",
        "smd": f"IF({has_variance}, (avg({resp}) - avg({nonresp})) / sqrt((var_samp({resp}) + var_samp({nonresp})) / 2), NULL)",
    }
    balance = (
        arms.join(tables["subjects"], "subject_id")
        .selectExpr(*COHORT_ID_COLUMNS, "responded", unpivot_expr)
        .groupBy(*COHORT_ID_COLUMNS, "covariate")
        .agg(*columns(**agg_exprs))
    )
    return tables.with_names(balance, *COHORT_NAME_COLUMNS).select(
        *COHORT_NAME_COLUMNS, "covariate", *agg_exprs
    )


def match_by_age(tables: TrialTables, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Match each baseline responder to the non-responder of the same project and sex who is nearest in age.

    Ties are broken by the lowest subject id. Responders of the same age get the same match, so the search covers
    at most 121 distinct ages per project and sex rather than all subject pairs.
    """
    eligible = get_first_baseline_samples(tables, cohort).filter(
        f"{VALID_AGE} AND {VALID_SEX}"
    )
    subjects = materialize(
        eligible.select("subject_id", "subject", "project_id", "sex", "age", "response")
    )
    match_keys = ["project_id", "sex", "age"]
    first_control = "min(IF(response = 'no', struct(subject_id, subject, age), NULL))"
    controls = subjects.groupBy(*match_keys).agg(*columns(control=first_control))

    def build_match_expr(direction: str) -> str:
        control = f"(last(control, true) OVER (PARTITION BY project_id, sex ORDER BY age {direction}))"
        candidate = f"struct(abs({control}.age - age) AS gap, {control}.subject_id AS id, {control}.subject AS code)"
        return f"IF({control} IS NULL, NULL, {candidate})"

    matches = controls.selectExpr(
        *match_keys,
        f"least({build_match_expr('ASC')}, {build_match_expr('DESC')}) AS best",
    )
    matched = join_many_to_one(
        subjects.filter("response = 'yes'"), matches, match_keys, spread_by="subject_id"
    )
    return tables.with_names(matched, "project").selectExpr(
        "subject", "project", "best.code AS matched_subject", "best.gap AS age_gap"
    )


def compute_retention(tables: TrialTables) -> DataFrame:
    """Compute retention per condition, treatment and time point for subjects sampled at time 0.

    ``n_sampled`` counts subjects sampled at the time point; ``n_retained`` counts those sampled then or later.
    """
    course_keys = ["subject_id", "treatment_id"]
    visits = materialize(
        tables["samples"].filter(f"{TIME} >= 0").select(*course_keys, TIME).distinct()
    )
    enrolled = (
        visits.groupBy(*course_keys)
        .agg(*columns(first_time=f"min({TIME})", last_time=f"max({TIME})"))
        .filter("first_time = 0")
        .join(tables["subjects"].select("subject_id", "condition_id"), "subject_id")
    )
    counts_by_time = (
        join_many_to_one(visits, enrolled, course_keys, spread_by=TIME)
        .groupBy("condition_id", "treatment_id", TIME)
        .agg(
            *columns(n_sampled="count(*)", n_last_seen=f"count_if({TIME} = last_time)")
        )
    )
    enriched = tables.with_names(counts_by_time, "condition", "treatment")
    running_totals = SortedGroups.of(
        enriched, ["condition", "treatment"], [TIME]
    ).running("sum", gone="n_last_seen")
    retained_expr = "gone_overall - gone_so_far + n_last_seen"
    return running_totals.frame().selectExpr(
        "condition",
        "treatment",
        TIME,
        "gone_overall AS n_enrolled",
        "n_sampled",
        f"{retained_expr} AS n_retained",
        f"({retained_expr}) / gone_overall AS retention",
    )
