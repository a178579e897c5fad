"""Common table expressions that the DuckDB statements beside the queries have in common."""

from cohortspark.functions.cleaning import MISSING_TOKENS
from cohortspark.schema import CORE_POPULATIONS, get_integer_columns, get_sheet_columns


def expand_template(
    template: str, names: tuple[str, ...] = CORE_POPULATIONS, separator: str = ", "
) -> str:
    """The template once for each name, with the name in place of ``$``."""
    return separator.join(template.replace("$", name) for name in names)


MISSING_TOKEN_LIST = "('', " + expand_template("'$'", MISSING_TOKENS) + ")"
_WHITESPACE_PATTERN = r"[\s\x0B\x{85}\p{Z}]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_STRIP_TEMPLATE = rf"if($ IN {MISSING_TOKEN_LIST}, NULL, regexp_replace($, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}\z', '', 'g')) AS $"
_PARSE_NUMBER_TEMPLATE = f"if(regexp_full_match($, '{_NUMBER_PATTERN}'), coalesce(try_cast($ AS DOUBLE), 1e300), NULL) AS $"

CLEANED_CTE = f"""
stripped AS (SELECT row_ord, received_at, {expand_template(_STRIP_TEMPLATE, get_sheet_columns())} FROM sample_sheet),
parsed AS (SELECT * REPLACE ({expand_template(_PARSE_NUMBER_TEMPLATE, get_integer_columns())}) FROM stripped),
cleaned AS (
    SELECT * REPLACE (
            {expand_template("lower($) AS $", ("condition", "treatment", "response", "sample_type"))},
            nullif(left(upper(sex), 1), '') AS sex,
            {expand_template("if($ = floor($) AND abs($) < 1e15, $, NULL)::BIGINT AS $", get_integer_columns())}),
        coalesce({expand_template("$ != floor($) OR abs($) >= 1e15", get_integer_columns(), " OR ")}, false) AS bad_number
    FROM parsed)"""

ACCEPTED_CTE = f"""{CLEANED_CTE},
flagged AS (
    SELECT *,
        coalesce(subject, '') = '' AS no_subject,
        coalesce(sample, '') = '' AS no_sample,
        coalesce({expand_template("$ < 0", separator=" OR ")}, false) AS negative_count,
        coalesce(project, '') = '' AS no_project,
        coalesce(age < 0 OR age > 120, false) AS bad_age,
        coalesce(sex NOT IN ('M', 'F'), false) AS bad_sex,
        no_subject OR no_sample OR bad_number OR negative_count AS row_fault,
        no_project OR bad_age OR bad_sex AS subject_fault
    FROM cleaned),
judged AS MATERIALIZED (
    SELECT *, NOT row_fault
        AND bool_or(NOT row_fault AND NOT subject_fault) OVER (PARTITION BY subject ORDER BY row_ord) AS ok
    FROM flagged),
accepted AS (SELECT * FROM judged WHERE ok)"""

LOADED_CTE = f"""{ACCEPTED_CTE},
sheet_values AS (
    SELECT DISTINCT unnest(['projects', 'conditions', 'treatments', 'sample_types']) AS lookup,
        unnest([project, condition, treatment, sample_type]) AS name
    FROM accepted),
sheet_lookups AS (
    SELECT lookup, row_number() OVER (PARTITION BY lookup ORDER BY name) AS id, name
    FROM sheet_values WHERE name != ''),
sheet_subjects AS (
    SELECT *, row_number() OVER (ORDER BY row_ord) AS subject_id
    FROM (SELECT DISTINCT ON (subject) * FROM accepted ORDER BY row_ord)),
sheet_samples AS (
    SELECT *, row_number() OVER (ORDER BY row_ord) AS sample_id
    FROM (SELECT DISTINCT ON (sample) * FROM accepted ORDER BY row_ord)),
measurements AS (
    SELECT row_ord, sample, population, count FROM accepted UNPIVOT (count FOR population IN ({expand_template("$")}))),
sheet_counts AS (
    SELECT sample, population, arg_max(count, row_ord) AS count, max(row_ord) AS source_row_ord,
        count(*) AS n_values
    FROM measurements GROUP BY ALL)"""

ENRICHED_SAMPLES_CTE = """
described AS (
    SELECT sample_id, sample_code AS sample, subject_id, subject_code AS subject, project_code AS project,
        condition_name AS condition, age, sex, treatment_name AS treatment, sample_type_name AS sample_type,
        response, time_from_treatment_start
    FROM samples
    LEFT JOIN subjects USING (subject_id) LEFT JOIN projects USING (project_id)
    LEFT JOIN conditions USING (condition_id) LEFT JOIN treatments USING (treatment_id)
    LEFT JOIN sample_types USING (sample_type_id))"""

COHORT_PREDICATE = (
    "condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'pbmc'"
)

SHARES_CTE = f"""{ENRICHED_SAMPLES_CTE},
totals AS (SELECT sample_id, sum(count)::BIGINT AS total_count FROM cell_counts GROUP BY ALL),
counted AS (
    SELECT described.*, population_name AS population, count, total_count,
        (100 * count::DOUBLE) / nullif(total_count, 0) AS percentage
    FROM cell_counts JOIN described USING (sample_id) JOIN totals USING (sample_id)
    JOIN cell_populations USING (population_id)),
shares AS (SELECT * FROM counted WHERE percentage IS NOT NULL),
cohort_shares AS (SELECT * FROM shares WHERE {COHORT_PREDICATE} AND response IN ('yes', 'no'))"""

BASELINE_CTE = f"""
baseline AS (
    SELECT sample, subject, project, response, sex FROM described
    WHERE {COHORT_PREDICATE} AND time_from_treatment_start = 0 AND project IS NOT NULL)"""

CORE_COUNTS_CTE = f"""
core_counts AS (
    SELECT sample_id, {expand_template("max(count) FILTER (population_name = '$') AS $")}
    FROM cell_counts JOIN cell_populations USING (population_id) GROUP BY ALL)"""

CORRECTED_COUNTS_CTE = """
corrected_counts AS (
    SELECT DISTINCT ON (sample_id, population_id) sample_id, population_id, count
    FROM (
        SELECT sample_id, population_id, count, feed_id
        FROM count_feed JOIN samples USING (sample_code) JOIN cell_populations USING (population_name)
        WHERE count >= 0
        UNION ALL SELECT sample_id, population_id, count, NULL FROM cell_counts)
    ORDER BY feed_id DESC NULLS LAST)"""

QUARTILE_EXPRS = """quantile_cont(percentage, 0.25) AS q1, quantile_cont(percentage, 0.5) AS median,
    quantile_cont(percentage, 0.75) AS q3"""

BOX_PLOT_CTE = f"""
boxed AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM cohort_shares
    JOIN (SELECT population, response, {QUARTILE_EXPRS} FROM cohort_shares GROUP BY ALL) USING (population, response))"""


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """An exact quotient of integers to two decimals, halves away from zero."""
    top = f"({numerator})::HUGEINT"
    bottom = f"nullif({denominator}, 0)::HUGEINT"
    return f"sign({top}) * sign({bottom}) * ((200 * abs({top}) + abs({bottom})) // (2 * abs({bottom}))) / 100"


def normal_tail_sql(z: str) -> str:
    """P(|Z| >= z) for z >= 0: the incomplete gamma series below 2, Craig's integral from there on."""
    series = f"[exp(-{z} * {z} / 2 + (k + 0.5) * ln({z} * {z} / 2 + 1e-300) - lgamma(k + 1.5)) FOR k IN range(40)]"
    integral = f"[exp(-{z} * {z} / 2 / pow(sin((k + 0.5) * pi() / 600), 2)) FOR k IN range(300)]"
    return f"if({z} < 2, 1 - list_sum({series}), list_avg({integral}))"


def chi_square_tail_sql(x: str, degrees: str) -> str:
    """The upper chi-square tail, by the recurrence of the incomplete gamma function."""
    terms = f"[exp(k / 2 * ln({x} / 2 + 1e-300) - {x} / 2 - lgamma(k / 2 + 1)) FOR k IN range({degrees} - 2, -1, -2)]"
    return f"if(({degrees}) % 2 = 1, {normal_tail_sql(f'sqrt({x})')}, 0) + coalesce(list_sum({terms}), 0)"


def mean_rank_sql(partition: str, value: str) -> str:
    """The rank of a value within its partition, equal values taking their mean rank."""
    return f"""(rank() OVER (PARTITION BY {partition} ORDER BY {value})
        + (count(*) OVER (PARTITION BY {partition}, {value}) - 1) / 2)"""


def benjamini_hochberg_sql(tests: str, family: str = "1", name: str = "p_adj") -> str:
    """A subquery with the rows of ``tests`` and their Benjamini-Hochberg adjusted p-value."""
    return f"""(
        SELECT * EXCLUDE (scaled),
            if(p_value IS NULL, NULL, least(1, min(scaled) OVER (PARTITION BY {family} ORDER BY p_value DESC)))
                AS {name}
        FROM (
            SELECT *, p_value * count(p_value) OVER (PARTITION BY {family})
                / row_number() OVER (PARTITION BY {family} ORDER BY p_value NULLS LAST) AS scaled
            FROM {tests}))"""


SIGNIFICANT_EXPR = "coalesce(p_adj < 0.05, false) AS significant"

# The ways to reach each U, as the coefficients of a product of (1 - q^(n + i)) / (1 - q^i), one factor a step.
_EXACT_U_DISTRIBUTION_CTE = ",".join(f"""
    ways_{i} AS (
        SELECT m, n, k, if(m < {i}, ways, sum(factored) OVER (PARTITION BY m, n, k % {i} ORDER BY k)) AS ways
        FROM (SELECT *, ways - lag(ways, n + {i}, 0) OVER (PARTITION BY m, n ORDER BY k) AS factored
              FROM ways_{i - 1}))""" for i in range(1, 9))


def mann_whitney_sql(source: str, groups: str, value: str = "percentage") -> str:
    """The table ``tests``: Mann-Whitney of ``value`` by the response yes or no, in each group of ``source``."""
    return f"""
    ranked AS (
        SELECT {groups}, response, {value} AS x, {mean_rank_sql(groups, value)} AS place,
            count(*) OVER (PARTITION BY {groups}, {value}) AS t
        FROM {source} WHERE response IN ('yes', 'no') AND {value} IS NOT NULL),
    statistics AS MATERIALIZED (
        SELECT {groups},
            count(*) FILTER (response = 'yes') AS n_resp, count(*) FILTER (response = 'no') AS n_nonresp,
            median(x) FILTER (response = 'yes') AS median_resp,
            median(x) FILTER (response = 'no') AS median_nonresp,
            least(n_resp, n_nonresp) AS m, greatest(n_resp, n_nonresp) AS n, sum(t * t - 1) AS ties,
            if(m > 0, sum(place) FILTER (response = 'yes') - n_resp * (n_resp + 1) / 2, NULL) AS u,
            if(m > 0, m <= 8 AND ties = 0, NULL) AS is_exact,
            if(min(x) = max(x) OR m = 0, 0, greatest(0, abs(u - m * n / 2) - 0.5)
                / sqrt(m * n / 12 * (m + n + 1 - ties / ((m + n) * (m + n - 1))))) AS z
        FROM ranked GROUP BY {groups}),
    ways_0 AS (
        SELECT m, n, k, (k = 0)::HUGEINT AS ways
        FROM (SELECT DISTINCT m, n FROM statistics WHERE is_exact), range(m * n // 2 + 1) AS powers(k)),
    {_EXACT_U_DISTRIBUTION_CTE},
    exact AS (
        SELECT m, n, k,
            least(1, 2 * sum(ways) OVER (PARTITION BY m, n ORDER BY k)
                / sum(if(2 * k = m * n, 1, 2) * ways) OVER (PARTITION BY m, n)) AS p
        FROM ways_8),
    tests AS (
        SELECT {groups}, n_resp, n_nonresp, median_resp, median_nonresp, u, is_exact,
            CASE WHEN is_exact THEN p WHEN NOT is_exact THEN {normal_tail_sql("z")} END AS p_value
        FROM statistics AS s
        LEFT JOIN exact AS e ON e.m = s.m AND e.n = s.n AND e.k = least(u, s.m * s.n - u)),
    two_armed AS (SELECT {groups}, n_resp, n_nonresp, u, p_value FROM tests WHERE u IS NOT NULL)"""


RESPONDER_STATS_CTE = f"""{mann_whitney_sql("cohort_shares", "population")},
responder_stats AS (
    SELECT population, n_resp, n_nonresp,
        round_even(t.median_resp * 100, 0) / 100 AS median_resp,
        round_even(t.median_nonresp * 100, 0) / 100 AS median_nonresp,
        round_even((t.median_resp - t.median_nonresp) * 100, 0) / 100 AS median_diff,
        u, p_value, p_adj, {SIGNIFICANT_EXPR}
    FROM {benjamini_hochberg_sql("tests")} AS t)"""
