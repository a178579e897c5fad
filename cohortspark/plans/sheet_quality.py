"""Data quality checks for input sheets: missing values, conflicts, linked subjects and delivery volumes."""

from pyspark.sql import DataFrame

from cohortspark.functions.arithmetic import to_utc_date
from cohortspark.functions.cleaning import is_missing
from cohortspark.functions.sql_text import (
    array,
    columns,
    identifier,
    literal,
    quote_literals,
    stack,
)
from cohortspark.operators.components import connected_components
from cohortspark.operators.joins import join_many_to_one, union_all
from cohortspark.operators.partitions import repartition_small_input
from cohortspark.plans.cohorts import get_samples, get_subjects, join_subjects
from cohortspark.plans.normalise import SAMPLE_ATTRIBUTES, SUBJECT_ATTRIBUTES
from cohortspark.plans.sheet import ValidatedSheet, clean_sheet, conform_to_schema
from cohortspark.schema import CORE_PANEL, Panel, get_integer_columns, get_sheet_columns
from cohortspark.scratch import materialize
from cohortspark.sources.tables import TrialTables

# 2^14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def find_conflicts(sheet: ValidatedSheet) -> DataFrame:
    """Find attributes whose cleaned values conflict across rows of the same subject or sample.

    A load silently resolves these conflicts by row order. Rows with a row fault and empty values are ignored.
    """
    valid_df = sheet.rows.filter("NOT has_row_fault")
    # Most samples have a single row, so only unpivot those with duplicate keys.
    duplicate_keys_df = (
        valid_df.groupBy("sample").count().filter("count > 1").select("sample")
    )
    duplicates_df = join_many_to_one(
        valid_df, duplicate_keys_df, ["sample"], spread_by="row_ord"
    )
    unpivoted_df = _unpivot_attributes(
        valid_df, "subject", SUBJECT_ATTRIBUTES
    ).unionByName(
        _unpivot_attributes(duplicates_df, "sample", (*SAMPLE_ATTRIBUTES, *sheet.panel))
    )
    return (
        unpivoted_df.groupBy("entity", "code", "attribute", "value")
        .agg(
            *columns(
                n_rows="count(*)", first_row="min(row_ord)", last_row="max(row_ord)"
            )
        )
        .groupBy("entity", "code", "attribute")
        .agg(
            *columns(
                n_values="count(*)",
                n_rows="sum(n_rows)",
                earliest_value="min_by(value, first_row)",
                latest_value="max_by(value, last_row)",
            )
        )
        .filter("n_values > 1")
    )


def _unpivot_attributes(
    df: DataFrame, entity: str, attributes: tuple[str, ...]
) -> DataFrame:
    stack_expr = stack(
        [(literal(name), f"string({identifier(name)})") for name in attributes],
        "attribute",
        "value",
    )
    return df.selectExpr(
        f"'{entity}' AS entity", f"{entity} AS code", "row_ord", stack_expr
    ).filter("value != ''")


def find_conflicts_with_stored(
    accepted_df: DataFrame, tables: TrialTables
) -> DataFrame:
    """Find incoming values for existing subjects and samples where the stored value differs or is missing.

    Merges never update existing subjects or samples, so a corrected age or a late-arriving response is lost
    without manual follow-up. Returns one row per conflicting value, with its row count and first occurrence.
    """
    subjects_df = tables.with_names(
        get_subjects(tables), "project", "condition", how="left"
    )
    samples_df = tables.with_names(
        get_samples(tables), "treatment", "sample_type", how="left"
    )
    entities = {
        "subject": (SUBJECT_ATTRIBUTES, subjects_df),
        "sample": (
            SAMPLE_ATTRIBUTES,
            join_subjects(samples_df, get_subjects(tables), "left"),
        ),
    }
    comparison_dfs = []
    for entity, (attributes, entity_df) in entities.items():
        stored_df = entity_df.selectExpr(
            entity, f"struct({', '.join(attributes)}) AS stored"
        )
        stack_rows = [
            (literal(name), f"string(stored.{name})", f"string({name})")
            for name in attributes
        ]
        stack_expr = stack(stack_rows, "attribute", "stored_value", "sheet_value")
        matched_df = join_many_to_one(
            accepted_df, stored_df, [entity], spread_by="row_ord"
        )
        comparison_dfs.append(
            matched_df.selectExpr(
                f"'{entity}' AS entity", f"{entity} AS code", "row_ord", stack_expr
            )
        )
    return (
        union_all(comparison_dfs)
        .filter("sheet_value != '' AND NOT sheet_value <=> stored_value")
        .groupBy("entity", "code", "attribute", "stored_value", "sheet_value")
        .agg(*columns(n_rows="count(*)", first_row_ord="min(row_ord)"))
    )


def profile_columns(sheet_df: DataFrame, panel: Panel = CORE_PANEL) -> DataFrame:
    """Profile each column by project: missing, invalid and distinct value counts, plus the numeric range."""
    col_names = get_sheet_columns(panel)
    integer_cols = get_integer_columns(panel)
    missing_flags = array(is_missing(identifier(name)) for name in col_names)
    flagged_df = conform_to_schema(
        repartition_small_input(sheet_df), panel, keep=()
    ).selectExpr("*", f"{missing_flags} AS were_missing")

    def build_row(index: int, name: str) -> tuple[str, ...]:
        field = identifier(name)
        text, number = (
            ("string(NULL)", field)
            if name in integer_cols
            else (f"nullif({field}, '')", "bigint(NULL)")
        )
        return str(index), f"were_missing[{index}]", text, number

    stack_expr = stack(
        [build_row(i, name) for i, name in enumerate(col_names)],
        "place",
        "is_missing",
        "text",
        "number",
    )
    is_valid = "(text IS NOT NULL OR number IS NOT NULL)"
    return (
        clean_sheet(flagged_df, panel, keep=["were_missing"])
        .selectExpr("nullif(project, '') AS project", stack_expr)
        .groupBy("project", "place", "is_missing", "text", "number")
        .count()
        .groupBy(
            "project",
            *columns(column_name=f"array({quote_literals(col_names)})[place]"),
        )
        .agg(
            *columns(
                n_rows="sum(count)",
                n_missing="sum(IF(is_missing, count, 0))",
                n_unusable=f"sum(IF(is_missing OR {is_valid}, 0, count))",
                n_distinct=f"count_if({is_valid})",
                min_value="min(number)",
                max_value="max(number)",
            )
        )
    )


def estimate_cumulative_deliveries(sheet_df: DataFrame) -> DataFrame:
    """Compute cumulative row counts and approximate distinct subject and sample counts by month.

    Results are per project, with a null project for the overall totals. Each month is pre-aggregated into
    HyperLogLog sketches, so the distinct counts only need to merge sketches.
    """
    valid_df = clean_sheet(sheet_df, keep=["received_at"]).filter(
        "project != '' AND subject != '' AND sample != ''"
    )
    monthly_df = valid_df.groupBy(
        "project",
        *columns(received_month=f"trunc({to_utc_date('received_at')}, 'month')"),
    ).agg(
        *columns(
            n_rows="count(*)",
            subjects=f"hll_sketch_agg(subject, {_HLL_LG_CONFIG_K})",
            samples=f"hll_sketch_agg(sample, {_HLL_LG_CONFIG_K})",
        )
    )
    with_totals_df = monthly_df.groupingSets(
        [["project", "received_month"], ["received_month"]], "project", "received_month"
    ).agg(
        *columns(
            n_rows="sum(n_rows)",
            subjects="hll_union_agg(subjects)",
            samples="hll_union_agg(samples)",
        )
    )
    cumulative_window = "OVER (PARTITION BY project ORDER BY received_month)"
    return with_totals_df.selectExpr(
        "project",
        "received_month",
        f"sum(n_rows) {cumulative_window} AS n_rows",
        f"hll_sketch_estimate(hll_union_agg(subjects) {cumulative_window}) AS approx_subjects",
        f"hll_sketch_estimate(hll_union_agg(samples) {cumulative_window}) AS approx_samples",
    )


def find_linked_subjects(sheet_df: DataFrame) -> DataFrame:
    """Find subjects linked directly or transitively by shared sample codes, with their connected component.

    A component suggests mislabelled samples or a duplicate enrolment. Each subject of a sample is linked only
    to that sample's minimum subject code, so the edge count grows linearly rather than quadratically.
    """
    valid_df = (
        clean_sheet(sheet_df, keep=())
        .select("subject", "sample")
        .filter("subject != '' AND sample != ''")
    )
    pairs_df = materialize(valid_df.distinct())
    owners_df = materialize(
        pairs_df.groupBy("sample").agg(
            *columns(owner="min(subject)", n_claims="count(*)")
        )
    )
    edges_df = join_many_to_one(
        pairs_df, owners_df.filter("n_claims > 1"), ["sample"], spread_by="subject"
    )
    components_df = connected_components(edges_df.select("owner", "subject")).toDF(
        "subject", "group_subject"
    )

    sample_counts_df = owners_df.groupBy(*columns(subject="owner")).count()
    component_sizes_df = (
        components_df.join(sample_counts_df, "subject", "left")
        .groupBy("group_subject")
        .agg(*columns(n_subjects="count(*)", n_samples="sum(count)"))
    )
    enriched_df = join_many_to_one(
        components_df, component_sizes_df, ["group_subject"], spread_by="subject"
    )
    return enriched_df.select("subject", "group_subject", "n_subjects", "n_samples")
