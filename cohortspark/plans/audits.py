"""Data quality checks for stored tables. Files do not enforce constraints, so violations are counted instead."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortspark.functions.sql_text import array, columns, literal, stack
from cohortspark.operators.joins import union_all
from cohortspark.schema import FOREIGN_KEYS, LOOKUPS, VALID_AGE, VALID_SEX
from cohortspark.session import create_small_dataframe
from cohortspark.sources.tables import TrialTables

UNIQUE_KEYS = {
    **{
        table: {"primary_key": [id_column], "unique_name": [name_column]}
        for table, id_column, name_column in LOOKUPS.values()
    },
    "subjects": {"primary_key": ["subject_id"], "unique_name": ["subject_code"]},
    "samples": {"primary_key": ["sample_id"], "unique_name": ["sample_code"]},
    "cell_counts": {"primary_key": ["sample_id", "population_id"]},
}
REQUIRED_NON_KEY_COLUMNS = {
    "subjects": ["project_id"],
    "samples": ["subject_id"],
    "cell_counts": ["count"],
}
VALUE_RULES = {
    "subjects": {"age_range": VALID_AGE, "sex_value": VALID_SEX},
    "cell_counts": {"count_range": "count >= 0"},
}


def count_constraint_violations(tables: TrialTables) -> DataFrame:
    """Return ``n_violations`` for each table's not-null, key, uniqueness and range rules, including zero counts.

    Each table is scanned once. ``cell_counts`` is aggregated separately because its shuffle is by far the largest
    and does not need the ``name`` column.
    """
    rules = [
        (table, rule)
        for table, keys in UNIQUE_KEYS.items()
        for rule in (*keys, *_get_row_rules(table))
    ]
    records_by_table = {
        table: _build_constraint_records(tables, table, rules) for table in UNIQUE_KEYS
    }
    rule_counts = union_all(
        records.groupBy(*records.columns)
        .count()
        .groupBy("rule_no")
        .agg(*columns(n_rows="sum(count)", n_values="count(*)"))
        for records in (
            records_by_table.pop("cell_counts").drop("name"),
            union_all(records_by_table.values()),
        )
    )
    rule_rows = [
        (rule_no, table, rule, rule in UNIQUE_KEYS[table])
        for rule_no, (table, rule) in enumerate(rules)
    ]
    return (
        create_small_dataframe(
            tables.spark,
            rule_rows,
            "rule_no int, table_name string, rule string, is_key boolean",
        )
        .join(rule_counts, "rule_no", "left")
        .selectExpr(
            "table_name",
            "rule",
            "coalesce(n_rows - IF(is_key, n_values, 0), 0) AS n_violations",
        )
    )


def _get_row_rules(table: str) -> dict[str, str]:
    required_cols = [
        name for key_cols in UNIQUE_KEYS[table].values() for name in key_cols
    ]
    required_cols += REQUIRED_NON_KEY_COLUMNS.get(table, [])
    return {
        "not_null": " AND ".join(f"{name} IS NOT NULL" for name in required_cols),
        **VALUE_RULES.get(table, {}),
    }


def _build_constraint_records(
    tables: TrialTables, table: str, rules: list[tuple[str, str]]
) -> DataFrame:
    """For each row, emit the values of each fully non-null key and a placeholder record per violated row rule."""
    exprs_by_rule = {
        rule: [f"NOT ({predicate})", "0L", "0L", "''"]
        for rule, predicate in _get_row_rules(table).items()
    }
    for rule, key_cols in UNIQUE_KEYS[table].items():
        key_exprs = (
            [*[*key_cols, "0L"][:2], "''"]
            if rule == "primary_key"
            else ["0L", "0L", *key_cols]
        )
        exprs_by_rule[rule] = [
            " AND ".join(f"{name} IS NOT NULL" for name in key_cols),
            *key_exprs,
        ]
    stack_rows = [
        (str(rules.index((table, rule))), *exprs)
        for rule, exprs in exprs_by_rule.items()
    ]
    records = tables[table].selectExpr(
        stack(stack_rows, "rule_no", "applies", "id", "other_id", "name")
    )
    return records.filter("applies").drop("applies")


def count_foreign_key_violations(tables: TrialTables) -> DataFrame:
    """Count the orphaned rows and distinct missing parent ids for each foreign key.

    Rows are aggregated by id before the join, so a hot key contributes only one row. A left outer join is used
    because Spark would push an anti-join down below that aggregation.
    """
    violation_counts = []
    for table, column, parent_table in FOREIGN_KEYS:
        child_counts = (
            tables[table]
            .dropna(subset=[column])
            .groupBy(column)
            .agg(*columns(n_rows="count(*)"))
        )
        parent_keys = tables[parent_table].select(column, lit(True).alias("has_parent"))
        violation_counts.append(
            child_counts.join(parent_keys, column, "left")
            .filter("has_parent IS NULL")
            .selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                "coalesce(sum(n_rows), 0) AS n_orphans",
                "count(*) AS n_missing_ids",
            )
        )
    return union_all(violation_counts)
