"""Clean and validate raw sheet rows, accepting each row or quarantining it with its validation errors.

A sheet is a DataFrame with the sheet columns and ``row_ord``, a unique number that records the source row
order. Spark does not guarantee row order, so deduplication relies on this column.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortspark.errors import MissingColumnsError, SheetValidationError
from cohortspark.functions.cleaning import clean_text, normalize_sex, parse_whole_number
from cohortspark.functions.sql_text import array, columns, identifier, quote_identifiers
from cohortspark.operators.deduplicate import first_per_key
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.partitions import repartition_small_input
from cohortspark.schema import (
    CATEGORY_COLUMNS,
    CORE_PANEL,
    OVERLONG_RECORD,
    VALID_AGE,
    VALID_SEX,
    Panel,
    get_integer_columns,
    get_required_columns,
    get_sheet_columns,
)
from cohortspark.scratch import materialize

SUBJECT_ERROR_RULES = {
    "no_project": "coalesce(project, '') = ''",
    "bad_age": f"NOT {VALID_AGE}",
    "bad_sex": f"NOT {VALID_SEX}",
}
"""SQL predicates for subject-level errors, which prevent a cleaned row from creating its subject record."""


def get_row_error_rules(
    sheet_df: DataFrame, panel: Panel = CORE_PANEL
) -> dict[str, str]:
    """Return SQL predicates for row-level errors, which invalidate a cleaned row regardless of its position."""
    return {
        "no_subject": "coalesce(subject, '') = ''",
        "no_sample": "coalesce(sample, '') = ''",
        "bad_number": "bad_number",
        "negative_count": " OR ".join(f"{identifier(name)} < 0" for name in panel),
        **(
            {"overlong": f"delivered.{OVERLONG_RECORD} IS NOT NULL"}
            if OVERLONG_RECORD in sheet_df.columns
            else {}
        ),
    }


def conform_to_schema(
    sheet_df: DataFrame, panel: Panel = CORE_PANEL, keep: Sequence[str] = ("row_ord",)
) -> DataFrame:
    """Select only ``keep`` and the sheet columns, casting the latter to string. Missing optional columns are null."""
    missing_columns = [
        name
        for name in (*keep, *get_required_columns(panel))
        if name not in sheet_df.columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"The sheet lacks the required columns {', '.join(missing_columns)}."
        )
    return sheet_df.selectExpr(
        *map(identifier, keep),
        *(
            f"string({identifier(name) if name in sheet_df.columns else 'NULL'}) AS {identifier(name)}"
            for name in get_sheet_columns(panel)
        ),
    )


def clean_sheet(
    sheet_df: DataFrame, panel: Panel = CORE_PANEL, keep: Sequence[str] = ("row_ord",)
) -> DataFrame:
    """Cast and normalise every row without a shuffle.

    Missing-value tokens become null and whitespace is trimmed. Categories are lowercased, sex becomes one uppercase
    letter, and numbers are cast to integers. Non-numeric text in a numeric column becomes null. Fractional and
    out-of-range numbers do too, but also set ``bad_number``, because they were intended as real values.
    """
    integer_columns = {name: identifier(name) for name in get_integer_columns(panel)}
    parse_exprs = {
        name: (
            parse_whole_number(integer_columns[name])
            if name in integer_columns
            else clean_text(name)
        )
        for name in get_sheet_columns(panel)
    }
    output_exprs = {
        **{name: identifier(name) for name in parse_exprs},
        **{name: f"lower({name})" for name in CATEGORY_COLUMNS},
        **{
            name: f"bigint(nanvl({column}, NULL))"
            for name, column in integer_columns.items()
        },
        "sex": normalize_sex("sex"),
        "bad_number": " OR ".join(
            f"isnan({column})" for column in integer_columns.values()
        ),
    }
    return (
        conform_to_schema(sheet_df, panel, keep)
        .select(*keep, *columns(**parse_exprs))
        .select(*keep, *columns(**output_exprs))
    )


def flag_validation_errors(sheet_df: DataFrame, panel: Panel = CORE_PANEL) -> DataFrame:
    """Clean the sheet and validate each row independently.

    ``faults`` lists row-level and subject-level errors alphabetically, and ``has_row_fault`` flags rows with a
    row-level error. Rows with any error keep all their original columns in the ``delivered`` struct.
    """
    row_error_rules = get_row_error_rules(sheet_df, panel)
    error_exprs = (
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in sorted(
            {**row_error_rules, **SUBJECT_ERROR_RULES}.items()
        )
    )
    sheet_df = sheet_df.drop("faults", "delivered")
    with_raw_df = sheet_df.selectExpr(
        "*", f"struct({quote_identifiers(sheet_df.columns)}) AS delivered"
    )
    return (
        clean_sheet(with_raw_df, panel, keep=["row_ord", "delivered"])
        .selectExpr(
            "*",
            f"concat_ws(',', {', '.join(error_exprs)}) AS faults",
            f"coalesce({' OR '.join(row_error_rules.values())}, false) AS has_row_fault",
        )
        .withColumn("delivered", expr("IF(faults = '', NULL, delivered)"))
    )


class ValidatedSheet:
    """A sheet that is cleaned once and split into accepted and quarantined rows.

    A row is accepted if it has no row-level error, and it or an earlier row for the same subject is error-free.
    Subject attributes come from the first accepted row, so an invalid age on a later row has no effect.
    """

    def __init__(self, sheet_df: DataFrame, panel: Panel = CORE_PANEL):
        self.panel = panel
        self._row_faults = get_row_error_rules(sheet_df, panel)
        self.rows = materialize(
            flag_validation_errors(repartition_small_input(sheet_df), panel),
            compact=True,
        )

    @cached_property
    def accepted(self) -> DataFrame:
        """The accepted rows, with ``row_ord`` and the cleaned sheet columns."""
        recovered_df = self._doubtful.filter("is_forgiven").drop("is_forgiven")
        accepted_df = self.rows.filter("faults = ''").unionByName(recovered_df)
        return accepted_df.selectExpr(
            "row_ord", *map(identifier, get_sheet_columns(self.panel))
        )

    @cached_property
    def quarantine(self) -> DataFrame:
        """The rejected rows, with their raw values and ``faults``."""
        rejected_df = self._doubtful.filter("NOT is_forgiven").drop("is_forgiven")
        return (
            self.rows.filter("has_row_fault")
            .unionByName(rejected_df)
            .select("delivered.*", "faults")
        )

    @cached_property
    def _doubtful(self) -> DataFrame:
        """Rows with only subject-level errors. Only these depend on other rows, so the rest skip the join."""
        first_valid_df = (
            self.rows.filter("faults = ''")
            .groupBy("subject")
            .agg(*columns(first_sound="min(row_ord)"))
        )
        subject_errors_df = self.rows.filter("faults != '' AND NOT has_row_fault")
        joined_df = join_many_to_one(
            subject_errors_df, first_valid_df, ["subject"], "left", spread_by="row_ord"
        )
        is_accepted_expr = "coalesce(first_sound < row_ord, false) AS is_forgiven"
        return materialize(
            joined_df.selectExpr("* EXCEPT (first_sound)", is_accepted_expr)
        )

    def violations(self) -> DataFrame:
        """Return the violation count and first failing row for each strict-load rule.

        Row-level rules are checked on every row, subject-level rules only on each subject's first row.
        """
        subject_flags_df = self.rows.filter("subject != ''").select(
            "subject", "row_ord", *columns(**SUBJECT_ERROR_RULES)
        )
        first_rows_df = first_per_key(subject_flags_df, ["subject"], "row_ord")
        return _count_violations(self.rows, self._row_faults).unionByName(
            _count_violations(
                first_rows_df, {name: name for name in SUBJECT_ERROR_RULES}
            )
        )

    def require_no_violations(self) -> None:
        """Raise a single ``SheetValidationError`` listing all failed rules, if there are any."""
        failed_rules = self.violations().filter("NOT passed").collect()
        if failed_rules:
            details = (
                f"{rule} ({n} rows, first at row {first_row_ord})"
                for rule, n, first_row_ord, _ in failed_rules
            )
            raise SheetValidationError(
                f"The sheet breaks these rules: {'; '.join(details)}."
            )


def _count_violations(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    counts_expr = array(
        f"struct('{name}' AS rule, count_if({predicate}) AS n_violations, "
        f"min(IF({predicate}, row_ord, NULL)) AS first_row_ord)"
        for name, predicate in rules.items()
    )
    counts_df = df.selectExpr(f"{counts_expr} AS tallies").selectExpr("inline(tallies)")
    return counts_df.selectExpr("*", "n_violations = 0 AS passed")
