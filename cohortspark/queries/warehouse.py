"""Audit, query and maintain the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cohortspark.functions.sql_text import columns
from cohortspark.jobs.maintenance import StoredTotals, record_history, withdraw_samples
from cohortspark.jobs.reports import export_query, export_sheet
from cohortspark.jobs.update import (
    Deliveries,
    read_counts_with_lineage,
    update_warehouse,
)
from cohortspark.operators.joins import union_all
from cohortspark.plans import audits
from cohortspark.plans.cohorts import get_enriched_samples
from cohortspark.plans.readings import (
    latest_readings,
    resolve_readings,
    withdrawn_samples,
)
from cohortspark.queries.shared_sql import (
    ACCEPTED_CTE,
    CORE_COUNTS_CTE,
    CORRECTED_COUNTS_CTE,
    ENRICHED_SAMPLES_CTE,
    SHARES_CTE,
    expand_template,
)
from cohortspark.schema import FOREIGN_KEYS, LOOKUPS, TIME, get_sheet_columns
from cohortspark.scratch import new_scratch_path
from cohortspark.sources.project_counts import ProjectCountStore
from cohortspark.sources.sheet_csv import read_csv
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables, read_table, total_per_sample


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of the schema's not-null, primary key, uniqueness and range constraints."""
    return audits.count_constraint_violations(TrialTables.open(spark, folder))


_KEYED_TABLES = [
    *((*lookup, lookup.id_column) for lookup in LOOKUPS.values()),
    ("subjects", "subject_id", "subject_code", "project_id"),
    ("samples", "sample_id", "sample_code", "subject_id"),
]
CONSTRAINT_AUDIT_SQL = """
SELECT 'subjects' AS table_name, 'age_range' AS rule, count(*) AS n_violations
FROM subjects WHERE age < 0 OR age > 120
UNION ALL SELECT 'subjects', 'sex_value', count(*) FROM subjects WHERE sex NOT IN ('M', 'F')
UNION ALL SELECT 'cell_counts', 'count_range', count(*) FROM cell_counts WHERE count < 0
UNION ALL SELECT 'cell_counts', 'not_null', count(*) FROM cell_counts
    WHERE sample_id IS NULL OR population_id IS NULL OR count IS NULL
UNION ALL SELECT 'cell_counts', 'primary_key', count(*) - count(DISTINCT (sample_id, population_id))
    FROM cell_counts WHERE sample_id IS NOT NULL AND population_id IS NOT NULL""" + "".join(
    f"""
    UNION ALL SELECT '{table}', 'not_null', count(*) FROM {table}
        WHERE {key} IS NULL OR {name} IS NULL OR {parent} IS NULL
    UNION ALL SELECT '{table}', 'primary_key', count({key}) - count(DISTINCT {key}) FROM {table}
    UNION ALL SELECT '{table}', 'unique_name', count({name}) - count(DISTINCT {name}) FROM {table}"""
    for table, key, name, parent in _KEYED_TABLES
)


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows for each of the seven foreign keys."""
    return audits.count_foreign_key_violations(TrialTables.open(spark, folder))


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS n_orphans,
        count(DISTINCT {column}) AS n_missing_ids
    FROM {table} ANTI JOIN {parent} USING ({column})"""
    for table, column, parent in FOREIGN_KEYS
)

_TREATED_SAMPLES_QUERY = """
    SELECT count(*) AS n_samples, sum(total_count) AS total_count
    FROM samples JOIN treatments USING (treatment_id) JOIN view_sample_total USING (sample_id)
    WHERE treatment_name = {} AND time_from_treatment_start = {}"""


def sql_with_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Run a parameterized query with four bindings. Values keep their case and are never parsed as SQL."""
    tables = TrialTables.open(spark, folder)
    named_sql = _TREATED_SAMPLES_QUERY.format(":treatment", ":day")
    positional_sql = _TREATED_SAMPLES_QUERY.format("?", "?")
    results = {
        "named": tables.sql(named_sql, {"treatment": "miraclib", "day": 0}),
        "positional": tables.sql(positional_sql, ["miraclib", 7]),
        "upper": tables.sql(named_sql, {"treatment": "MIRACLIB", "day": 0}),
        "quoted": tables.sql(positional_sql, ["x' OR '1'='1", 0]),
    }
    return union_all(
        result.selectExpr(f"'{name}' AS call_name", "*")
        for name, result in results.items()
    )


SQL_WITH_PARAMETERS_SQL = f"""
WITH {SHARES_CTE},
calls(call_name, treatment, time_from_treatment_start) AS (
    VALUES ('named', 'miraclib', 0), ('positional', 'miraclib', 7), ('upper', 'MIRACLIB', 0),
           ('quoted', 'x'' OR ''1''=''1', 0))
SELECT call_name, count(sample_id) AS n_samples, sum(total_count)::BIGINT AS total_count
FROM calls LEFT JOIN (described JOIN totals USING (sample_id)) USING (treatment, time_from_treatment_start)
GROUP BY ALL"""


_COUNTS_BY_SAMPLE_TYPE_QUERY = """
    SELECT sample_code AS sample, time_from_treatment_start, population_name AS population, count, total_count
    FROM cell_counts JOIN samples USING (sample_id) JOIN view_sample_total USING (sample_id)
    JOIN sample_types USING (sample_type_id) JOIN cell_populations USING (population_id)
    WHERE sample_type_name = {} AND time_from_treatment_start >= {}"""


def sql_result_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a query twice to the same path, with named and then positional parameters, and read it back."""
    tables = TrialTables.open(spark, folder)
    path = f"{new_scratch_path(spark, 'export')}/counts.csv"
    export_query(
        tables,
        _COUNTS_BY_SAMPLE_TYPE_QUERY.format(":type", ":day"),
        {"type": "wb", "day": 0},
        path,
    )
    export_query(
        tables, _COUNTS_BY_SAMPLE_TYPE_QUERY.format("?", "?"), ["pbmc", 7], path
    )
    bigint_casts = {
        name: col(name).cast("bigint") for name in (TIME, "count", "total_count")
    }
    return (
        read_csv(spark, path)
        .withColumns(bigint_casts)
        .select("sample", TIME, "population", "count", "total_count")
    )


SQL_RESULT_EXPORT_SQL = f"""
WITH {SHARES_CTE}
SELECT sample, {TIME}, population, count, total_count FROM counted WHERE sample_type = 'pbmc' AND {TIME} >= 7"""


def sample_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total cell count for each sample."""
    return total_per_sample(TrialTables.open(spark, folder)["cell_counts"])


SAMPLE_TOTALS_SQL = (
    "SELECT sample_id, sum(count)::BIGINT AS total_count FROM cell_counts GROUP BY ALL"
)


def sample_totals_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the sample totals, apply count corrections and then withdrawals, and read the result back."""
    tables = TrialTables.open(spark, folder)
    totals = StoredTotals(Store.scratch(spark, "totals"))
    totals.rebuild(tables["cell_counts"])
    readings = resolve_readings(
        read_table(spark, folder, "count_feed"), tables, keep_repeats=True
    )
    totals.apply_corrections(tables["cell_counts"], latest_readings(readings))
    totals.remove(withdrawn_samples(read_table(spark, folder, "withdrawals"), tables))
    return totals.read()


_WITHDRAWN_IDS_SUBQUERY = (
    "(SELECT sample_id FROM samples JOIN withdrawals USING (sample_code))"
)
SAMPLE_TOTALS_REFRESH_SQL = f"""
WITH {CORRECTED_COUNTS_CTE}
SELECT sample_id, sum(count)::BIGINT AS total_count
FROM corrected_counts WHERE sample_id NOT IN {_WITHDRAWN_IDS_SUBQUERY} GROUP BY ALL"""


def sample_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Write samples and counts without the withdrawn samples, and read the remaining counts back."""
    tables = TrialTables.open(spark, folder)
    requests = read_table(spark, folder, "withdrawals")
    return withdraw_samples(tables, requests, Store.scratch(spark, "warehouse")).read(
        "cell_counts"
    )


SAMPLE_WITHDRAWAL_SQL = (
    f"SELECT * FROM cell_counts WHERE sample_id NOT IN {_WITHDRAWN_IDS_SUBQUERY}"
)


_INCREMENTAL_RUN_DATES = ("2025-04-01", "2025-07-01", "2025-10-01")


def scheduled_store_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply quarterly incremental updates to a copy of the warehouse, and return each count with its lineage."""

    def read_batch(
        run_no: int, table: str, time_column: str = "received_at"
    ) -> DataFrame:
        cutoff_flags = (
            f"int({time_column} IS NULL OR {time_column} >= timestamp'{day} 00:00:00Z')"
            for day in _INCREMENTAL_RUN_DATES
        )
        return read_table(spark, folder, table).filter(
            f"1 + {' + '.join(cutoff_flags)} = {run_no}"
        )

    warehouse = Store.scratch(spark, "warehouse")
    with warehouse.change() as txn:
        txn.write_all(TrialTables.open(spark, folder).all())
    for run_no in range(1, len(_INCREMENTAL_RUN_DATES) + 2):
        sheet = read_batch(run_no, "sample_sheet")
        readings = read_batch(run_no, "count_feed")
        update_warehouse(
            warehouse,
            Deliveries(
                sheet, readings, read_batch(run_no, "withdrawals", "requested_at")
            ),
            run_no,
        )
    return read_counts_with_lineage(warehouse.snapshot())


_RUN_NUMBER_EXPR = "1 + " + expand_template(
    "(epoch_us(received_at) >= epoch_us(TIMESTAMP '$'))::BIGINT",
    _INCREMENTAL_RUN_DATES,
    " + ",
)
SCHEDULED_STORE_UPDATE_SQL = f"""
WITH {ACCEPTED_CTE},
taken AS (
    FROM (SELECT *, {_RUN_NUMBER_EXPR} AS run_no FROM flagged)
    QUALIFY NOT row_fault
        AND bool_or(NOT row_fault AND NOT subject_fault) OVER (PARTITION BY run_no, subject ORDER BY row_ord)),
known AS (
    SELECT sample, min(run_no) AS since
    FROM (SELECT sample, run_no FROM taken UNION ALL SELECT sample_code, 0 FROM samples) GROUP BY ALL),
offered AS (
    SELECT sample, population_name AS population, {_RUN_NUMBER_EXPR} AS run_no,
        arg_max(count, feed_id) AS count, max(feed_id) AS sent
    FROM count_feed JOIN known ON sample = sample_code JOIN cell_populations USING (population_name)
    WHERE count >= 0 AND run_no >= since GROUP BY ALL),
settings AS (
    SELECT sample_code AS sample, population_name AS population, count, 'stored' AS source, 0::BIGINT AS run_no
    FROM cell_counts JOIN samples USING (sample_id) JOIN cell_populations USING (population_id)
    UNION ALL
    SELECT sample, population, arg_max(count, row_ord), 'sheet', run_no
    FROM taken UNPIVOT (count FOR population IN ({expand_template("$")})) GROUP BY ALL
    UNION ALL
    SELECT sample, population, count, 'feed', run_no FROM offered
    QUALIFY sent = max(sent) OVER (PARTITION BY sample, population ORDER BY run_no))
SELECT DISTINCT ON (sample, population) * FROM settings ANTI JOIN withdrawals ON sample = sample_code
ORDER BY run_no DESC, source"""


def count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each count with its validity period (SCD Type 2), and read the history back."""
    tables = TrialTables.open(spark, folder)
    readings = read_table(spark, folder, "count_feed")
    return record_history(tables, readings, Store.scratch(spark, "history"))


COUNT_HISTORY_SQL = """
WITH offered AS (
    SELECT sample_code AS sample, population_name AS population, received_at, count, feed_id
    FROM count_feed JOIN samples USING (sample_code) JOIN cell_populations USING (population_name) WHERE count >= 0),
states AS (
    SELECT DISTINCT sample, population, received_at, arg_max(count, feed_id) OVER w AS held, max(feed_id) OVER w AS sent
    FROM offered WINDOW w AS (PARTITION BY sample, population ORDER BY received_at)
    UNION ALL
    SELECT sample_code, population_name, NULL, count, NULL
    FROM cell_counts JOIN samples USING (sample_id) JOIN cell_populations USING (population_id)),
changes AS (
    FROM states
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY sample, population ORDER BY received_at NULLS FIRST))
SELECT sample, population, row_number() OVER w AS version_no, held AS count, received_at AS valid_from,
    lead(received_at) OVER w AS valid_to, sent AS feed_id
FROM changes WINDOW w AS (PARTITION BY sample, population ORDER BY received_at NULLS FIRST)"""


def partitioned_count_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the counts partitioned by project, overwrite the largest project, and summarize each partition."""
    tables = TrialTables.open(spark, folder)
    store = ProjectCountStore(Store.scratch(spark, "project-counts"))
    store.replace_all(tables["cell_counts"], get_enriched_samples(tables, "project"))
    project_sizes = (
        store.read_all().filter("project IS NOT NULL").groupBy("project").count()
    )
    if largest := project_sizes.orderBy(desc("count"), "project").first():
        store.replace(largest.project, store.read(largest.project))
    agg_exprs = columns(
        n_rows="count(*)",
        n_samples="count(DISTINCT sample_id)",
        total_count="sum(count)",
    )
    return store.read_all().groupBy("project").agg(*agg_exprs)


PARTITIONED_COUNT_STORE_SQL = f"""
WITH {ENRICHED_SAMPLES_CTE}
SELECT project, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples, sum(count)::BIGINT AS total_count
FROM cell_counts LEFT JOIN described USING (sample_id) GROUP BY ALL"""


def wide_sheet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the warehouse tables as a wide-format CSV sample sheet, and return its rows."""
    return export_sheet(
        TrialTables.open(spark, folder), Store.scratch(spark, "reports")
    )


WIDE_SHEET_EXPORT_SQL = f"""
WITH {ENRICHED_SAMPLES_CTE}, {CORE_COUNTS_CTE}
SELECT {expand_template("$", get_sheet_columns())} FROM described LEFT JOIN core_counts USING (sample_id)"""
