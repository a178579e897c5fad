"""Streaming jobs for sample sheet rows.

Uploads can arrive out of order, so "first" and "last" are determined by ``row_ord``, never by arrival time. For the
same reason each row is validated independently: unlike in a batch load, an earlier row cannot suppress a
subject-level validation error.
"""

from functools import partial

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns, literal
from cohortspark.operators.deduplicate import first_per_key
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.partitions import repartition_small_input
from cohortspark.plans.cohorts import COHORT_NAME_COLUMNS, DEFAULT_COHORT, Cohort
from cohortspark.plans.normalise import SAMPLE_ATTRIBUTES, SUBJECT_ATTRIBUTES
from cohortspark.plans.sheet import flag_validation_errors
from cohortspark.schema import CORE_POPULATIONS, TIME, get_sheet_columns
from cohortspark.scratch import materialize
from cohortspark.session import run_concurrently
from cohortspark.sources.store import Transaction, Snapshot, Store
from cohortspark.streaming.sink import IncrementalTable, UpdateModeTable, StreamJob


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    """Return the latest count per sample and population, with its source ``row_ord`` as ``<population>_row``."""
    agg_exprs = {}
    for population in CORE_POPULATIONS:
        agg_exprs |= {
            population: f"max_by({population}, {population}_row)",
            f"{population}_row": f"max({population}_row)",
        }
    return rows.groupBy("sample").agg(*columns(**agg_exprs))


SUBJECTS = IncrementalTable(
    "subjects", partial(first_per_key, keys=["subject"], order="row_ord")
)
SAMPLES = IncrementalTable(
    "samples", partial(first_per_key, keys=["sample"], order="row_ord")
)
COUNTS = IncrementalTable("counts", _get_latest_counts)
QUARANTINE = IncrementalTable("quarantine")
BASELINE_CANDIDATES = UpdateModeTable("baseline_candidates", ["sample"])


def ingest_sheets(sheet_rows: DataFrame, store: Store) -> StreamJob:
    """Upsert subjects, samples and counts by their natural keys, and append invalid rows to ``quarantine``."""

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        flagged_df = materialize(
            flag_validation_errors(repartition_small_input(batch_df))
        )
        valid_df = flagged_df.filter("faults = ''").replace(
            "", None, list(COHORT_NAME_COLUMNS)
        )
        row_ord_exprs = {
            f"{name}_row": f"IF({name} IS NULL, NULL, row_ord)"
            for name in CORE_POPULATIONS
        }
        upserts = {
            SUBJECTS: valid_df.select("subject", "row_ord", *SUBJECT_ATTRIBUTES),
            SAMPLES: valid_df.select("sample", "row_ord", *SAMPLE_ATTRIBUTES),
            COUNTS: valid_df.select(
                "sample", *CORE_POPULATIONS, *columns(**row_ord_exprs)
            ),
        }
        writes = [
            partial(table.add, txn, table.settle(df)) for table, df in upserts.items()
        ]
        invalid_df = flagged_df.filter("faults != ''").select("delivered.*", "faults")
        run_concurrently(
            batch_df.sparkSession, [*writes, partial(QUARANTINE.add, txn, invalid_df)]
        )

    return StreamJob(sheet_rows, store, apply_batch)


def ingested_sheet(snapshot: Snapshot) -> DataFrame:
    """Return the data stored so far by :func:`ingest_sheets`, as one sheet row per sample."""
    samples_df = join_many_to_one(
        SAMPLES.read(snapshot),
        SUBJECTS.read(snapshot).drop("row_ord"),
        ["subject"],
        spread_by="row_ord",
    )
    return samples_df.join(COUNTS.read(snapshot), "sample").select(*get_sheet_columns())


def track_enrolment(
    sheet_rows: DataFrame, store: Store, cohort: Cohort = DEFAULT_COHORT
) -> StreamJob:
    """Maintain the ``enrolment`` table: the baseline cohort's sample, subject and responder counts per project.

    Spark's streaming state holds the earliest valid row seen for each sample. A late-arriving row can move a sample
    into or out of the cohort, so every sample that ever had a baseline row is stored, and the counts are
    recomputed from those candidates.
    """
    cohort_predicate = " AND ".join(
        f"{name} <=> {literal(getattr(cohort, name))}" for name in COHORT_NAME_COLUMNS
    )
    is_baseline = (
        f"(faults = '' AND {cohort_predicate} AND {TIME} <=> {cohort.baseline:d})"
    )
    sample_struct = f"struct(project, subject, response <=> 'yes' AS responded, {is_baseline} AS is_baseline)"
    # Skip invalid rows inside the aggregates: a filter would be pushed down and re-evaluate the cleaning expressions.
    first_valid_expr = f"min_by({sample_struct}, IF(faults = '', row_ord, NULL))"
    candidates_df = (
        flag_validation_errors(sheet_rows)
        .groupBy("sample")
        .agg(*columns(first=first_valid_expr, ever_baseline=f"some({is_baseline})"))
        .filter("ever_baseline")
        .select("sample", "first.*")
    )

    def apply_batch(batch_df: DataFrame, txn: Transaction) -> None:
        BASELINE_CANDIDATES.apply(batch_df, txn)
        enrolment_df = (
            BASELINE_CANDIDATES.read(txn.preview())
            .filter("is_baseline")
            .groupBy("project", "subject")
            .agg(*columns(n_samples="count(*)", responded="some(responded)"))
            .groupBy("project")
            .agg(
                *columns(
                    n_samples="sum(n_samples)",
                    n_subjects="count(*)",
                    n_responders="count_if(responded)",
                )
            )
        )
        txn.write("enrolment", enrolment_df)

    return StreamJob(candidates_df, store, apply_batch, "update")
