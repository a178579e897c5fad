"""Normalise accepted sheet rows into the eight trial tables.

Rows are deduplicated by ``row_ord``: subjects and samples take all attributes from their first row, while each
count takes its last non-null value. Ids are deterministic, so reloading the same data produces the same tables.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortspark.functions.cleaning import clean_text, parse_whole_number
from cohortspark.functions.sql_text import array, columns, identifier, literal, stack
from cohortspark.operators.deduplicate import first_per_key, last_value
from cohortspark.operators.joins import join_many_to_one, union_all
from cohortspark.operators.ordered import materialize_row_numbers
from cohortspark.operators.positions import number_marked, suits_bitmap
from cohortspark.operators.sieve import split_by_candidate_keys, prefiltered_anti_join
from cohortspark.schema import (
    CORE_PANEL,
    FOREIGN_KEYS,
    LOOKUPS,
    STORED_TABLE_SCHEMAS,
    TIME,
    Panel,
)
from cohortspark.scratch import MaterializedResult, materialize
from cohortspark.session import run_concurrently, create_small_dataframe
from cohortspark.sources.sheet_csv import SheetFiles
from cohortspark.sources.tables import TrialTables

SHEET_LOOKUPS = ("project", "condition", "treatment", "sample_type")
SUBJECT_ATTRIBUTES = ("project", "condition", "age", "sex")
SAMPLE_ATTRIBUTES = ("subject", "treatment", "response", "sample_type", TIME)
COUNT_KEY = ["sample_id", "population_id"]


class NormalisedSheet:
    """Normalised tables built from a sheet's accepted rows, merged with the ``stored`` tables if provided.

    Existing lookups, subjects and samples are never updated. New ones get the next sequential ids: lookup values
    in code-point order, subjects and samples in order of first appearance. Counts are upserted.
    """

    def __init__(
        self,
        accepted_df: DataFrame,
        stored: TrialTables | None = None,
        panel: Panel = CORE_PANEL,
    ):
        self._accepted = accepted_df
        self._stored = stored
        self._panel = panel
        self._spark = accepted_df.sparkSession
        self._last_id = _get_max_ids(stored)
        self._numbers_in_place = suits_bitmap(accepted_df, "row_ord")

    def tables(self) -> dict[str, DataFrame]:
        """Return all eight tables keyed by name, with the five lookup tables first."""
        steps = [
            lambda: self.new_lookup_values,
            lambda: self._new_subjects,
            lambda: self._sheet_samples,
        ]
        run_concurrently(self._spark, steps)
        return {
            **{
                LOOKUPS[category].table: self.lookup(category)
                for category in SHEET_LOOKUPS
            },
            "cell_populations": self.cell_populations,
            "subjects": self.subjects,
            "samples": self.samples,
            "cell_counts": self.cell_counts,
        }

    @cached_property
    def new_lookup_values(self) -> DataFrame:
        """New values for the four sheet lookup tables, with columns ``lookup``, ``id`` and ``name``."""
        lookups = [LOOKUPS[category] for category in SHEET_LOOKUPS]
        unpivot_expr = stack(
            [
                (literal(LOOKUPS[category].table), category)
                for category in SHEET_LOOKUPS
            ],
            "lookup",
            "name",
        )
        values_df = (
            self._accepted.selectExpr(unpivot_expr).filter("name != ''").distinct()
        )
        if self._stored:
            existing_df = union_all(
                self._stored[table].selectExpr(
                    f"'{table}' AS lookup", f"{name_column} AS name"
                )
                for table, _, name_column in lookups
            )
            values_df = values_df.join(existing_df, ["lookup", "name"], "left_anti")
        numbered_df = materialize_row_numbers(values_df, ["lookup", "name"], "position")
        min_positions = dict(numbered_df.groupBy("lookup").min("position").collect())
        id_offsets = (
            f"'{table}', {self._last_id[column] + 1 - min_positions.get(table, 0)}L"
            for table, column, _ in lookups
        )
        return numbered_df.selectExpr(
            "lookup", f"map({', '.join(id_offsets)})[lookup] + position AS id", "name"
        )

    def lookup(self, category: str) -> DataFrame:
        """Return the lookup table for a category, including both stored and new values."""
        table, id_column, name_column = LOOKUPS[category]
        new_df = self.new_lookup_values.filter(f"lookup = '{table}'")
        return self._after_stored(
            table, new_df.selectExpr(f"id AS {id_column}", f"name AS {name_column}")
        )

    @cached_property
    def cell_populations(self) -> DataFrame:
        """The stored populations plus any new populations from the panel."""
        new_rows = [
            (self._population_ids[name], name, label, sort_order)
            for sort_order, (name, label) in enumerate(self._panel.items())
            if self._population_ids[name] > self._last_id["population_id"]
        ]
        table = "cell_populations"
        return self._after_stored(
            table,
            create_small_dataframe(self._spark, new_rows, STORED_TABLE_SCHEMAS[table]),
        )

    @cached_property
    def subjects(self) -> DataFrame:
        """One row per subject."""
        new_df = self._with_ids(self._new_subjects, "project", "condition").selectExpr(
            "subject_id",
            "subject AS subject_code",
            "project_id",
            "condition_id",
            "age",
            "sex",
        )
        return self._after_stored("subjects", new_df)

    @cached_property
    def samples(self) -> DataFrame:
        """One row per sample, including samples without counts."""
        return self._after_stored("samples", self.new_samples)

    @cached_property
    def new_samples(self) -> DataFrame:
        """The rows that this sheet inserts into ``samples``."""
        new_subjects_df = self._new_subjects.selectExpr(
            "subject_id", "subject AS subject_code"
        )
        subject_ids_df = self._after_stored(
            "subjects", new_subjects_df
        ).withColumnRenamed("subject_code", "subject")
        # Resolve names to ids first to reduce the size of the shuffle on subject.
        new_df = self._with_ids(
            self._sheet_samples.filter("is_new"), "treatment", "sample_type"
        )
        joined_df = join_many_to_one(
            new_df,
            MaterializedResult(subject_ids_df, subject_ids_df.count()),
            ["subject"],
            spread_by="row_ord",
        )
        return joined_df.selectExpr(
            "sample_id",
            "sample AS sample_code",
            "subject_id",
            "treatment_id",
            "sample_type_id",
            "response",
            TIME,
        )

    @cached_property
    def restated_samples(self) -> DataFrame:
        """The ``sample_id`` of every stored sample that also appears in this sheet."""
        return self._sheet_samples.filter("NOT is_new").select("sample_id")

    @cached_property
    def cell_counts(self) -> DataFrame:
        """One row per sample and population with a count."""
        return (
            upsert_counts(self._stored["cell_counts"], self.sheet_counts)
            if self._stored
            else self.sheet_counts
        )

    @cached_property
    def sheet_counts(self) -> DataFrame:
        """The sheet's non-null counts, unpivoted into ``cell_counts`` rows."""
        population_columns = [
            (f"{self._population_ids[name]}L", identifier(name)) for name in self._panel
        ]
        counts_df = self._sheet_samples.selectExpr(
            "sample_id", stack(population_columns, "population_id", "count")
        )
        return counts_df.filter("count IS NOT NULL")

    @cached_property
    def _new_subjects(self) -> DataFrame:
        attributes_df = self._accepted.select("subject", "row_ord", *SUBJECT_ATTRIBUTES)
        subjects_df = first_per_key(attributes_df, ["subject"], "row_ord")
        new_df = self._with_stored_id(subjects_df, "subjects", "subject").filter(
            "stored_id IS NULL"
        )
        numbered_df = self._numbered(new_df.drop("stored_id"), among=attributes_df)
        return numbered_df.selectExpr(
            "*", f"{self._last_id['subject_id']}L + position AS subject_id"
        )

    @cached_property
    def _sheet_samples(self) -> DataFrame:
        """One wide row per sample. Counts are deduplicated here too, to avoid shuffling them in long format.

        Duplicate and stored samples are identified from their codes alone. Other samples need no aggregation.
        """
        dedup_exprs = {
            **{
                name: f"min_by({name}, row_ord)"
                for name in ("row_ord", *SAMPLE_ATTRIBUTES)
            },
            **{name: last_value(name, "row_ord") for name in self._panel},
        }
        codes_df = self._with_stored_id(
            self._accepted.groupBy("sample").count(), "samples", "sample"
        )
        duplicate_keys_df = materialize(
            codes_df.filter("count > 1 OR stored_id IS NOT NULL").drop("count"),
            compact=True,
        )
        candidates_df, unique_df = split_by_candidate_keys(
            self._accepted, duplicate_keys_df, "sample"
        )
        samples_df = (
            candidates_df.groupBy("sample")
            .agg(*columns(**dedup_exprs))
            .join(duplicate_keys_df, "sample", "left")
        )
        samples_df = samples_df.selectExpr("*", "stored_id IS NULL AS is_new")
        if self._stored or self._numbers_in_place:
            samples_df = materialize(samples_df, compact=True)
        unique_df = unique_df.selectExpr(
            "sample",
            *map(identifier, dedup_exprs),
            "bigint(NULL) AS stored_id",
            "true AS is_new",
        )
        new_df = samples_df.filter("is_new").unionByName(unique_df)
        numbered_df = self._numbered(new_df, among=new_df)
        if self._stored:
            numbered_df = numbered_df.unionByName(
                samples_df.filter("NOT is_new"), allowMissingColumns=True
            )
        return numbered_df.selectExpr(
            "*",
            f"coalesce(stored_id, {self._last_id['sample_id']}L + position) AS sample_id",
        )

    @cached_property
    def _population_ids(self) -> dict[str, int]:
        stored_ids = {}
        if self._stored:
            populations_df = self._stored.names("population").filter(
                col("population").isin(*self._panel)
            )
            stored_ids = {
                name: population_id for population_id, name in populations_df.collect()
            }
        new_names = (name for name in self._panel if name not in stored_ids)
        return stored_ids | {
            name: new_id
            for new_id, name in enumerate(new_names, self._last_id["population_id"] + 1)
        }

    def _numbered(self, df: DataFrame, among: DataFrame) -> DataFrame:
        """Add a ``position`` row number ordered by ``row_ord``. ``among`` is a cheap-to-scan superset of ``df``."""
        if self._numbers_in_place:
            return number_marked(among, df, "row_ord", "position")
        return materialize_row_numbers(df, ["row_ord"], "position")

    def _with_stored_id(self, df: DataFrame, table: str, join_key: str) -> DataFrame:
        if not self._stored:
            return df.selectExpr("*", "bigint(NULL) AS stored_id")
        stored_ids_df = self._stored[table].selectExpr(
            f"{join_key}_code AS {join_key}", f"{join_key}_id AS stored_id"
        )
        return df.join(stored_ids_df, join_key, "left")

    def _with_ids(self, df: DataFrame, *categories: str) -> DataFrame:
        for category in categories:
            lookup_df = self.lookup(category).withColumnRenamed(
                LOOKUPS[category].name_column, category
            )
            df = join_many_to_one(
                df, lookup_df, [category], "left", spread_by="row_ord"
            )
        return df

    def _after_stored(self, table: str, new_df: DataFrame) -> DataFrame:
        return (
            self._stored[table].select(*new_df.columns).unionByName(new_df)
            if self._stored
            else new_df
        )


def _get_max_ids(stored: TrialTables | None) -> dict[str, int]:
    """Return the maximum of each id column, including dangling foreign keys so new ids never match orphaned rows."""
    max_ids = dict.fromkeys((key.column for key in FOREIGN_KEYS), 0)
    if stored:
        ids_df = union_all(
            stored[table].selectExpr(
                f"'{key.column}' AS id_column", f"{key.column} AS id"
            )
            for key in FOREIGN_KEYS
            for table in (key.table, key.parent)
        )
        max_ids.update(
            ids_df.filter("id IS NOT NULL").groupBy("id_column").max("id").collect()
        )
    return max_ids


def upsert_counts(stored: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df``, which must have one row per sample and population, into the stored counts."""
    return prefiltered_anti_join(stored, updates_df, COUNT_KEY).unionByName(
        updates_df.select(*stored.columns)
    )


def get_latest_counts(accepted_df: DataFrame, panel: Panel = CORE_PANEL) -> DataFrame:
    """Return the latest non-null count, its ``source_row_ord`` and the number of values per sample and population.

    Aggregating before unpivoting shuffles one row per sample rather than one per count.
    """
    cells_expr = array(
        f"struct({literal(name)} AS population, {last_value(name, 'row_ord')} AS count, "
        f"max(IF({identifier(name)} IS NULL, NULL, row_ord)) AS source_row_ord, "
        f"count({identifier(name)}) AS n_values)"
        for name in panel
    )
    wide_df = accepted_df.groupBy("sample").agg(*columns(cells=cells_expr))
    return wide_df.selectExpr("sample", "inline_outer(cells)").filter("n_values > 0")


def get_latest_counts_across_panels(
    files: SheetFiles, tables: TrialTables
) -> DataFrame:
    """Return the latest valid count and its file per sample and population, across files with different panels.

    Any column named after a stored population is a count column, so adding a population only needs a lookup row.
    """
    cells_df = files.cells().withColumnRenamed("column_name", "population")
    counts_df = cells_df.join(
        tables.names("population"), "population", "left_semi"
    ).select(
        "file_id",
        "record_no",
        "population",
        *columns(
            sample=clean_text("sample"),
            count=f"bigint(nanvl({parse_whole_number('field')}, NULL))",
        ),
    )
    return (
        counts_df.groupBy("sample", "population")
        .agg(
            *columns(
                latest="max(IF(sample != '' AND count >= 0, struct(file_id, record_no, count), NULL))"
            )
        )
        .filter("latest IS NOT NULL")
        .select("sample", "population", "latest.count", "latest.file_id")
    )


def preview_count_changes(
    accepted_df: DataFrame, stored: TrialTables, panel: Panel = CORE_PANEL
) -> DataFrame:
    """Preview the merge action for each incoming count: new_sample, insert, update or unchanged."""
    sample_ids_df = stored["samples"].selectExpr("sample_code AS sample", "sample_id")
    action_expr = """
        CASE WHEN sample_id IS NULL THEN 'new_sample'
             WHEN old_count IS NULL THEN 'insert'
             WHEN old_count = count THEN 'unchanged'
             ELSE 'update' END"""
    return (
        get_latest_counts(accepted_df, panel)
        .join(sample_ids_df, "sample", "left")
        .join(stored.names("population"), "population", "left")
        .transform(lambda df: _join_stored_counts(df, stored["cell_counts"]))
        .selectExpr(
            "sample",
            "population",
            "old_count",
            "count AS new_count",
            f"{action_expr} AS action",
        )
    )


def _join_stored_counts(
    incoming_df: DataFrame, stored_counts_df: DataFrame
) -> DataFrame:
    """Left join the stored counts. New samples all have a null id, so their join key is salted to avoid skew."""
    salted_df = incoming_df.selectExpr(
        "*", "IF(sample_id IS NULL, xxhash64(sample), sample_id) AS spread"
    )
    existing_df = stored_counts_df.selectExpr(
        *COUNT_KEY, "sample_id AS spread", "count AS old_count"
    )
    return salted_df.join(existing_df, [*COUNT_KEY, "spread"], "left")
