"""Column names and schemas for the sample sheet, the raw laboratory inputs and the eight warehouse tables."""

from collections.abc import Mapping
from types import MappingProxyType
from typing import NamedTuple

Panel = Mapping[str, str]
"""Mapping from a sheet's count columns to their labels, in display order."""

# The five populations that every project measures, with their labels.
CORE_PANEL: Panel = MappingProxyType(
    {
        "b_cell": "B cell",
        "cd8_t_cell": "CD8 T cell",
        "cd4_t_cell": "CD4 T cell",
        "nk_cell": "NK cell",
        "monocyte": "Monocyte",
    }
)
CORE_POPULATIONS = tuple(CORE_PANEL)

TIME = "time_from_treatment_start"

CODE_COLUMNS = ("project", "subject", "sample")
CATEGORY_COLUMNS = ("condition", "treatment", "response", "sample_type")
DESCRIPTIVE_COLUMNS = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    TIME,
)
OPTIONAL_COLUMNS = tuple(
    name for name in DESCRIPTIVE_COLUMNS if name not in CODE_COLUMNS
)

OVERLONG_RECORD = "overlong_record"
"""Column holding the raw CSV record if it has more fields than the header, otherwise null."""

VALID_AGE = "age BETWEEN 0 AND 120"
VALID_SEX = "sex IN ('M', 'F')"
HAS_OUTCOME = "response IN ('yes', 'no')"


def get_sheet_columns(panel: Panel = CORE_PANEL) -> tuple[str, ...]:
    """Return all sample sheet columns, in sheet order."""
    return (*DESCRIPTIVE_COLUMNS, *panel)


def get_required_columns(panel: Panel = CORE_PANEL) -> tuple[str, ...]:
    """Return the columns a sheet must have to pass validation."""
    return (*CODE_COLUMNS, *panel)


def get_integer_columns(panel: Panel = CORE_PANEL) -> tuple[str, ...]:
    """Return the sheet columns that hold integers."""
    return ("age", TIME, *panel)


class Lookup(NamedTuple):
    """A lookup table that maps each value of a category to an id."""

    table: str
    id_column: str
    name_column: str


LOOKUPS = MappingProxyType(
    {
        "project": Lookup("projects", "project_id", "project_code"),
        "condition": Lookup("conditions", "condition_id", "condition_name"),
        "treatment": Lookup("treatments", "treatment_id", "treatment_name"),
        "sample_type": Lookup("sample_types", "sample_type_id", "sample_type_name"),
        "population": Lookup("cell_populations", "population_id", "population_name"),
    }
)

STORED_TABLE_SCHEMAS = MappingProxyType(
    {
        "projects": "project_id bigint, project_code string",
        "conditions": "condition_id bigint, condition_name string",
        "treatments": "treatment_id bigint, treatment_name string",
        "sample_types": "sample_type_id bigint, sample_type_name string",
        "cell_populations": (
            "population_id bigint, population_name string, display_name string, sort_order bigint"
        ),
        "subjects": (
            "subject_id bigint, subject_code string, project_id bigint, condition_id bigint, "
            "age bigint, sex string"
        ),
        "samples": (
            "sample_id bigint, sample_code string, subject_id bigint, treatment_id bigint, "
            f"sample_type_id bigint, response string, {TIME} bigint"
        ),
        "cell_counts": "sample_id bigint, population_id bigint, count bigint",
    }
)


class ForeignKey(NamedTuple):
    """A column that references the column of the same name in the ``parent`` table."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("subjects", "project_id", "projects"),
    ForeignKey("subjects", "condition_id", "conditions"),
    ForeignKey("samples", "subject_id", "subjects"),
    ForeignKey("samples", "treatment_id", "treatments"),
    ForeignKey("samples", "sample_type_id", "sample_types"),
    ForeignKey("cell_counts", "sample_id", "samples"),
    ForeignKey("cell_counts", "population_id", "cell_populations"),
)

DELIVERY_SCHEMAS = MappingProxyType(
    {
        "sample_sheet": ", ".join(
            [
                "row_ord bigint",
                "received_at timestamp",
                *(f"{name} string" for name in get_sheet_columns()),
            ]
        ),
        "sheet_files": "file_id bigint, file_name string, received_at timestamp, csv_text string",
        "count_feed": (
            "feed_id bigint, sample_code string, population_name string, count bigint, "
            "measured_at timestamp, received_at timestamp"
        ),
        "withdrawals": "request_id bigint, sample_code string, requested_at timestamp, reason string",
    }
)
