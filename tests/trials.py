"""Small trial datasets for the tests. All subjects, samples and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from cohortspark.schema import (
    CORE_PANEL,
    CORE_POPULATIONS,
    DELIVERY_SCHEMAS,
    STORED_TABLE_SCHEMAS,
    get_sheet_columns,
)
from cohortspark.session import ROWS_PER_TASK_SETTING

HAND_WORKED_SHEET = f"""\
{",".join(get_sheet_columns())}
prj2,sbj1, Melanoma ,57,male,Miraclib,YES,s01,PBMC,0,100,200,400,100,200
prj2,sbj1,melanoma,99,F,miraclib,yes,s02,pbmc,7,110,190,410,90,200
prj1,sbj2,melanoma,61.0,female,miraclib,no,s03,pbmc,0,150,250,300,120,180
prj1,sbj2,melanoma,61,F,miraclib,no,s04,pbmc,7,160,240,310,130,160
prj1,sbj3,melanoma,abc,M,comparator,yes,s05,wb,0,205,195,300,100,200
prj1,sbj4,melanoma,40,,miraclib,,s06,pbmc,0,1,799,NA,oops,
prj3,sbj5,healthy,35,F,none,,s07,pbmc,0,0,0,0,0,0
prj3,sbj6,,50,M,None,no,s08,pbmc,0,10,20,30,40,50
prj3,sbj6,,50,M,miraclib,yes,s08,wb,14,60,,,,
"""

CORE_ROWS = [
    (index + 1, name, label, index)
    for index, (name, label) in enumerate(CORE_PANEL.items())
]

_SCHEMAS = {
    **STORED_TABLE_SCHEMAS,
    **DELIVERY_SCHEMAS,
    "lineitem": "l_partkey bigint, l_extendedprice double, l_returnflag string",
}
_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_PROJECTS = [
    "ONC-7",
    "onc-7",
    "ONC-7/ext B",
    "0042",
    "42",
    'a,"b"',
    "～",
    "🔬",
    "unknown",
    "",
]
_START = datetime(2025, 1, 30, tzinfo=UTC)


def create_constrained_session(
    spark: SparkSession, task_rows: int = 40
) -> SparkSession:
    """Create a session with a low rows-per-task limit and automatic broadcast joins disabled.

    The session also rejects implicit cross joins and uses a time zone far from UTC.
    """
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(task_rows))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


def write_rows(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Write rows as one Parquet file with the schema of ``table``."""
    schema = pa.schema(
        (name, _TYPES[dtype])
        for name, dtype in map(str.split, _SCHEMAS[table].split(", "))
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all trial tables. Omitted tables are empty, except ``cell_populations``, which defaults to ``CORE_ROWS``."""
    for name in _SCHEMAS:
        write_rows(
            output_dir / f"{name}.parquet",
            name,
            {"cell_populations": CORE_ROWS, **tables}.get(name, []),
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate trial tables with ties, nulls, orphaned foreign keys and edge-case strings.

    The data is skewed: one subject has about a third of the samples.
    """
    rng = random.Random(7)
    choice = rng.choice
    populations = [
        (10 - core_id, name, label, order) for core_id, name, label, order in CORE_ROWS
    ]
    populations += [
        (1, "Treg", None, None),
        (2, "gate, 2", None, 2),
        (-3, "unused", "Unused", 9),
    ]
    subjects = [
        (
            subject_id,
            f"P{subject_id:03d}",
            choice([1] * 8 + [*range(1, len(_PROJECTS) + 1), 99]),
            1 if subject_id == 0 else choice([1] * 6 + [2, 2, 3, None, 77]),
            choice([*range(58, 72), 0, 120, 121, -1, None]),
            choice(["M", "F"] * 6 + ["m", "", None]),
        )
        for subject_id in range(-2, 170)
    ]
    edge_case_codes = [
        "007",
        "7",
        'say "hi", twice',
        "two\nlines",
        " padded ",
        "",
        "back\\slash",
        "NA",
        "#1",
    ]
    samples = [
        (
            sample_id,
            (
                edge_case_codes[sample_id]
                if 0 <= sample_id < len(edge_case_codes)
                else f"S{sample_id}"
            ),
            choice([0, rng.randrange(-2, 174), rng.randrange(-2, 174)]),
            choice([1] * 12 + [2, 2, 3, 4, None, 55]),
            choice([1] * 10 + [2, 2, 2, 3, None, 66]),
            choice(["yes", "no"] * 8 + ["Yes", "", None, "pending"]),
            choice([0] * 6 + [7, 7, 7, 14, 14, 15, -7, None]),
        )
        for sample_id in range(-1, 1100)
    ]
    counts = []
    for sample_id in range(-1, 1104):
        values = choice(
            [range(1, 6)] * 3
            + [range(1, 3000)] * 4
            + [[4]] * 4
            + [[0], [-1, 0, 1], [1, 2**40]]
        )
        for population_id in (9, 8, 7, 6, 5, 1, 2, 404):
            if (
                rng.random() < {1: 0.5, 2: 0.02, 404: 0.05}.get(population_id, 0.96)
                and sample_id % 50 != 20
            ):
                counts.append((sample_id, population_id, choice(values)))

    def generate_timestamp() -> datetime:
        return _START + timedelta(hours=6 * rng.randrange(200))

    sample_codes = (
        [row[1] for row in samples[:150]] + ["S10"] * 80 + ["s10", "nobody", None]
    )
    population_names = [row[1] for row in populations] + [
        *CORE_POPULATIONS,
        "B_CELL",
        None,
    ]
    feed = []
    for feed_id in range(1500):
        received_at = generate_timestamp()
        measured_at = choice(
            [received_at - timedelta(hours=hours) for hours in (-2, 1, 24, 25, 900)]
            + [None]
        )
        feed.append(
            (
                feed_id,
                choice(sample_codes),
                choice(population_names),
                choice([*range(0, 5000, 97), -1, -1, None]),
                measured_at,
                received_at,
            )
        )
    withdrawals = [
        (
            request_id,
            choice(sample_codes),
            choice([generate_timestamp(), generate_timestamp(), None]),
            None,
        )
        for request_id in range(25)
    ]
    sheet = [
        (row_ord, generate_timestamp(), *_generate_sheet_row(rng))
        for row_ord in rng.sample(range(-50, 10**5), 900)
    ]
    part_keys = (
        choice([0, rng.randrange(60), rng.randrange(60), None]) for _ in range(1200)
    )
    prices = [*range(40), 0.5, -0.0, float("nan"), None]
    return {
        "projects": list(enumerate(_PROJECTS, start=1)),
        "conditions": [(1, "melanoma"), (2, "healthy"), (3, "Melanoma")],
        "treatments": [(1, "miraclib"), (2, "placebo"), (3, "MIRACLIB"), (4, "none")],
        "sample_types": [(1, "pbmc"), (2, "wb"), (3, "csf")],
        "cell_populations": populations,
        "subjects": subjects,
        "samples": samples,
        "cell_counts": rng.sample(counts, len(counts)),
        "sample_sheet": sheet,
        "sheet_files": [
            (file_id, "run.csv", generate_timestamp(), _generate_sheet_file(rng))
            for file_id in range(-12, 40)
        ],
        "count_feed": feed + feed[::9],
        "withdrawals": withdrawals + withdrawals[::4],
        "lineitem": [
            (part_key, choice(prices), choice("RRAAN")) for part_key in part_keys
        ],
    }


def _generate_sheet_row(rng: random.Random) -> list[str | None]:
    """Generate a sample sheet row with data entry errors. Sample codes can repeat, including across subjects."""
    choice = rng.choice

    def add_noise(value: object, *variants: str) -> str | None:
        if rng.random() < 0.94:
            return choice(
                ["{}"] * 6 + [" {}\t", "\N{NO-BREAK SPACE}{}\N{IDEOGRAPHIC SPACE}"]
            ).format(value)
        return choice([None, "", "  ", "NA", " NA ", "None", *variants])

    numeric_variants = (
        "12.0",
        "+3",
        "12e1",
        "1,234",
        "12d",
        "0x1F",
        ".",
        "3.5",
        "1e15",
        "-4",
    )
    return [
        add_noise(choice(_PROJECTS[:-1] + ["NEW-1"])),
        add_noise(
            choice(
                ["P000", f"P{rng.randrange(100, 300)}", f"p{rng.randrange(100, 200)}"]
            )
        ),
        add_noise(
            choice(["melanoma", "MELANOMA", "Melanoma", "Lupus", "β-Thal, major"])
        ),
        add_noise(rng.randrange(50, 53), "121", "121", *numeric_variants),
        add_noise(choice(["M", "f", "Female"]), "unknown", "女"),
        add_noise(choice(["miraclib", "Miraclib", "miraclib", "none", "new\\drug"])),
        add_noise(choice(["yes", "NO", "no", "Yes", 'see "note",\nlater'])),
        add_noise(choice(["007", *[f"S{rng.randrange(900, 1600)}"] * 12])),
        add_noise(choice(["pbmc", "PBMC", "pbmc", "Tumor"])),
        add_noise(choice([0, 0, 7, -14]), *numeric_variants),
        *(add_noise(rng.randrange(30), *numeric_variants) for _ in CORE_POPULATIONS),
    ]


def _generate_sheet_file(rng: random.Random) -> str | None:
    """Generate CSV content with random columns, quoting and line endings, including ragged and empty rows."""
    if rng.random() < 0.1:
        return rng.choice([None, "", "\n\r\n"])
    header = [
        name
        for name in (*get_sheet_columns(), "Treg", "gate, 2", "Sample")
        if rng.random() < 0.96
    ]
    rng.shuffle(header)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_terminator = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_terminator)
    writer.writerows([[]] * rng.randrange(2) + [header])
    for _ in range(rng.choice([0, 3, 10, 25])):
        values = dict(zip(get_sheet_columns(), _generate_sheet_row(rng)))
        record = [
            values.get(name, rng.choice(["5", "17", "0", "-2", "a\r\nb"]))
            for name in header
        ]
        writer.writerow(rng.choice([record] * 12 + [record[:-3], [*record, ""], []]))
    content = buffer.getvalue()
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(
        [content, content.removesuffix(line_terminator)]
    )
