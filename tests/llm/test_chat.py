"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import json
import random
import re

import pytest

from cohortspark.llm.chat import (
    Template,
    to_records,
    normalize_turns,
    format_conversations,
    profile_schemas,
)
from cohortspark.session import create_small_dataframe

EXCHANGE = [("user", "Q"), ("assistant", "A")]
BRACKET_TEMPLATE = Template(opening="[INST]", separator="[/INST]", closing="</s>")


def make_turn_records(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    conflicting_df = df.selectExpr(
        "*", "1 AS record", "2 AS position", "3 AS TEXT", "4 AS paths"
    )
    return to_records(conflicting_df, "conv_id", "turn")


def parse_formatted(formatted_df, template):
    turns_expr = template.read_turns("formatted")
    trained_expr = template.read_trained("formatted", "loss_spans")
    parts = formatted_df.selectExpr(
        "*", f"{turns_expr} AS turns", f"{trained_expr} AS trained"
    ).collect()
    return sorted(
        parts,
        key=lambda row: (row.conv_id is None, row.conv_id, row.part is None, row.part),
    )


def test_maps_mixed_schemas_in_json_column(spark):
    records = [
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant", "name": "n"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ],
            "meta": {"prompt": 1},
        },
        {"instruction": "Q", "input": "", "output": "A", "text": "already rendered"},
        {"prompt": "Q", "completion": "A"},
        {"completion": "A", "prompt": "Q"},
        {"system": "S", "instruction": "Q", "input": "I", "output": None},
        {
            "messages": [{"speaker": "user"}],
            "messages[].role": 1,
            "messages[].content": 2,
        },
    ]
    lines = [*map(json.dumps, records), "{broken", None]
    df = to_records(
        create_small_dataframe(spark, list(enumerate(lines)), "id long, line string"),
        "id",
        json="line",
    )
    parts = parse_formatted(format_conversations(df), Template())
    with_system = [("system", "S"), ("user", "Q\n\nI"), ("assistant", "")]
    assert [list(map(tuple, part.turns)) for part in parts] == [
        *[EXCHANGE] * 5,
        with_system,
        [],
        [],
        [],
    ]
    assert [part.n_unmapped for part in parts] == [0] * 6 + [1] * 3
    schema_profile = {
        tuple(row.paths): (row.layout, row.n_records)
        for row in profile_schemas(df).collect()
    }
    assert schema_profile["completion", "prompt"] == (
        "completion",
        2,
    ) and schema_profile[()] == (None, 2)


def test_unions_tables_with_different_nested_schemas(spark):
    nested = create_small_dataframe(
        spark,
        [(1, EXCHANGE)],
        "id long, messages array<struct<role: string, content: string>>",
    )
    flat = create_small_dataframe(
        spark, [(2, "Q", "A")], "id long, question string, answer string"
    )
    turns = normalize_turns(
        to_records(nested, "id").union(to_records(flat, "id"))
    ).orderBy("conv_id", "step")
    assert [(row.role, row.text) for row in turns.collect()] == EXCHANGE * 2


@pytest.mark.parametrize("template", [Template(), BRACKET_TEMPLATE])
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "<\\|im_end|>",
        "[",
        "INST]",
        "|>",
        "\n",
        "😀",
        "$1",
        " ",
        "a",
    ]
    roles = ["user", "assistant", "assistant", template.separator]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))),
        )
        for conv_id in range(80)
        for turn in range(4)
    ]
    parts = parse_formatted(
        format_conversations(make_turn_records(spark, rows), template), template
    )
    assert len(parts) == 80
    for part in parts:
        expected_turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == part.conv_id
        ]
        assert list(map(tuple, part.turns)) == expected_turns
        assert part.trained == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert [part.formatted.count(control) for control in template.controls[:3]] == [
            4,
            4,
            4,
        ]
        assert not any(control in part.formatted for control in template.controls[3:])


def test_handles_nulls_duplicates_and_long_conversations(crowded):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "a"),
        (1, 0, None, "a"),
    ]
    rows += [
        (None, 0, "user", ""),
        *((2, turn, "assistant", f"{turn} " * 20_000) for turn in range(-1, 5)),
    ]
    parts = parse_formatted(
        format_conversations(make_turn_records(crowded, rows), part_records=4),
        Template(),
    )
    assert [(part.conv_id, part.part) for part in parts] == [
        (1, 0),
        (1, None),
        (2, -1),
        (2, 0),
        (2, 1),
        (None, 0),
    ]
    assert list(map(tuple, parts[0].turns)) == [("", "a"), ("", "a"), ("user", "")]
    assert "".join(part.trained for part in parts) == "".join(
        text for _, _, _, text in rows[5:]
    )


def test_formatting_avoids_python_udfs_and_handles_empty_input(spark):
    plan = (
        format_conversations(make_turn_records(spark, [(1, 0, "user", "a")]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Pandas|InArrow", plan.toString())
    assert format_conversations(make_turn_records(spark, [])).collect() == []


@pytest.mark.parametrize("closing", ["\n", "###", "<|im_start|>", "<\\end>"])
def test_rejects_unparseable_control_strings(closing):
    with pytest.raises(ValueError, match="control string"):
        Template(closing=closing)
