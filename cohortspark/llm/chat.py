"""Chat records of many layouts, turned into one training format in built-in functions only.

A record's *fingerprint* is a hash of the paths of its nested fields. Each distinct fingerprint is matched once against
a list of declarative :class:`Layout` mappings, and that layout turns the record into canonical turns. A
:class:`Template` then renders the turns, escaping whatever looks like a control string, and marks the spans that a
model is trained on.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import (
    array,
    columns,
    identifier,
    literal,
    quote_literals,
)
from cohortspark.llm.corpus import PassthroughColumns
from cohortspark.operators.joins import join_many_to_one
from cohortspark.scratch import materialize

_TURNS_TYPE = "array<struct<role: string, text: string>>"


def _extract_field(record: str, path: str, kind: str = "string") -> str:
    return f"try_variant_get({record}, {literal('$.' + path)}, '{kind}')"


@dataclass(frozen=True)
class Turn:
    """One turn with a fixed role. Its text is the field ``path``, then ``more`` after a blank line unless empty."""

    role: str
    path: str
    more: str | None = None
    optional: bool = False
    """An optional turn is left out if its field is absent or empty."""

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def sql(self, record: str) -> str:
        more = (
            f"nullif({_extract_field(record, self.more)}, '')" if self.more else "NULL"
        )
        text = rf"concat_ws('\n\n', {_extract_field(record, self.path)}, {more})"
        turn = f"array(struct({literal(self.role)} AS role, {text} AS text))"
        return f"filter({turn}, turn -> turn.text != '')" if self.optional else turn


@dataclass(frozen=True)
class Messages:
    """A turn for each object in the list ``path``, or for the record itself, with the named fields as role and text."""

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [
            f"{self.path}[].{name}" if self.path else name
            for name in (self.role, self.text)
        ]

    def sql(self, record: str) -> str:
        role = f"coalesce({_extract_field('message', self.role)}, '')"
        if self.role_names:
            role = f"decode({role}, {quote_literals(name for pair in self.role_names.items() for name in pair)}, {role})"
        turn = f"struct({role} AS role, coalesce({_extract_field('message', self.text)}, '') AS text)"
        messages = (
            _extract_field(record, self.path, "array<variant>")
            if self.path
            else f"array({record})"
        )
        return f"transform({messages}, message -> {turn})"


class Layout(NamedTuple):
    """A mapping for the records that have all the fields its parts require. Further fields do not matter."""

    name: str
    parts: Sequence[Turn | Messages]

    def required_paths(self) -> list[str]:
        return [path for part in self.parts for path in part.required_paths()]


_SYSTEM = Turn("system", "system", optional=True)

LAYOUTS = (
    Layout("messages", [_SYSTEM, Messages("messages", "role", "content")]),
    Layout(
        "speakers",
        [
            _SYSTEM,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM,
            Turn("user", "instruction", more="input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "context",
        [
            _SYSTEM,
            Turn("user", "instruction", more="context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "completion", [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "completion")]
    ),
    Layout(
        "response", [_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")]
    ),
    Layout(
        "question", [_SYSTEM, Turn("user", "question"), Turn("assistant", "answer")]
    ),
    Layout("message", [Messages(None, "role", "content")]),
    Layout("turn", [Messages(None, "role", "text")]),
)
"""Common layouts. The first that fits a record is taken."""


@dataclass(frozen=True)
class Template:
    """A turn is ``opening``, the role, ``separator``, the text and ``closing``.

    In roles and texts, a backslash is doubled, and one is put after the first character of each marker and of each
    ``reserved`` string. No text can then forge a turn, and taking the backslashes out restores it.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control in self.controls:
            tails = [control[place:] for place in range(1, len(control))]
            pairs = product(tails, self.controls)
            overlaps = any(
                other.startswith(tail) or tail.startswith(other)
                for tail, other in pairs
            )
            begins_another = (
                sum(other.startswith(control) for other in self.controls) > 1
            )
            if not tails or overlaps or begins_another or "\\" in control:
                raise ValueError(
                    f"{control!r} is too short, holds a backslash or overlaps a control string."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        markers = self.opening, self.separator, self.closing
        return *markers, *(
            control for control in self.reserved if control not in markers
        )

    def escape(self, text: str) -> str:
        """SQL for a text without any control string in it."""
        starts = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        pattern = literal(rf"\\|{starts}")
        return rf"regexp_replace({text}, {pattern}, r'$0\\')"

    def unescape(self, text: str) -> str:
        """SQL that undoes :meth:`escape`."""
        return rf"regexp_replace({text}, r'(?s)\\(.)', '$1')"

    def read_turns(self, formatted: str) -> str:
        """SQL for the turns, as ``role`` and ``text``, of a formatted conversation."""
        opening = literal(self.opening)
        separator = literal(self.separator)
        role = self.unescape(
            f"split_part(split_part(piece, {separator}, 1), {opening}, 2)"
        )
        text = self.unescape(f"split_part(piece, {separator}, 2)")
        pieces = (
            f"array_remove(split({formatted}, {literal(re.escape(self.closing))}), '')"
        )
        return f"transform({pieces}, piece -> struct({role} AS role, {text} AS text))"

    def read_trained(self, formatted: str, loss_spans: str) -> str:
        """SQL for all the text under the loss mask, unescaped."""
        text = self.unescape(f"substr({formatted}, span.start + 1, span.length)")
        return f"concat_ws('', transform({loss_spans}, span -> {text}))"


def to_records(
    rows: DataFrame,
    conversation: str,
    position: str | None = None,
    json: str | None = None,
) -> DataFrame:
    """Any table as ``conv_id``, ``position`` and ``record``, so that tables of different layouts can be united.

    The record is the JSON text in the column ``json``, or else all other columns, at any depth. The integer column
    ``position`` orders the records of a conversation that has several. Broken JSON becomes a null record.
    """
    used = [name for name in (conversation, position, json) if name]
    carried = PassthroughColumns(rows, *used)
    others = dict(
        reversed(
            [
                pair
                for pair in zip(rows.columns, carried.rows.columns)
                if pair[1] in carried.others
            ]
        )
    )
    fields = ", ".join(f"{literal(name)}, {alias}" for name, alias in others.items())
    return carried.rows.selectExpr(
        f"{identifier(conversation)} AS conv_id",
        f"bigint({identifier(position) if position else 0}) AS position",
        f"{f'try_parse_json({identifier(json)})' if json else f'to_variant_object(named_struct({fields}))'} AS record",
    )


def profile_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Each ``fingerprint`` with its ``paths``, its ``n_records`` and its ``layout``, which is null if none fits."""
    cases = " ".join(
        f"WHEN size(array_except(array({quote_literals(layout.required_paths())}), paths)) = 0 THEN {literal(layout.name)}"
        for layout in layouts
    )
    census = (
        _with_schema_fingerprint(records, layouts)
        .groupBy("fingerprint", "paths")
        .agg(*columns(n_records="count(*)"))
    )
    return census.selectExpr("*", f"CASE {cases} END AS layout")


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``step`` within the record, ``role``, ``text`` and ``layout``.

    A null role or text is empty. A record that fits no layout is not lost: it gives one row with a null ``step``.
    """
    chosen = materialize(
        profile_schemas(records, layouts).select("fingerprint", "layout")
    )
    matched = join_many_to_one(
        _with_schema_fingerprint(records, layouts),
        chosen,
        ["fingerprint"],
        "left",
        spread_by="conv_id",
    )
    cases = " ".join(
        f"WHEN {literal(name)} THEN CAST(concat({', '.join(part.sql('record') for part in parts)}) AS {_TURNS_TYPE})"
        for name, parts in layouts
    )
    turns = matched.selectExpr(
        "*", f"posexplode_outer(CASE layout {cases} END) AS (step, turn)"
    )
    return turns.select(
        "conv_id", "position", "step", "turn.role", "turn.text", "layout"
    )


def format_conversations(
    records: DataFrame,
    template: Template = Template(),
    layouts: Sequence[Layout] = LAYOUTS,
    *,
    part_records: int = 256,
    parts_together: bool = False,
) -> DataFrame:
    """Render the records of :func:`as_records` as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    A span (``start`` and ``length``, in code points) covers the escaped text of a turn with a trained role. A
    conversation continues in a new ``part`` every ``part_records`` positions, so that an endless one is not gathered
    in one task. A caller that must gather them anyway saves a shuffle with ``parts_together``. ``n_unmapped`` counts
    a part's records that fit no layout.

    Null roles and texts are empty, and long texts stay whole. Null positions come last, in a null part. Turns at the
    same position are ordered by role and text, and repeated ones are all kept. Rows with a null ``conv_id`` form one
    conversation. An empty table gives no rows, and other columns are ignored.
    """
    head = f"concat({literal(template.opening)}, {template.escape('role')}, {literal(template.separator)})"
    part = f"(position - pmod(position, {part_records:d})) div {part_records:d} AS part"
    turns = normalize_turns(records, layouts).selectExpr("*", part)
    in_order = "OVER (PARTITION BY conv_id, part ORDER BY position, step, role, text ROWS UNBOUNDED PRECEDING)"
    # Shuffled here, before rendering adds more copies of each text.
    dealt = (
        turns.repartition("conv_id")
        if parts_together
        else turns.repartition("conv_id", "part")
    )
    escaped = dealt.select("*", *columns(head=head, body=template.escape("text")))
    rendered = escaped.selectExpr(
        "*", f"concat(head, body, {literal(template.closing)}) AS rendered"
    )
    placed = rendered.selectExpr("*", f"sum(length(rendered)) {in_order} AS finish")

    span = f"struct(int(finish - length(body) - {len(template.closing)}) AS start, length(body) AS length)"
    is_trained = f"array_contains({array(map(literal, template.trained_roles))}, role)"
    return placed.groupBy("conv_id", "part").agg(
        *columns(
            formatted="concat_ws('', sort_array(collect_list(struct(finish, rendered))).rendered)",
            loss_spans=f"sort_array(collect_list(IF({is_trained}, {span}, NULL)))",
            n_unmapped="count_if(layout IS NULL)",
        )
    )


def _with_schema_fingerprint(
    records: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Add each record's field ``paths``, as deep as any layout looks, and their ``fingerprint``."""
    depth = 1 + max(
        path.count(".") for layout in layouts for path in layout.required_paths()
    )
    paths = f"array_sort(array_distinct({_field_paths('record', literal(''), depth)})) AS paths"
    listed = PassthroughColumns(
        records, "conv_id", "position", "record"
    ).rows.selectExpr("conv_id", "position", "record", paths)
    return listed.selectExpr("*", "sha2(to_json(paths), 256) AS fingerprint")


def _field_paths(value: str, prefix: str, depth: int) -> str:
    """SQL for the paths below a variant, such as ``meta.source`` and ``messages[].role``."""
    entry, item = f"entry_{depth}", f"item_{depth}"
    path = f"concat({prefix}, replace({entry}.key, '.', '..'))"
    found = [f"array({path})"]
    if depth > 1:
        items = f"coalesce(try_cast({entry}.value AS array<variant>), array())"
        found.append(_field_paths(f"{entry}.value", f"concat({path}, '.')", depth - 1))
        in_item = _field_paths(item, f"concat({path}, '[].')", depth - 1)
        found.append(f"flatten(transform({items}, {item} -> {in_item}))")
    entries = f"map_entries(try_cast({value} AS map<string, variant>))"
    return f"coalesce(flatten(transform({entries}, {entry} -> concat({', '.join(found)}))), array())"
