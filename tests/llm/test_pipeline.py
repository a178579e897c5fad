"""Test the pipeline stages on a synthetic corpus with injected data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from cohortspark.scratch import materialize
from cohortspark.session import create_small_dataframe
from tests.llm.corpora import generate_text, split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, score string"
SYLLABLES = {"aa": "ka lo mi su ta ri", "bb": "sch ü ung ei en be"}


def make_document(doc_id, text):
    return (
        doc_id,
        text,
        "aa" if doc_id % 2 else "bb",
        f"s{doc_id % 3}",
        len(text or ""),
        "x",
        "y",
    )


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(0)
    texts = {
        doc_id: generate_text(rng, 80, SYLLABLES["aa" if doc_id % 2 else "bb"])
        for doc_id in range(60)
    }
    texts[61] = generate_text(rng, 30_000, SYLLABLES["aa"])
    unique_text = generate_text(rng, 90, SYLLABLES["aa"])
    texts |= {
        101: None,
        103: "",
        105: "12 34",
        201: texts[1],
        203: texts[61] + " ka",
        301: f"{unique_text}\n{texts[3]}",
    }
    rows = [make_document(doc_id, text) for doc_id, text in texts.items()]
    rows += [
        rows[0],
        (None, generate_text(rng, 50, SYLLABLES["bb"]), None, None, None, None, None),
    ]

    docs = create_small_dataframe(spark, rows, SCHEMA)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_small_dataframe(spark, [], SCHEMA).dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    after_language_id, after_near_dedup, after_substring_dedup, after_mixing, _ = (
        Counter(row.doc_id for row in result) for result in results
    )

    assert Counter(row[0] for row in rows) - after_language_id == Counter(
        [101, 103, 105]
    )
    assert after_language_id - after_near_dedup == Counter([0, 201, 203])
    assert after_substring_dedup == after_near_dedup
    assert [split_words(row.text) for row in results[2] if tuple(row) not in rows] == [
        split_words(unique_text)
    ]
    assert (
        set(after_mixing) <= set(after_substring_dedup)
        and max(after_mixing.values()) == 2
    )
    assert Counter(row.doc_id for row in results[4] if row.start == 0) == after_mixing


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", {1: 2, 2: 1, None: 1}),
        ("simhash_near_dedup", {1: 1, 2: 1, 3: 1, None: 1}),
        ("substring_dedup", {1: 2, 2: 1, 3: 1, 4: 1, None: 2}),
        ("source_mixing", {1: 4, 2: 1, 4: 2, None: 4}),
        ("packing", {1: 2, 2: 1, 3: 1, 4: 1, None: 2}),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, expected):
    rng = random.Random(1)
    duplicate_text, long_text, null_id_text = (
        generate_text(rng, *args) for args in [(40,), (20_000, SYLLABLES["bb"]), (30,)]
    )
    rows = [
        *[make_document(1, duplicate_text)] * 2,
        make_document(2, long_text),
        make_document(3, None),
        make_document(4, ""),
    ]
    rows += [(None, null_id_text, *[None] * 5), (None,) * 7]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, create_small_dataframe(spark, rows, SCHEMA), ""
    )
    assert (
        Counter(
            row.doc_id for row in result.collect() if row.asDict().get("start", 0) == 0
        )
        == expected
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
