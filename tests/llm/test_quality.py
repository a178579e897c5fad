"""Test text statistics against a Python reference, and the label model on simulated rules of known accuracy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortspark.llm.corpus import PassthroughColumns
from cohortspark.llm.quality import (
    BAD,
    REPORTED,
    RULES,
    LabelModel,
    LabelingRule,
    score_quality,
    with_text_statistics,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    make_duplicate_documents,
    split_words,
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_statistics_match_python_reference(spark):
    rows = [
        *make_duplicate_documents(),
        (700, "a\n\na\n \n \na\r\n<😀>\xa0$#"),
        (701, "x " * 8),
        (702, "x " * 9),
    ]
    result = score_quality(documents(spark, rows)).rows.collect()
    assert len(result) == len(rows)
    for row in result:
        assert [row[name] for name in REPORTED] == reference_statistics(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert (
            not (row.kept and row.base_failed)
            and [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        )


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    model = LabelModel.fit(list(Counter(map(tuple, votes.tolist())).items()), 5)
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.015
    )
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_abstentions_do_not_penalize_documents():
    model = LabelModel.fit(
        [((1, 1, 1), 9000), ((-1, -1, 0), 500), ((0, -1, -1), 500), ((0, 0, 0), 3)], 3
    )
    assert model.posterior((0, 0, 0)) > 0.85 and model.posterior((0, -1, 0)) < 0.05


@pytest.mark.parametrize("n_junk", [0, 20])
def test_filters_only_junk_despite_random_labeling_rule(spark, n_junk):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(300)]
    # Deliberately corrupt texts with symbols between words, navigation menu separators and all caps.
    junk_texts = [
        separator.join(split_words(text))
        for separator in ("### ", " | ")
        for text in clean_texts[:n_junk]
    ]
    junk_texts += [
        "!! ".join(split_words(text.upper())) for text in clean_texts[:n_junk]
    ]
    random_rule = LabelingRule(
        "coin", good="xxhash64(text) % 2 = 0", bad="xxhash64(text) % 2 != 0"
    )
    scored = score_quality(
        documents(spark, list(enumerate(clean_texts + junk_texts))),
        [*RULES, random_rule],
    )
    result = scored.rows.collect()
    assert {row.doc_id for row in result if row.kept} == set(range(300))
    assert sum(row.kept and row.votes[-1] == BAD for row in result) > 100
    assert scored.model.accuracy(len(RULES)) < 0.6 < 0.9 < scored.model.accuracy(0)
    assert [row.quality for row in result] == pytest.approx(
        [scored.model.posterior(row.votes) for row in result]
    )


def test_text_statistics_plan_has_no_python_udfs(spark):
    plan = (
        with_text_statistics(
            PassthroughColumns(documents(spark, [(1, "a")]), "text").rows
        )
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Pandas|InArrow", plan.toString())


def test_empty_input_returns_no_rows(spark):
    scored = score_quality(documents(spark, []), keep_text=False)
    assert scored.rows.collect() == [] and scored.model == LabelModel.assumed(
        len(RULES)
    )
