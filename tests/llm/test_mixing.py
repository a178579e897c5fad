"""Test source mixing against a reference water-filling algorithm that caps one source per iteration."""

import random
from collections import Counter

import pytest

from cohortspark.llm.mixing import Mix, weights_by_name, round_robin_weights
from tests.llm.corpora import documents, generate_text, split_words


def reference_targets(sizes, weights, budget, max_epochs):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        source_to_cap = next(
            (
                source
                for source in uncapped
                if allocations[source] > max_epochs * sizes[source]
            ),
            "nothing",
        )
        if source_to_cap == "nothing":
            return targets | allocations
        targets[source_to_cap] = max_epochs * sizes[source_to_cap]
        remaining_budget -= targets[source_to_cap]
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["a", "B", "c", "é", "", "src10", "src2", None],
        [20, 1, 6, 2, 3, 9, 1, 4],
        k=700,
    )
    generated_rows = [
        (doc_id, generate_text(rng, rng.randint(0, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *generated_rows,
        generated_rows[0],
        (None, "no id", "c"),
        (800, None, "a"),
        (801, "", "silent"),
    ]


@pytest.mark.parametrize("budget", [0.3, 1.5, 3])
def test_sources_meet_their_capped_targets(either_session, rows, budget):
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        budget,
        2,
    )

    mix = Mix.of(
        documents(either_session, rows, ", source string"),
        round_robin_weights([5, 2, 1]),
        budget,
    )
    result = mix.allotments().collect()
    sampled_sizes = Counter()
    assert Counter(row[:2] for row in result) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in result:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * row.size <= 2 * row.size
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[source] += row.taken
    assert all(abs(sampled_sizes[source] - targets[source]) <= 30 for source in sizes)


def test_mixed_corpus_matches_allocations_and_is_deterministic_per_seed(spark, rows):
    docs = documents(
        spark, [*rows, (900, "long " * 50_000, "unnamed")], ", source string"
    )
    weighting = weights_by_name({"a": 1, "c": 2, None: 1})
    mix = Mix.of(docs, weighting, budget=0.1)
    copy_counts = Counter(row.doc_id for row in mix.documents().collect())
    assert mix.documents().dtypes == docs.dtypes
    assert {row.source for row in mix.documents().collect()} == {"a", "c", None}
    assert copy_counts == Counter(
        row.doc_id for row in mix.allotments().collect() for _ in range(row.copies)
    )
    coalesced_mix = Mix.of(docs.coalesce(1), weighting, 0.1)
    reseeded_mix = Mix.of(docs, weighting, 0.1, seed=1)
    assert (
        Counter(row.doc_id for row in coalesced_mix.documents().collect())
        == copy_counts
    )
    assert (
        Counter(row.doc_id for row in reseeded_mix.documents().collect()) != copy_counts
    )


def test_empty_input_returns_no_rows(spark):
    mix = Mix.of(documents(spark, [], ", source string"), round_robin_weights([1]))
    assert mix.allotments().collect() == mix.documents().collect() == []
