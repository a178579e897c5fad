"""Test sharding against reference best-fit decreasing bin packing that places one group at a time."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortspark.llm.balanced_tree import BalancedTree
from cohortspark.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    fit_into,
    shard_documents,
    write_shards,
)
from cohortspark.session import create_small_dataframe
from tests.llm.corpora import documents, generate_text


def size_histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def reference_best_fit(sizes, capacity):
    shards = []
    for size in sorted(sizes, reverse=True):
        candidates = [shard for shard in shards if sum(shard) + size <= capacity]
        if candidates:
            max(candidates, key=sum).append(size)
        else:
            shards.append([size])
    return shards


def get_shard_contents(plan):
    shards = defaultdict(list)
    for run in plan:
        shards[run.shard] += [run.size] * run.n_groups
    return [shards[shard_id] for shard_id in range(len(shards))]


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(0)
    tree = BalancedTree()
    keys = []
    for step in range(3000):
        key = step // 3 if step < 600 else rng.randrange(400)
        if step < 600 or rng.random() < 0.45:
            tree.add(key)
            keys.append(key)
        else:
            ceiling_key = tree.pop_ceiling(key)
            assert ceiling_key == min(
                (other for other in keys if other >= key), default=None
            )
            if ceiling_key is not None:
                keys.remove(ceiling_key)
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


@given(st.lists(st.integers(1, 30), max_size=60), st.integers(1, 50))
def test_run_length_packing_matches_best_fit_decreasing(sizes, capacity):
    assert get_shard_contents(
        best_fit_decreasing(size_histogram(sizes), lambda _: capacity)
    ) == reference_best_fit(sizes, capacity)


@given(st.lists(st.integers(1, 300), max_size=80), st.integers(1, 9))
def test_respects_shard_count_limit_with_bounded_skew(sizes, n_shards):
    shards = get_shard_contents(fit_into(size_histogram(sizes), n_shards))
    assert len(shards) <= n_shards and sorted(
        size for shard in shards for size in shard
    ) == sorted(sizes)
    assert all(sum(shard) <= sum(sizes) / n_shards + max(sizes) for shard in shards)


def test_equal_size_groups_are_distributed_evenly():
    assert sorted(map(len, get_shard_contents(fit_into([(100, 1001)], 40)))) == [
        25
    ] * 39 + [26]


def test_balances_shards_and_colocates_duplicates(either_session):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, int(rng.lognormvariate(3, 1))))
        for doc_id in range(300)
    ]
    rows += [
        (doc_id, "a text that a third of the rows hold " * 9)
        for doc_id in range(300, 450)
    ]
    rows += [
        (500, None),
        (501, ""),
        (None, "no id"),
        rows[0],
        (502, generate_text(rng, 30_000)),
    ]
    result = shard_documents(documents(either_session, rows), n_shards=6).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert all(
        row.size == len((row.text or "").encode()) + 16 and row["_group"] == "_group"
        for row in result
    )
    assert len({(row.text or "", row.shard) for row in result}) == len(
        {text or "" for _, text in rows}
    )
    shards = [[row for row in result if row.shard == shard_id] for shard_id in range(6)]
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    shard_sizes = [sum(row.size for row in shard) for shard in shards]
    assert [len(shard) for shard in shards[:2]] == [1, 150] and max(
        shard_sizes[2:]
    ) < 1.01 * min(shard_sizes[2:])


def test_fixed_capacity_shards_are_written_in_slot_order(spark, tmp_path):
    rows = [
        (1, 6, "a"),
        (2, 3, "b"),
        (3, 2, "b"),
        (4, 4, None),
        (5, None, None),
        (6, 5, "c"),
        (7, 30, "d"),
    ]
    df = create_small_dataframe(spark, rows, "n long, bytes long, key string")
    sharded_df = assign_shards(df, "bytes", "key", "n", capacity=10)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    written_df = (
        spark.read.parquet(str(tmp_path / "shards"))
        .orderBy("shard", "slot")
        .select("shard", "part", "n")
    )
    expected = [
        (0, 0, 7),
        (1, 0, 1),
        (1, 0, 4),
        (1, 1, 5),
        (2, 0, 2),
        (2, 0, 3),
        (2, 1, 6),
    ]
    assert list(map(tuple, written_df.collect())) == expected


def test_empty_input_returns_no_rows_and_shard_count_or_capacity_is_required(spark):
    assert shard_documents(documents(spark, []), n_shards=4).collect() == []
    with pytest.raises(ValueError, match="either"):
        shard_documents(documents(spark, []))
