"""Test running aggregates, row numbering and joins for correctness and skew handling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cohortspark.operators import ordered as ordered_module
from cohortspark.operators.deduplicate import first_per_key, last_per_key
from cohortspark.operators.joins import join_many_to_one, join_null_safe
from cohortspark.operators.ordered import (
    SortedGroups,
    with_trailing_aggregates,
    materialize_row_numbers,
    number_rows,
)
from cohortspark.operators.quantiles import BoxPlot
from cohortspark.scratch import MaterializedResult
from tests.compare import collect_sorted_rows
from tests.trials import create_constrained_session


@pytest.fixture(scope="module")
def lopsided() -> pd.DataFrame:
    """Return skewed data: a hot key, many null keys, a few rare keys, and one value in a third of all rows."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "id": rng.permutation(3000),
            "name": rng.choice(["huge"] * 200 + [None] * 50 + list("abc"), 3000),
            "value": np.where(
                rng.random(3000) < 1 / 3, 0.0, rng.normal(size=3000).round(2)
            ),
            "weight": rng.integers(-5, 100, 3000),
        }
    )


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("function", ["sum", "min"])
def test_running_aggregates_match_single_window_reference(
    either_session, lopsided, function
):
    sorted_groups = SortedGroups.of(
        either_session.createDataFrame(lopsided), ["name"], ["value"]
    )
    result = (
        sorted_groups.running(function, w="weight").frame().toPandas().sort_values("id")
    )

    tie_aggs = lopsided.fillna("null").groupby(["name", "value"]).weight.agg(function)
    by_name = tie_aggs.groupby("name")
    window_aggs = {
        "tied": tie_aggs,
        "so_far": by_name.agg(f"cum{function}"),
        "overall": by_name.transform(function),
    }
    expected = (
        lopsided.fillna("null")
        .join(pd.DataFrame(window_aggs), on=["name", "value"])
        .sort_values("id")
    )
    assert list(result.columns) == [
        *lopsided.columns,
        "w_so_far",
        "w_tied",
        "w_overall",
    ]
    for suffix in window_aggs:
        np.testing.assert_array_equal(result[f"w_{suffix}"], expected[suffix])


def test_skewed_group_and_value_are_distributed_across_partitions(spark):
    session = create_constrained_session(spark, task_rows=500)
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "'all' AS name", "IF(id % 3 = 0, 5, id) AS value"
    )
    running_counts = (
        SortedGroups.of(df, ["name"], ["value"])
        .running("sum", n="1")
        .frame()
        .where("n_so_far > 0")
    )
    assert max_partition_size(running_counts) < 10_000


def test_running_sums_match_when_slices_are_too_large_to_buffer_ties(spark, lopsided):
    def collect_running_sums(session):
        sorted_groups = SortedGroups.of(
            session.createDataFrame(lopsided), [], ["value"]
        )
        return collect_sorted_rows(sorted_groups.running("sum", w="weight").frame())

    assert collect_running_sums(spark) == collect_running_sums(
        create_constrained_session(spark, task_rows=10**8)
    )


def test_running_count_handles_many_slice_boundaries(spark):
    df = spark.range(200_000).selectExpr("id", "double(id) AS value")
    running_counts = (
        SortedGroups.of(df, [], ["value", "id"], slice_rows=2)
        .running("sum", n="1")
        .frame()
    )
    assert running_counts.where("n_so_far = id + 1").count() == 200_000


def test_lost_shuffle_output_is_recomputed_deterministically(crowded, lopsided):
    sums_df = (
        SortedGroups.of(crowded.createDataFrame(lopsided), ["name"], ["value"])
        .running("sum", w="weight")
        .frame()
    )
    expected = set(sums_df.collect())
    # Simulate executor loss by unregistering its shuffle outputs, as the scheduler does.
    spark_env = crowded.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(sums_df.collect()) == expected


def test_rows_are_numbered_in_code_point_order(either_session):
    letters = ("a", "B", "É", "\N{FULLWIDTH TILDE}", "\N{MICROSCOPE}")
    names = [f"{letter}{number}" for letter in letters for number in range(70)]
    session = either_session.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df, uncoalesced_df = (
        s.createDataFrame(pd.DataFrame({"name": names}))
        for s in (either_session, session)
    )
    for numbered_df in number_rows(df, [], ["name"], "id"), materialize_row_numbers(
        uncoalesced_df, ["name"], "id"
    ):
        assert dict(numbered_df.collect()) == {
            name: number for number, name in enumerate(sorted(names), start=1)
        }


def test_block_size_is_preserved_when_slice_count_is_capped(
    crowded, lopsided, monkeypatch
):
    monkeypatch.setattr(ordered_module, "MAX_CUTS", 3)
    blocks = (
        SortedGroups.of(crowded.createDataFrame(lopsided), [], ["id"])
        .blocks(25, "id")
        .orderBy("block")
        .collect()
    )
    assert max(len(block.id) for block in blocks) == 25
    assert [row_id for block in blocks for row_id in block.id] == list(range(3000))


def test_long_sort_keys_produce_fewer_slices(crowded, monkeypatch):
    monkeypatch.setattr(ordered_module, "MAX_CUT_BYTES", 20_000)
    df = crowded.range(4000).selectExpr(
        "id", "rpad(lpad(string(id), 4, '0'), 2000, 'x') AS text"
    )
    running_counts = SortedGroups.of(df, [], ["text"]).running("sum", n="1").rows
    n_slices, n_correct = running_counts.selectExpr(
        "count(DISTINCT _slice)", "count_if(n_so_far = id + 1)"
    ).first()
    assert 5 < n_slices < 15 and n_correct == 4000


def test_single_box_plot_group_is_distributed_across_partitions(spark):
    session = create_constrained_session(spark, task_rows=500)
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(20_000).selectExpr(
        "string(NULL) AS name", "double(IF(id % 5 = 0, id + 9, 1)) AS value"
    )
    outliers = BoxPlot(df, ["name"], "value").outliers()
    assert outliers.count() == 4000 and max_partition_size(outliers) < 500


def test_trailing_aggregates_span_block_boundaries(either_session, lopsided):
    result = with_trailing_aggregates(
        either_session.createDataFrame(lopsided),
        ["name"],
        ["id"],
        7,
        before="sum(weight)",
    )
    grouped_weights = (
        lopsided.set_index("id").sort_index().groupby("name", dropna=False).weight
    )
    expected = grouped_weights.transform(
        lambda weights: weights.rolling(7).sum().shift()
    ).dropna()
    assert dict(result.select("id", "before").collect()) == expected.to_dict()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(either_session, lopsided, how):
    fact_df = either_session.createDataFrame(lopsided)
    dim_df = either_session.createDataFrame(
        [("huge", 1), ("a", 2), ("absent", 3), (None, 4)], "name string, label int"
    )
    joined = join_many_to_one(fact_df, dim_df, ["name"], how, spread_by="id")
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        fact_df.join(dim_df, "name", how)
    )


@pytest.mark.parametrize("is_counted", [False, True])
def test_skewed_join_key_is_distributed_across_partitions(spark, is_counted):
    session = create_constrained_session(spark, task_rows=10**6 if is_counted else 500)
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = session.range(60_000).selectExpr("id", "IF(id % 3 = 0, 5, id) AS key")
    dim_df = session.range(60_000).selectExpr("id AS key")
    joined = join_many_to_one(
        MaterializedResult(fact_df, 60_000) if is_counted else fact_df,
        dim_df,
        ["key"],
        spread_by="id",
    )
    assert max_partition_size(joined) < 3000


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame(
        [(None, 1, "a"), (1, None, "b")], "x int, y int, mine string"
    )
    right = spark.createDataFrame([(None, 1, "c")], "x int, y int, theirs string")
    assert collect_sorted_rows(join_null_safe(left, right, ["x", "y"], "left")) == [
        (None, 1, "a", "c"),
        (1, None, "b", None),
    ]


def test_deduplication_preserves_nulls_in_selected_row(spark):
    rows = [("k", 2, "b", "c"), ("k", 1, None, "a"), ("k", 3, "d", None)]
    df = spark.createDataFrame(rows, "key string, n int, x string, y string")
    assert collect_sorted_rows(first_per_key(df, ["key"], "n")) == [("k", 1, None, "a")]
    assert collect_sorted_rows(last_per_key(df, ["key"], "n")) == [("k", 3, "d", None)]
