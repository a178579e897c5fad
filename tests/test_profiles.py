"""Test neighbours, clustering, PCA, outliers, embedding and imputation against NumPy on the full set of profiles."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from cohortspark.jobs.models import publish_clusters, publish_components
from cohortspark.models.embedding import embed
from cohortspark.operators import neighbours
from cohortspark.operators.neighbours import partition_into_regions, nearest_neighbours
from cohortspark.plans.imputation import impute_core_counts
from cohortspark.queries import models
from cohortspark.schema import CORE_POPULATIONS
from cohortspark.session import create_small_dataframe
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables
from tests.compare import (
    assert_same_rows,
    load_profiles,
    collect_sorted_rows,
    query_trial,
)
from tests.trials import write_tables

CORE = list(CORE_POPULATIONS)


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - others, axis=2)


def assert_nearest_neighbours(
    result: pd.DataFrame, points: pd.DataFrame, k: int
) -> None:
    result.columns = ["id", "neighbour", "distance", "rank"]
    result = result.sort_values(["id", "rank"])
    points = points.sort_index()
    k = min(k, len(points) - 1)
    assert list(result.id) == list(points.index.repeat(k)) and list(result["rank"]) == [
        *range(1, k + 1)
    ] * len(points)
    assert (result.id != result.neighbour).all() and not result.duplicated(
        ["id", "neighbour"]
    ).any()
    nearest_distances = np.sort(
        pairwise_distances(points.to_numpy(), points.to_numpy()), axis=1
    )[:, 1 : k + 1]
    pair_distances = np.linalg.norm(
        points.loc[result.id].to_numpy() - points.loc[result.neighbour].to_numpy(),
        axis=1,
    )
    np.testing.assert_allclose(result.distance, nearest_distances.ravel(), atol=1e-9)
    np.testing.assert_allclose(result.distance, pair_distances, atol=1e-9)


def test_similar_profiles_match_brute_force_neighbours(trial_run):
    session, folder = trial_run
    baseline = load_profiles(folder).query(
        "sample_type == 'pbmc' and time_from_treatment_start == 0"
    )
    subject_profiles = (
        baseline.dropna(subset="subject")
        .drop_duplicates("subject")
        .set_index("subject")
    )
    assert_nearest_neighbours(
        models.similar_profiles(session, folder).toPandas(), subject_profiles[CORE], 5
    )


@pytest.mark.parametrize("n", [1, 3, 900])
def test_nearest_neighbours_handles_duplicates_collinear_points_and_outliers(
    either_session, n
):
    rng = np.random.default_rng(7)
    point_sets = [
        np.ones((300, 3)),
        np.outer(range(300), [1, 0, 0]),
        rng.standard_cauchy((300, 3)),
    ]
    points = rng.permutation(np.vstack(point_sets))[:n]
    df = create_small_dataframe(
        either_session, enumerate(points.tolist()), "id bigint, point array<double>"
    )
    assert_nearest_neighbours(
        nearest_neighbours(df, 4).toPandas(), pd.DataFrame(points), 4
    )


def test_oversized_regions_are_split_recursively(crowded, monkeypatch):
    monkeypatch.setattr(neighbours, "PARTS_PER_SPLIT", 4)
    points = np.random.default_rng(16).standard_cauchy((2000, 3))
    df = create_small_dataframe(
        crowded, enumerate(points.tolist()), "id bigint, point array<double>"
    )
    partitioned_df, levels = partition_into_regions(df, 40)
    assert (
        len(levels) >= 3
        and max(
            row["count"] for row in partitioned_df.groupBy("region").count().collect()
        )
        <= 80
    )
    assert_nearest_neighbours(
        nearest_neighbours(df, 4).toPandas(), pd.DataFrame(points), 4
    )


def reference_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(8), []
    for _ in range(10):
        centroids = rng.choice(np.unique(points.round(9), axis=0), 4, replace=False)
        for _ in range(100):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(np.square(pairwise_distances(points, centroids).min(axis=1)).sum())
    return min(costs)


def test_clustering_cost_is_close_to_best_of_ten_kmeans_runs(trial_run, tmp_path):
    session, folder = trial_run
    points = load_profiles(folder).set_index("sample")[CORE]
    store = Store(session, tmp_path)
    members = (
        publish_clusters(TrialTables.open(session, folder), store)
        .toPandas()
        .set_index("sample")
    )
    assert len(members) == len(points)
    members = members.loc[points.index]

    sizes = members.groupby("cluster_no").size()
    centroids = points.groupby(members.cluster_no).mean()
    distances = pairwise_distances(points.to_numpy(), centroids.to_numpy())
    assert list(sizes.index) == [1, 2, 3, 4] and sizes.is_monotonic_decreasing
    np.testing.assert_allclose(
        members.distance,
        distances[range(len(points)), members.cluster_no - 1],
        atol=1e-8,
    )
    assert np.mean(distances.argmin(axis=1) + 1 == members.cluster_no) >= 0.99
    assert np.square(members.distance).sum() <= 1.02 * reference_kmeans_cost(
        points.to_numpy()
    )
    written = collect_sorted_rows(store.snapshot().read("profile_clusters"))
    np.testing.assert_allclose(
        written, np.column_stack([sizes.index, sizes, centroids]), atol=1e-9
    )


def test_clustering_is_independent_of_partitioning(spark, medium_trial):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    expected_df, actual_df = (
        models.profile_clusters(session, medium_trial)
        for session in (spark, other_session)
    )
    assert_same_rows(actual_df, expected_df.toArrow())


def write_trial_from_counts(folder, counts) -> str:
    return write_tables(
        folder,
        {
            "sample_types": [(1, "pbmc")],
            "samples": [
                (i, f"s{i:02d}", i, None, 1, None, 0) for i in range(len(counts))
            ],
            "cell_counts": [
                (i, p + 1, count)
                for i, row in enumerate(counts)
                for p, count in enumerate(row)
            ],
        },
    )


def test_proportional_counts_produce_identical_profiles(spark, tmp_path):
    folder = write_trial_from_counts(
        tmp_path,
        [[n * scale for n in (3, 7, 11, 13, 17)] for scale in range(1, 30)] + [[1] * 5],
    )
    clusters = collect_sorted_rows(models.profile_clusters(spark, folder))
    assert [row[1:] for row in clusters] == [(1, approx(0, abs=1e-9))] * 29 + [
        (2, approx(0, abs=1e-9))
    ]
    assert {row[2:] for row in models.profile_outliers(spark, folder).collect()} == {
        (None, False)
    }
    assert len({row[1:] for row in models.profile_map(spark, folder).collect()}) == 2


def test_models_handle_single_sample(spark, tmp_path):
    folder = write_trial_from_counts(tmp_path, [[4, 2, 8, 2, 8]])
    assert collect_sorted_rows(models.composition_components(spark, folder)) == [
        ("s00", 0, 0)
    ]
    assert collect_sorted_rows(models.profile_map(spark, folder)) == [("s00", 0, 0)]
    assert collect_sorted_rows(models.missing_count_imputation(spark, folder))[0] == (
        "s00",
        "b_cell",
        4,
        approx(4),
    )


def test_principal_components_match_numpy_svd(trial_run, tmp_path):
    session, folder = trial_run
    points = load_profiles(folder).set_index("sample").sort_index()[CORE]
    store = Store(session, tmp_path)
    centred = (points - points.mean()).to_numpy()
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes *= np.sign(axes[range(5), np.abs(axes).argmax(axis=1)])[:, None]

    scores = (
        publish_components(TrialTables.open(session, folder), store)
        .toPandas()
        .set_index("sample")
        .sort_index()
    )
    np.testing.assert_allclose(scores, centred @ axes[:2].T, atol=1e-8)
    written = np.array(collect_sorted_rows(store.snapshot().read("profile_components")))
    explained_variance_ratios = singular_values**2 / sum(singular_values**2)
    np.testing.assert_allclose(
        written[:4, 1:],
        np.column_stack([explained_variance_ratios, axes])[:4],
        atol=1e-8,
    )


def test_outlier_distances_match_squared_mahalanobis_distances(trial_run):
    session, folder = trial_run
    expected = {}
    for sample_type, rows in load_profiles(folder).groupby("sample_type"):
        centred = (rows[CORE[1:]] - rows[CORE[1:]].mean()).to_numpy()
        distances = (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(axis=1)
        for sample, distance in zip(rows["sample"], distances):
            distance_and_flag = (
                (approx(distance), distance > 18.467)
                if len(rows) >= 20
                else (None, False)
            )
            expected[sample] = (sample_type, *distance_and_flag)
    assert {
        row[0]: row[1:] for row in models.profile_outliers(session, folder).collect()
    } == expected


def neighbour_preservation(
    points: np.ndarray, embedding: np.ndarray, k: int = 30
) -> float:
    """Return the mean fraction of k nearest neighbours preserved in the embedding, sampling every 20th point."""
    knn_indices = [
        pairwise_distances(space[::20], space).argsort(axis=1)[:, 1 : k + 1]
        for space in (points, embedding)
    ]
    return np.mean(
        [
            len(set(original) & set(embedded)) / k
            for original, embedded in zip(*knn_indices)
        ]
    )


def test_embedding_preserves_neighbours_better_than_pca(spark, medium_trial):
    points = load_profiles(medium_trial).set_index("sample").sort_index()[CORE]
    embedding, pca = (
        query(spark, medium_trial).toPandas().set_index("sample").sort_index()
        for query in (models.profile_map, models.composition_components)
    )
    assert embedding.index.equals(points.index)
    embedding_recall, pca_recall = (
        neighbour_preservation(points.to_numpy(), coords.to_numpy())
        for coords in (embedding, pca)
    )
    assert embedding_recall > 2 * pca_recall


def test_embedding_separates_batches(spark):
    batches = np.arange(1600) % 8
    points = np.vstack([np.eye(4), -np.eye(4)])[batches] + np.random.default_rng(
        9
    ).normal(0, 0.1, (1600, 4))
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=list("abcd")).assign(batch=batches)
    )
    embedded = embed(df, list("abcd")).toPandas()
    centroids = embedded.groupby("batch")[["x", "y"]].mean().to_numpy()
    assert (
        np.mean(
            pairwise_distances(embedded[["x", "y"]].to_numpy(), centroids).argmin(
                axis=1
            )
            == embedded.batch
        )
        > 0.99
    )


def test_embedding_separates_rare_batch(spark):
    rng = np.random.default_rng(10)
    points = np.vstack(
        [rng.normal([6, 0, 0, 0], 0.2, (40, 4)), rng.normal(size=(40_000, 4))]
    )
    df = spark.createDataFrame(
        pa.table(
            {**dict(zip("abcd", points.T)), "planted": np.arange(len(points)) < 40}
        )
    )
    embedded = embed(df, list("abcd")).toArrow().to_pandas()
    batch, others = (
        embedded.loc[mask, ["x", "y"]].to_numpy()
        for mask in (embedded.planted, ~embedded.planted)
    )
    gap = pairwise_distances(batch, others).min()
    assert (
        gap > pairwise_distances(batch, batch).max()
        and gap > 0.05 * np.ptp(others, axis=0).max()
    )


def test_held_out_imputation_error_is_close_to_in_sample_least_squares(trial_run):
    session, folder = trial_run
    samples = query_trial(folder, "FROM core_counts JOIN described USING (sample_id)")
    counts = samples.set_index("sample")[CORE].astype(float)
    result = (
        models.missing_count_imputation(session, folder)
        .toPandas()
        .set_index(["population", "sample"])
    )
    assert np.isfinite(result.predicted).all() and (result.predicted > 0).all()

    log_counts = np.log(counts[(counts > 0).all(axis=1)])
    residuals = []
    for name in CORE:
        expected = counts[name][(counts.drop(columns=name) > 0).all(axis=1)]
        observed = result.observed[name].astype(float)
        pd.testing.assert_series_equal(
            observed.sort_index(), expected.sort_index(), check_names=False
        )
        design = log_counts.drop(columns=name).assign(intercept=1)
        residuals += list(
            log_counts[name] - design @ np.linalg.lstsq(design, log_counts[name])[0]
        )
    positive_rows = result[result.observed > 0]
    assert (
        np.abs(np.log(positive_rows.predicted / positive_rows.observed)).mean()
        <= 1.05 * np.abs(residuals).mean()
    )


def test_imputation_has_no_within_subject_leakage(spark, awkward_trial):
    tables = TrialTables.open(spark, awkward_trial)
    perturbed_df = (
        tables["cell_counts"]
        .join(tables["samples"], "sample_id")
        .selectExpr(
            "sample_id",
            "population_id",
            "IF(subject_id = 0 AND population_id = 9, 1000 * count, count) AS count",
        )
    )
    subject_samples_df = (
        tables["samples"].where("subject_id = 0").selectExpr("sample_code AS sample")
    )
    before, after = (
        impute_core_counts(trial)
        .where("population = 'b_cell'")
        .join(subject_samples_df, "sample")
        .drop("observed")
        .toArrow()
        for trial in (tables, tables.replacing(cell_counts=perturbed_df))
    )
    assert before.num_rows > 100
    assert_same_rows(after, before)
