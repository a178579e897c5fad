"""Multivariate analysis of sample composition.

A sample's *profile* is the centred log-ratio (CLR) of its five core counts: the log counts minus their mean. It is
independent of the total count, and Euclidean distance between profiles is the Aitchison distance between compositions.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pandas_udf

from cohortspark.functions.sql_text import (
    array,
    columns,
    dot_product,
    double_array,
    double_array_by_key,
)
from cohortspark.models.embedding import DEFAULT_LANDMARKS, embed
from cohortspark.models.moments import is_singular, symmetric_matrix, unpack
from cohortspark.operators.clustering import k_means, squared_distance
from cohortspark.operators.deduplicate import first_per_key
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.neighbours import nearest_neighbours
from cohortspark.plans.cohorts import DEFAULT_COHORT, get_samples, get_subjects
from cohortspark.plans.frequencies import get_complete_core_counts
from cohortspark.schema import CORE_POPULATIONS, TIME
from cohortspark.scratch import materialize
from cohortspark.session import create_small_dataframe
from cohortspark.sources.tables import TrialTables

MIN_PROFILES_PER_TYPE = 20
# The 99.9th percentile of the chi-square distribution with four degrees of freedom.
OUTLIER_DISTANCE_SQ_THRESHOLD = 18.467

_PROFILE_SCHEMA = ", ".join(f"{name} double" for name in CORE_POPULATIONS)


class FitResult(NamedTuple):
    """Per-sample results and a small summary table of the fitted model."""

    samples: DataFrame
    model: DataFrame


def compute_profiles(tables: TrialTables, samples_df: DataFrame) -> DataFrame:
    """Add one CLR column per core population, dropping samples whose profile is undefined.

    Counts are first divided by a reference count, so that proportional counts produce identical doubles.
    """
    log_ratios = {
        name: expr(f"ln({name} / {CORE_POPULATIONS[0]})") for name in CORE_POPULATIONS
    }
    mean_expr = f"({' + '.join(CORE_POPULATIONS)}) / {len(CORE_POPULATIONS)}"
    centred_exprs = {name: expr(f"{name} - {mean_expr}") for name in CORE_POPULATIONS}
    return (
        get_complete_core_counts(tables, samples_df)
        .withColumns(log_ratios)
        .withColumns(centred_exprs)
    )


def _materialize_all_profiles(tables: TrialTables) -> DataFrame:
    return materialize(
        compute_profiles(tables, get_samples(tables)).select(
            "sample", *CORE_POPULATIONS
        )
    )


def find_nearest_subjects(
    tables: TrialTables, k: int = 5, sample_type: str = DEFAULT_COHORT.sample_type
) -> DataFrame:
    """Find each subject's ``k`` nearest neighbours, using the first profile per subject at time 0."""
    baseline_df = compute_profiles(
        tables, get_samples(tables, sample_type=sample_type).where(f"{TIME} = 0")
    )
    first_profiles_df = first_per_key(
        baseline_df.select("subject_id", "sample_id", *CORE_POPULATIONS),
        ["subject_id"],
        "sample_id",
    )
    points_df = first_profiles_df.join(get_subjects(tables), "subject_id").select(
        col("subject").alias("id"), F.array(*CORE_POPULATIONS).alias("point")
    )
    return nearest_neighbours(points_df, k).toDF(
        "subject", "neighbour", "distance", "neighbour_rank"
    )


def cluster_profiles(tables: TrialTables, k: int = 4) -> FitResult:
    """Cluster all profiles with k-means, numbering clusters largest first. The model lists sizes and centroids."""
    profiles_df = _materialize_all_profiles(tables)
    clusters = k_means(profiles_df, CORE_POPULATIONS, k)
    centroids = dict(enumerate(clusters.means, start=1))
    assignments_df = (
        profiles_df.withColumn("cluster_no", clusters.membership() + 1)
        .selectExpr("*", f"{double_array_by_key('cluster_no', centroids)} AS centre")
        .selectExpr(
            "sample",
            "cluster_no",
            f"sqrt({squared_distance(CORE_POPULATIONS, 'centre')}) AS distance",
        )
    )
    model_rows = [
        (cluster_no, int(size), *centroid)
        for (cluster_no, centroid), size in zip(centroids.items(), clusters.sizes)
    ]
    model_df = create_small_dataframe(
        tables.spark,
        model_rows,
        f"cluster_no bigint, n_samples bigint, {_PROFILE_SCHEMA}",
    )
    return FitResult(assignments_df, model_df)


def compute_principal_components(tables: TrialTables) -> FitResult:
    """Project profiles onto the first two principal components. The model lists all loadings and variance shares."""
    profiles_df = _materialize_all_profiles(tables)
    mean_expr = array(f"coalesce(avg({name}), 0)" for name in CORE_POPULATIONS)
    covariance_expr = symmetric_matrix(
        "coalesce(covar_pop({}, {}), 0)", CORE_POPULATIONS
    )
    means, covariance = profiles_df.selectExpr(mean_expr, covariance_expr).first()

    decomposition = np.linalg.eigh(unpack(covariance))
    variances = decomposition.eigenvalues[::-1].clip(min=0)
    loadings = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in decomposition.eigenvectors.T[::-1]
    ]
    centred_exprs = [
        f"{name} - {mean!r}D" for name, mean in zip(CORE_POPULATIONS, means)
    ]
    score_columns = columns(
        pc1=dot_product(double_array(loadings[0]), centred_exprs),
        pc2=dot_product(double_array(loadings[1]), centred_exprs),
    )
    model_rows = [
        (component, variance / variances.sum() if variances.any() else None, *axis)
        for component, (variance, axis) in enumerate(zip(variances, loadings), start=1)
    ]
    model_df = create_small_dataframe(
        tables.spark,
        model_rows,
        f"component bigint, variance_share double, {_PROFILE_SCHEMA}",
    )
    return FitResult(profiles_df.select("sample", *score_columns), model_df)


def _compute_whitening_matrices(covariances: pd.Series) -> pd.Series:
    """Return each covariance's whitening matrix as a list of rows, or null if the covariance is singular."""

    def compute_inverse_cholesky(
        packed_covariance: np.ndarray,
    ) -> list[np.ndarray] | None:
        covariance = unpack(packed_covariance)
        if is_singular(covariance, max(covariance.trace(), 1e-12)):
            return None
        return list(np.linalg.inv(np.linalg.cholesky(covariance)))

    return covariances.map(compute_inverse_cholesky)


def detect_profile_outliers(tables: TrialTables) -> DataFrame:
    """Compute each profile's squared Mahalanobis distance within its sample type and flag outliers.

    The five values sum to 0, so only four are used. Types with too few profiles or a singular covariance get
    a null distance.
    """
    feature_columns = CORE_POPULATIONS[:-1]
    profiles_df = compute_profiles(
        tables, tables.with_names(get_samples(tables), "sample_type")
    )
    features_df = materialize(
        profiles_df.select("sample", "sample_type", *feature_columns)
    )
    moments = columns(
        n="count(*)",
        centre=array(f"avg({name})" for name in feature_columns),
        covariance=symmetric_matrix("covar_samp({}, {})", feature_columns),
    )
    type_stats_df = (
        features_df.groupBy("sample_type")
        .agg(*moments)
        .where(f"n >= {MIN_PROFILES_PER_TYPE}")
    )
    type_stats_df = materialize(
        type_stats_df.withColumn(
            "axes",
            pandas_udf(_compute_whitening_matrices, "array<array<double>>")(
                "covariance"
            ),
        )
    )

    centred_exprs = [f"{name} - centre[{i}]" for i, name in enumerate(feature_columns)]
    distance_sq_expr = " + ".join(
        f"pow({dot_product(f'axes[{axis}]', centred_exprs)}, 2)"
        for axis in range(len(feature_columns))
    )
    return (
        join_many_to_one(
            features_df, type_stats_df, ["sample_type"], "left", spread_by="sample"
        )
        .selectExpr("sample", "sample_type", f"{distance_sq_expr} AS distance_sq")
        .selectExpr(
            "*",
            f"coalesce(distance_sq > {OUTLIER_DISTANCE_SQ_THRESHOLD}D, false) AS is_outlier",
        )
    )


def embed_profiles(
    tables: TrialTables, n_landmarks: int = DEFAULT_LANDMARKS
) -> DataFrame:
    """Embed profiles in 2D (``x``, ``y``), where batches appear as clusters. More landmarks resolve finer clusters."""
    return embed(
        _materialize_all_profiles(tables), CORE_POPULATIONS, n_landmarks
    ).select("sample", "x", "y")
