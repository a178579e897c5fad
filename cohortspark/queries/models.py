"""Regression models of response and multivariate analyses of cell composition."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.jobs.models import (
    publish_clusters,
    publish_components,
    train_classifier,
)
from cohortspark.plans import profiles, response_models
from cohortspark.plans.imputation import impute_core_counts
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables


def adjusted_response_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of each population's baseline share on the odds of response, adjusted for age and sex."""
    return response_models.estimate_adjusted_odds(TrialTables.open(spark, folder))


def repeated_measures_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a mixed model of shares over time by response, with a random intercept per subject."""
    return response_models.fit_longitudinal_model(TrialTables.open(spark, folder))


def count_mixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate differential abundance from raw counts, modelling overdispersion and project and subject effects."""
    return response_models.estimate_differential_abundance(
        TrialTables.open(spark, folder)
    )


def response_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the response classifier, and return every subject's held-out score."""
    return train_classifier(
        TrialTables.open(spark, folder), Store.scratch(spark, "models")
    )


def similar_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Find each subject's five nearest neighbours by baseline composition."""
    return profiles.find_nearest_subjects(TrialTables.open(spark, folder))


def profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Write four composition clusters, and return each sample's cluster and distance to its centroid."""
    return publish_clusters(
        TrialTables.open(spark, folder), Store.scratch(spark, "models")
    )


def composition_components(spark: SparkSession, folder: str) -> DataFrame:
    """Write the principal components of composition, and return each sample's scores on the first two."""
    return publish_components(
        TrialTables.open(spark, folder), Store.scratch(spark, "models")
    )


def profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an outlier score for each sample's composition relative to its sample type."""
    return profiles.detect_profile_outliers(TrialTables.open(spark, folder))


def profile_map(spark: SparkSession, folder: str) -> DataFrame:
    """Embed all samples in two dimensions, keeping similar compositions close together."""
    return profiles.embed_profiles(TrialTables.open(spark, folder))


def missing_count_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each core count from the other four, and return it alongside the stored value."""
    return impute_core_counts(TrialTables.open(spark, folder))
