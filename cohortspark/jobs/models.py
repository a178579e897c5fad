"""Jobs that fit a model and publish it for inspection or reuse."""

import logging

from pyspark.sql import DataFrame

from cohortspark.plans.cohorts import DEFAULT_COHORT, Cohort
from cohortspark.plans.profiles import cluster_profiles, compute_principal_components
from cohortspark.plans.response_models import (
    cross_validate_classifier,
    evaluate_held_out_scores,
)
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables

logger = logging.getLogger(__name__)


def train_classifier(
    tables: TrialTables, model_store: Store, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Publish ``response_model`` and its held-out metrics, ``response_model_quality``; return the held-out scores.

    Use :func:`cohortspark.plans.response_models.predict_response` to score new samples with the saved model.
    """
    scores, model = cross_validate_classifier(tables, cohort)
    with model_store.change() as txn:
        txn.write_all(
            {
                "response_model": model,
                "response_model_quality": evaluate_held_out_scores(scores),
            }
        )
    metrics = txn.preview().read("response_model_quality").first()
    logger.info(
        "Held out: ROC area %s, log loss %s", metrics.roc_area, metrics.log_loss
    )
    return scores


def publish_clusters(tables: TrialTables, model_store: Store, k: int = 4) -> DataFrame:
    """Publish ``profile_clusters`` (cluster sizes and mean profiles) and return each sample's cluster assignment."""
    assignments, clusters = cluster_profiles(tables, k)
    with model_store.change() as txn:
        txn.write("profile_clusters", clusters)
    return assignments


def publish_components(tables: TrialTables, model_store: Store) -> DataFrame:
    """Publish ``profile_components`` (PCA loadings and explained variance ratios) and return each sample's scores."""
    scores, components = compute_principal_components(tables)
    with model_store.change() as txn:
        txn.write("profile_components", components)
    return scores
