"""Segment companies by their lead, win and contact counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    lit,
    log1p,
)

from dealwright.functions import crm
from dealwright.session import map_concurrently, materialize, union_all

NUM_SEGMENTS = 5

# K-means converges to a local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4)

_COUNT_COLUMNS = ["lead_count", "won_count", "contact_count"]


def segment_companies(
    companies: DataFrame,
    leads: DataFrame,
    contacts: DataFrame,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return each live company's lead, win and contact counts and its k-means ``segment``.

    Features are ln(1 + count). Many companies share a feature vector, so the model is fitted on
    the distinct vectors, weighted by company count. Segments are numbered from 0 in ascending
    order of the sum of their centroid's coordinates.
    """
    counts_df = materialize(_company_counts(companies, leads, contacts))
    features = array_to_vector(array(*(log1p(name) for name in _COUNT_COLUMNS)))
    train_df = materialize(counts_df.groupBy(*_COUNT_COLUMNS).count()).withColumn(
        "features", features
    )
    if train_df.isEmpty():
        return counts_df.withColumn("segment", lit(0))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=1e-9
        ).fit(train_df)

    model = min(
        map_concurrently(counts_df.sparkSession, fit, SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")) - 1
    predictions_df = model.transform(counts_df.withColumn("features", features))
    return predictions_df.select(
        *counts_df.columns, segment.cast("int").alias("segment")
    )


def _company_counts(
    companies: DataFrame, leads: DataFrame, contacts: DataFrame
) -> DataFrame:
    entity_dfs = [
        companies.filter(crm.is_live()).selectExpr(
            "id AS company_id", "true AS is_company"
        ),
        leads.filter(crm.is_live()).selectExpr(
            "company_id", "status_id", "true AS is_lead"
        ),
        contacts.filter(crm.is_live()).selectExpr("company_id", "true AS is_contact"),
    ]
    return (
        union_all(entity_dfs)
        .groupBy("company_id")
        .agg(
            count("is_lead").alias("lead_count"),
            count_if(crm.is_won()).alias("won_count"),
            count("is_contact").alias("contact_count"),
            bool_or("is_company").alias("is_company"),
        )
        .filter("is_company")
        .drop("is_company")
    )
