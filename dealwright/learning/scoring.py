"""Score each lead's win probability with a logistic regression on its attributes."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    length,
    lit,
    lower,
    transform,
    trim,
    when,
)

from dealwright.functions import crm
from dealwright.session import materialize, create_scratch_dir

TRAIN_BEFORE = datetime(2025, 3, 1, tzinfo=UTC)

# Feature hashing keeps the model size independent of the data size.
NUM_FEATURES = 2**16

# Standard deviation of the Gaussian prior on each coefficient, in log odds. Coefficients of rare
# features shrink toward zero, while those of frequent features are barely constrained.
PRIOR_EFFECT = 0.3


def score_leads(leads: DataFrame, train_before: datetime = TRAIN_BEFORE) -> DataFrame:
    """Return the ``win_probability`` and ``split`` of each live lead.

    The model is fitted only on the 'train' split: closed leads created before ``train_before``.
    The remaining closed leads are held out as 'test', and all others are 'open'.
    """
    is_before_cutoff = col("created_at") < int(train_before.timestamp())
    labelled_df = materialize(
        leads.filter(crm.is_live()).select(
            col("id").alias("lead_id"),
            when(crm.is_open(), "open")
            .when(is_before_cutoff, "train")
            .otherwise("test")
            .alias("split"),
            crm.is_won().cast("double").alias("label"),
            _build_feature_tokens().alias("attributes"),
        )
    )
    hashing_tf = HashingTF(numFeatures=NUM_FEATURES, binary=True, inputCol="attributes")
    features_df = hashing_tf.setOutputCol("features").transform(labelled_df)
    train_df = features_df.filter("split = 'train'")

    closed_count, won_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if won_count in (0, closed_count):
        # Training needs both classes, so fall back to the Laplace-smoothed win rate.
        base_rate = lit((won_count + 1) / (closed_count + 2))
        return labelled_df.select(
            "lead_id", "split", base_rate.alias("win_probability")
        )

    regression = LogisticRegression(
        regParam=1 / (closed_count * PRIOR_EFFECT**2), standardization=False, tol=1e-5
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which is no longer serializable once it has observed a write.
    model_path = f"{create_scratch_dir(leads.sparkSession, 'model')}/regression"
    regression.fit(train_df).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(features_df)
    win_probability = vector_to_array(col("probability"))[1]
    return scored_df.select(
        "lead_id", "split", win_probability.alias("win_probability")
    )


def _build_feature_tokens() -> Column:
    """Encode the attributes known before a lead closes as tokens such as ``tag=vip``."""

    def make_token(name: Column | str, value: Column) -> Column:
        return concat_ws("=", lit(name), value.cast("string"))

    def tokenize_custom_field(field: Column) -> Column:
        name = coalesce(field["field_code"], field["field_id"].cast("string"))
        values = coalesce(field["values"]["value"], array())
        return transform(values, lambda value: make_token(name, lower(trim(value))))

    # Individual companies have too few leads to learn from, but having a company is predictive.
    base_tokens = array(
        make_token("funnel", col("pipeline_id")),
        make_token("manager", col("responsible_user_id")),
        make_token("has_company", col("company_id").isNotNull()),
        make_token("price_digits", length(col("price").cast("string"))),
    )
    tag_tokens = transform(crm.tag_names(), lambda tag: make_token("tag", tag))
    field_tokens = coalesce(
        flatten(transform("custom_fields_values", tokenize_custom_field)), array()
    )
    return concat(base_tokens, tag_tokens, field_tokens)
