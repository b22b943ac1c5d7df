"""Prediction of a statement's tenant from the tags of similar statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
)

from costloom.operators.joins import lookup_join
from costloom.params import resolve_billing_date
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large, materialize

# Categorical features used to match a statement to tagged statements.
FEATURES = {
    "object": "concat(query_source_type, ':', query_source_id)",
    "principal": "lower(principal)",
    "warehouse": "warehouse_id",
    "workspace": "workspace_id",
}


def untagged_tenant_guess(
    spark: SparkSession, source: Source, *, train_through: date | None = None
) -> DataFrame:
    """Predict the tenant of each statement outside the training set, to speed up tagging.

    The model learns the most frequent tenant per source object, principal, warehouse and workspace
    from tagged statements up to ``train_through``. The principal determines the prediction unless
    another feature has been clearly more consistent. For example, a dashboard takes precedence over
    the multi-tenant service account that refreshes it. If no feature matches, the prediction falls
    back to the most frequent tenant overall.

    ``confidence`` is the predicted tenant's smoothed share for the deciding feature value. Later
    statements that have a tag return it as ``actual_tenant`` for measuring accuracy.
    """
    statements = MeteringTables(spark, source).statements.select(
        "statement_id",
        "tag_tenant",
        "query_date",
        *(F.expr(expr).alias(feature) for feature, expr in FEATURES.items()),
    )
    in_training_period = col("query_date") <= resolve_billing_date(train_through)
    is_training = isnotnull("tag_tenant") & in_training_period
    top_tenants = materialize(_compute_top_tenants(statements.filter(is_training)))

    inference_df = statements.filter(~is_training)
    joined_df = inference_df
    for feature in FEATURES:
        votes = materialize_if_large(_compute_feature_votes(top_tenants, feature))
        joined_df = lookup_join(joined_df, votes, [feature], sample_from=inference_df)
    fallback_vote = (
        _compute_feature_votes(top_tenants, "anything").select("anything_vote").scalar()
    )
    vote = coalesce(
        greatest(*(f"{feature}_vote" for feature in FEATURES)), fallback_vote
    )
    return joined_df.withColumn("vote", vote).selectExpr(
        "statement_id",
        "tag_tenant AS actual_tenant",
        "vote.tenant AS predicted_tenant",
        "vote.confidence AS confidence",
    )


def _compute_top_tenants(training_df: DataFrame) -> DataFrame:
    """Return the most frequent ``tenant`` for each value of each feature.

    ``hits`` counts that tenant's statements, and ``seen`` counts all statements with the value.
    ``agreement`` is the probability that two of those have the same tenant. It is cast to decimal
    so that its sum does not depend on row order.
    """
    matching_pairs = F.sum(col("count") * (col("count") - 1.0))
    agreement = try_divide(matching_pairs, F.sum("count") * (F.sum("count") - 1.0))
    return (
        training_df.withColumn("anything", lit(""))
        .unpivot("tag_tenant", [*FEATURES, "anything"], "clue", "value")
        .filter("value IS NOT NULL")
        .groupBy("clue", "value", "tag_tenant")
        .count()
        .groupBy("clue", "value")
        .agg(
            min_by("tag_tenant", struct(-col("count"), "tag_tenant")).alias("tenant"),
            F.max("count").alias("hits"),
            F.sum("count").alias("seen"),
            agreement.cast("decimal(5,4)").alias("agreement"),
        )
    )


def _compute_feature_votes(top_tenants: DataFrame, feature: str) -> DataFrame:
    """Compute a tenant vote for each value of a feature. The highest ``strength`` wins."""
    feature_stats = top_tenants.filter(col("clue") == feature)
    # A value seen only once gets the feature's smoothed mean agreement as its confidence.
    prior = feature_stats.selectExpr(
        "(zeroifnull(sum(agreement)) + 0.5D) / (count(agreement) + 1)"
    )
    # Favour the principal: add one standard error to its score and subtract one from the others.
    std_error = "sqrt(confidence * (1 - confidence) / (seen + 1))"
    strength = f"confidence {'+' if feature == 'principal' else '-'} {std_error}"
    confidence = col("hits") / (col("seen") - 1 + 1 / prior.scalar())
    return feature_stats.withColumn("confidence", confidence).selectExpr(
        f"value AS {feature}",
        f"struct({strength} AS strength, confidence, tenant) AS {feature}_vote",
    )
