"""Imputation of missing statement task times."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from costloom.operators.allocation import (
    WAREHOUSE_HOUR_KEY,
    compute_hourly_cost,
    with_hour_totals,
    with_shares,
)
from costloom.operators.joins import lookup_join
from costloom.params import ALL_DATES, DateRange, resolve_billing_date
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large

# Values are scaled by this factor and rounded to integers before summing. The sums are then exact,
# so the model is deterministic regardless of row order.
QUANTIZATION_SCALE = 32

# L2 penalty that shrinks coefficients towards 0 and keeps the fit solvable with constant features.
RIDGE_PENALTY = 1.0

# The number of training statements at which a warehouse's correction gets half its full weight.
WAREHOUSE_PRIOR = 5

# Upper bound on the natural log of the ratio of estimated task time to execution time.
MAX_LOG_RATIO = 12.0

# Cache hits run no tasks, so they get separate features and are 0 in all others.
_CACHE_FEATURES = ["1", "log1p(execution_duration_ms)"]
_WORK_FEATURES = [
    *_CACHE_FEATURES,
    "log1p(greatest(read_bytes, 0))",
    "log1p(greatest(read_rows, 0))",
    "if(read_bytes > 0, 0, 1)",
    "if(read_bytes > 0, 0, log1p(execution_duration_ms))",
    "if(read_rows > 0, 0, 1)",
]
FEATURES = [f"if(from_result_cache, {feature}, 0)" for feature in _CACHE_FEATURES] + [
    f"if(from_result_cache, 0, {feature})" for feature in _WORK_FEATURES
]
_CORRECTION_KEY = ["warehouse_id", "from_result_cache"]


def task_time_estimate(
    spark: SparkSession, source: Source, *, train_through: date | None = None
) -> DataFrame:
    """Estimate the task time of each statement outside the training set.

    When task time is missing, allocation falls back to execution time, which undercharges parallel
    work. This model fits the log ratio of the two on statements up to ``train_through``, using
    ridge regression on duration and data read, plus a per-warehouse correction. With no training
    data, the estimate equals the execution time.

    Later statements with a recorded task time return it as ``actual_task_ms`` for evaluation.
    """
    statements = MeteringTables(spark, source).statements
    is_training = _is_training(train_through)
    inference_df = statements.filter(_has_valid_durations() & ~is_training)
    return _with_estimate(inference_df, statements.filter(is_training)).select(
        "statement_id",
        "execution_duration_ms",
        col("total_task_duration_ms").alias("actual_task_ms"),
        "estimated_task_ms",
    )


def cost_per_query_estimated_weights(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    train_through: date | None = None,
) -> DataFrame:
    """Return each statement's allocated cost with and without imputing missing task times.

    ``reweighted_usd`` allocates each hour's cost by ``weight_ms``, which is the estimate from
    ``task_time_estimate`` when task time is missing and the regular compute time otherwise.
    """
    tables = MeteringTables(spark, source, dates)
    training_df = MeteringTables(spark, source).statements.filter(
        _is_training(train_through)
    )
    # Round to whole milliseconds so that hourly weight totals do not depend on summation order.
    weighted_df = materialize_if_large(
        _with_estimate(tables.warehouse_statements, training_df).selectExpr(
            "statement_id",
            *WAREHOUSE_HOUR_KEY,
            "compute_ms",
            "rint(estimated_task_ms) AS estimated_task_ms",
            "total_task_duration_ms IS NULL AND estimated_task_ms IS NOT NULL AS is_estimated",
            "if(is_estimated, rint(estimated_task_ms), compute_ms) AS weight_ms",
        )
    )
    hourly_cost = compute_hourly_cost(tables.warehouse_usage, tables.prices)
    hour_totals = with_hour_totals(
        hourly_cost, weighted_df, hour_weight=F.sum("weight_ms")
    )
    return with_shares(weighted_df, hour_totals).selectExpr(
        "statement_id",
        "warehouse_id",
        "hour_start AS query_start_hour",
        "compute_ms",
        "cost_usd",
        "estimated_task_ms",
        "is_estimated",
        "weight_ms",
        "if(hour_weight > 0, hour_cost_usd * (weight_ms / hour_weight) + 0D, 0D) AS reweighted_usd",
    )


def _has_valid_durations() -> Column:
    return F.expr(
        "execution_duration_ms >= 0 AND coalesce(total_task_duration_ms, 0) >= 0"
    )


def _is_training(train_through: date | None) -> Column:
    in_training_period = col("query_date") <= resolve_billing_date(train_through)
    return (
        _has_valid_durations()
        & isnotnull("total_task_duration_ms")
        & in_training_period
    )


def _with_estimate(statements: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add ``estimated_task_ms``, which is null if the execution time is null or negative."""
    statements = statements.fillna(False, "from_result_cache")
    label = log1p("total_task_duration_ms") - log1p("execution_duration_ms")
    training_df = training_df.fillna(False, "from_result_cache").withColumn(
        "log_ratio", label
    )
    weights = _fit_ridge(training_df, FEATURES, "log_ratio")
    terms = (
        f"{weight!r}D * {feature}"
        for weight, feature in zip(weights, FEATURES, strict=True)
    )
    fitted = F.expr(" + ".join(terms))
    corrections = materialize_if_large(
        _compute_warehouse_corrections(training_df.withColumn("fitted", fitted))
    )

    log_ratio = least(fitted + zeroifnull("correction"), lit(MAX_LOG_RATIO))
    execution_ms = col("execution_duration_ms")
    estimate = greatest(
        execution_ms + (execution_ms + 1.0) * expm1(log_ratio), lit(0.0)
    )
    joined_df = lookup_join(statements, corrections, _CORRECTION_KEY)
    return joined_df.withColumn("estimated_task_ms", when(execution_ms >= 0, estimate))


def _fit_ridge(df: DataFrame, features: list[str], label: str) -> list[float]:
    """Fit a ridge regression via the normal equations, computing their sums in one aggregation."""
    exprs = [*features, label]
    quantized_df = df.selectExpr(
        *(f"{_quantize_sql(expr)} AS v{i}" for i, expr in enumerate(exprs))
    )
    upper = np.triu_indices(len(exprs))
    sums = quantized_df.selectExpr(
        *(f"coalesce(sum(v{i} * v{j}), 0)" for i, j in np.transpose(upper))
    )

    gram_matrix = np.zeros((len(exprs), len(exprs)))
    gram_matrix[upper] = gram_matrix.T[upper] = (
        np.array(sums.first(), dtype=float) / QUANTIZATION_SCALE**2
    )
    penalty = RIDGE_PENALTY * np.eye(len(features))
    return np.linalg.solve(
        gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1]
    ).tolist()


def _compute_warehouse_corrections(training_df: DataFrame) -> DataFrame:
    """Compute each warehouse's mean residual, shrunk towards 0.

    This accounts for larger warehouses running more tasks in parallel.
    """
    residual_sum = f"sum({_quantize_sql('log_ratio - fitted')}) / {QUANTIZATION_SCALE}"
    correction = F.expr(f"{residual_sum} / (count(*) + {WAREHOUSE_PRIOR})")
    return training_df.groupBy(_CORRECTION_KEY).agg(correction.alias("correction"))


def _quantize_sql(expr: str) -> str:
    return f"CAST(rint({QUANTIZATION_SCALE} * ({expr})) AS BIGINT)"
