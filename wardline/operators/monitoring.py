"""Monitoring for a deployed model's requests and responses.

Every broadcast table in this module has at most one row per feature and calendar day.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.times import utc_date
from wardline.operators.encoding import count_categories
from wardline.operators.metrics import accuracy, confusion_aggregates
from wardline.operators.model import RiskModel, score_with_models
from wardline.operators.quantiles import known_value
from wardline.runtime import materialize
from wardline.schemas import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS


def compute_input_drift(requests_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute the drift of valid requests from the baseline, per day and feature.

    ``drift`` is the mean shift in baseline standard deviations for numeric features, and the total
    variation distance for categorical features. ``unseen_share`` is the fraction of values outside
    the baseline's range or set of categories.
    """
    daily_stats_df = materialize(_aggregate_daily_inputs(requests_df, baseline_df))
    numeric_df = daily_stats_df.filter(F.col("feature").isin(*NUMERIC_INPUTS)).drop(
        "category"
    )
    categorical_df = daily_stats_df.filter(F.col("feature").isin(*CATEGORICAL_INPUTS))
    return numeric_df.unionByName(
        _compute_categorical_drift(categorical_df, baseline_df)
    )


def compute_daily_outcomes(
    responses_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Evaluate each day's served predictions against the maximum label per ``patient_token``.

    Responses are pre-aggregated by token and day so that hot tokens do not skew the join.
    """
    outcomes_df = labelled_df.groupBy("patient_token").agg(
        F.max(LABEL).alias("outcome")
    )
    served_count = F.col("served")
    outcome = F.col("outcome")
    return (
        responses_df.groupBy(_request_date(), "patient_token", "prediction")
        .agg(F.count("*").alias("served"))
        .join(outcomes_df, "patient_token", "left")
        .groupBy("request_date")
        .agg(
            F.sum(served_count).alias("scored_count"),
            F.sum(F.when(outcome.isNull(), served_count).otherwise(0)).alias(
                "unknown_count"
            ),
            *confusion_aggregates(
                F.col("prediction") == 1,
                served_count * outcome,
                served_count * (1 - outcome),
            ),
        )
        .withColumn("accuracy", accuracy())
    )


def compare_model_predictions(
    scored_df: DataFrame, models: Mapping[int, RiskModel]
) -> DataFrame:
    """Compare the predictions of each ``model_version`` with those already in ``scored_df``."""
    served_df = scored_df.withColumnRenamed("probability", "served")
    rescored_df = score_with_models(
        served_df, models, "model_version bigint", ["served", "threshold"]
    )
    is_flagged, was_flagged = (
        F.col(name) >= F.col("threshold") for name in ("probability", "served")
    )
    return rescored_df.groupBy("model_version").agg(
        F.count("*").alias("request_count"),
        F.count_if(is_flagged & ~was_flagged).alias("newly_flagged"),
        F.count_if(was_flagged & ~is_flagged).alias("no_longer_flagged"),
        F.avg(F.abs(F.col("probability") - F.col("served"))).alias("mean_change"),
    )


def _request_date() -> Column:
    return utc_date("received_at").alias("request_date")


def _aggregate_daily_inputs(
    requests_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Compute daily numeric drift and category counts in a single pass over the requests."""

    def build_feature_struct(
        name: str, category: str = "NULL", value: str = "NULL"
    ) -> Column:
        fields = f"string({category}) AS category, double({value}) AS value"
        return F.expr(f"struct('{name}' AS feature, {fields})")

    feature_structs = [
        build_feature_struct(name, value=name) for name in NUMERIC_INPUTS
    ]
    feature_structs += [
        build_feature_struct(name, category=name) for name in CATEGORICAL_INPUTS
    ]
    return (
        requests_df.select(_request_date(), F.inline(F.array(*feature_structs)))
        .join(F.broadcast(_compute_numeric_baseline(baseline_df)), "feature", "left")
        .groupBy("request_date", "feature", "category")
        .agg(
            F.count("*").alias("request_count"),
            F.expr("avg((value - mean) / spread) AS drift"),
            F.expr("avg(int(value NOT BETWEEN lowest AND highest)) AS unseen_share"),
        )
    )


def _compute_numeric_baseline(baseline_df: DataFrame) -> DataFrame:
    def summarize_feature(name: str) -> Column:
        value = known_value(name)
        min_value, max_value = F.min(value), F.max(value)
        return F.struct(
            F.lit(name).alias("feature"),
            F.avg(value).alias("mean"),
            F.when(min_value < max_value, F.stddev_pop(value))
            .otherwise(1)
            .alias("spread"),
            min_value.alias("lowest"),
            max_value.alias("highest"),
        )

    summaries_df = baseline_df.agg(
        F.array(*map(summarize_feature, NUMERIC_INPUTS)).alias("summaries")
    )
    return summaries_df.select(F.inline("summaries"))


def _compute_categorical_drift(
    daily_counts_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    request_count = F.col("request_count")
    daily_totals_df = daily_counts_df.groupBy("request_date", "feature").agg(
        F.sum(request_count).alias("day_total")
    )
    baseline_counts_df = count_categories(
        baseline_df, CATEGORICAL_INPUTS
    ).withColumnRenamed("count", "known")
    baseline_totals_df = baseline_counts_df.groupBy("feature").agg(
        F.sum("known").alias("known_total")
    )

    # Both distributions sum to 1, so the total variation distance equals the sum of the positive
    # differences. Categories that appear only in the baseline can therefore be skipped.
    share_diff = request_count / F.col("day_total") - F.zeroifnull("known") / F.col(
        "known_total"
    )
    unseen_count = F.when(
        F.col("known_total").isNotNull(), F.isnull("known").cast("int") * request_count
    )
    return (
        daily_counts_df.join(baseline_counts_df, ["feature", "category"], "left")
        .join(F.broadcast(baseline_totals_df), "feature", "left")
        .join(F.broadcast(daily_totals_df), ["request_date", "feature"])
        .groupBy("request_date", "feature")
        .agg(
            F.sum(request_count).alias("request_count"),
            F.sum((share_diff + F.abs(share_diff)) / 2).alias("drift"),
            (F.sum(unseen_count) / F.sum(request_count)).alias("unseen_share"),
        )
    )
