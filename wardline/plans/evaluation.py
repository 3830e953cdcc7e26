"""Queries that evaluate the registered models on the labelled cohort."""

from collections.abc import Mapping
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import metrics
from wardline.operators.model import RiskModel, score_with_models
from wardline.runtime import new_run_dir, create_local_df
from wardline.schemas import CATEGORICAL_INPUTS, LABEL
from wardline.sources.model_store import (
    load_all_models,
    load_model,
    model_in_service,
    save_model,
)
from wardline.sources.tables import read_tables

_TABLES = ("training_cohort", "registered_models")
_METADATA_TYPES = {
    "model_version": "bigint",
    "run_id": "string",
    "experiment": "string",
    "target_col": "string",
    "feature_cols": "array<string>",
}


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1, exact ROC AUC and average precision for each model."""
    scores = _score_with_all_models(spark, data_dir)
    model_metrics = metrics.compute_classification_metrics(
        scores, LABEL, ["model_version"]
    )
    return model_metrics.select(
        "model_version", "row_count", "accuracy", "f1", "roc_auc", "pr_auc"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted label for each model."""
    return metrics.compute_confusion_counts(
        _score_with_all_models(spark, data_dir), LABEL, ["model_version"]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC in a single pass, with guaranteed bounds."""
    return metrics.estimate_roc_auc(
        _score_with_all_models(spark, data_dir), LABEL, "model_version"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's ROC and precision-recall curves for threshold selection."""
    return metrics.compute_threshold_curve(
        _score_with_serving_model(spark, data_dir), LABEL
    )


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration and the share of readmissions captured per risk decile."""
    bands = metrics.compute_risk_bands(
        _score_with_serving_model(spark, data_dir), LABEL, "row_no", bands=10
    )
    return bands.withColumnRenamed("band", "decile")


def metrics_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's metrics per demographic subgroup to check for disparities."""
    return metrics.compute_subgroup_metrics(
        _score_with_serving_model(spark, data_dir), LABEL, CATEGORICAL_INPUTS
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload each model, then summarize the reloaded model's scores."""
    cohort, registry = read_tables(spark, data_dir, _TABLES).values()
    root = out_dir or new_run_dir(spark, "models")
    reloaded_models = {}
    for version, model in load_all_models(registry).items():
        save_model(spark, model, f"{root}/version-{version}")
        reloaded_models[version] = load_model(spark, f"{root}/version-{version}")

    metadata = create_local_df(
        spark,
        [
            attrgetter(*_METADATA_TYPES)(model.metadata)
            for model in reloaded_models.values()
        ],
        ", ".join(f"{name} {data_type}" for name, data_type in _METADATA_TYPES.items()),
    )
    scores = _score_by_version(cohort, reloaded_models)
    summary = scores.groupBy("model_version").agg(
        F.count("*").alias("rows_scored"),
        F.min("probability").alias("min_probability"),
        F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
    )
    return metadata.join(summary, "model_version", "left").fillna(0, ["rows_scored"])


def _score_with_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort, registry = read_tables(spark, data_dir, _TABLES).values()
    return model_in_service(registry).score(cohort)


def _score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort, registry = read_tables(spark, data_dir, _TABLES).values()
    return _score_by_version(cohort, load_all_models(registry))


def _score_by_version(cohort: DataFrame, models: Mapping[int, RiskModel]) -> DataFrame:
    return score_with_models(cohort, models, "model_version bigint", [LABEL])
