"""Training, validation and run tracking for readmission models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.tokens import Pseudonymizer
from wardline.jobs.end_to_end import run_pipeline
from wardline.jobs.training import (
    FitSettings,
    RunTable,
    SplitSettings,
    train,
    train_and_register,
    train_variants,
)
from wardline.jobs.validation import cross_validate, validate_on_later_patients
from wardline.operators.fitting import TrainingSet
from wardline.operators.metrics import CONFUSION_COLUMNS, compute_classification_metrics
from wardline.operators.model import score_with_models
from wardline.plans.common import AGE_ON, CUTOFF
from wardline.runtime import new_run_dir, create_local_df
from wardline.schemas import FEATURE_SOURCES, LABEL
from wardline.sources.model_store import ModelRegistry, load_all_models, load_model
from wardline.sources.tables import read_table, read_tables

_OUTCOME_COLUMNS = (LABEL, "split_name", "probability", "prediction")


def train_readmission_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, evaluate, log and save a model, then reload it and score every row."""
    run_dir = out_dir or new_run_dir(spark, "training")
    cohort = read_table(spark, data_dir, "training_cohort")
    run = train(cohort, f"{run_dir}/model", f"{run_dir}/runs")
    return (
        load_model(spark, run.model_dir)
        .score(run.rows)
        .select("row_no", *_OUTCOME_COLUMNS)
    )


def train_and_register_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seeds: Sequence[int] = (42, 43),
) -> DataFrame:
    """Train and register one model per seed, then return all registered models with metrics."""
    run_dir = out_dir or new_run_dir(spark, "training")
    cohort = read_table(spark, data_dir, "training_cohort")
    registry = ModelRegistry(spark, f"{run_dir}/registered_models.parquet")
    registry.adopt(read_table(spark, data_dir, "registered_models"))
    for seed in seeds:
        split = SplitSettings(seed=seed)
        train_and_register(
            cohort, f"{run_dir}/model", f"{run_dir}/runs", registry, split
        )

    models = load_all_models(registry.read())
    scores = score_with_models(cohort, models, "model_version bigint", [LABEL])
    metrics = compute_classification_metrics(scores, LABEL, ["model_version"])
    metrics = metrics.select(
        "model_version", "row_count", "accuracy", "f1", "roc_auc", "pr_auc"
    )
    registered_models = registry.read().withColumn(
        "in_service", F.col("model_version") == max(models)
    )
    return registered_models.drop("experiment").join(metrics, "model_version")


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted, regularised logistic regression on all rows; return coefficients."""
    with TrainingSet(
        read_table(spark, data_dir, "training_cohort"), LABEL
    ) as training_set:
        model = training_set.fit()
    coefficients = zip(model.encoding.terms, range(len(model.weights)), model.weights)
    rows = [("intercept", -1, model.intercept), *coefficients]
    return create_local_df(spark, rows, "term string, slot int, coefficient double")


def run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train with and without class weights on the same split, and return both logged runs."""
    run_dir = out_dir or new_run_dir(spark, "training")
    variants = {
        f"{run_dir}/model-{weight}": FitSettings(
            class_weight=weight, run_name=f"weights-{weight}"
        )
        for weight in ("balanced", "none")
    }
    cohort = read_table(spark, data_dir, "training_cohort")
    runs = train_variants(cohort, variants, f"{run_dir}/runs").values()
    logged_runs = RunTable(spark, f"{run_dir}/runs").read()
    return logged_runs.filter(
        F.col("run_id").isin([run.model.metadata.run_id for run in runs])
    ).select(
        *(
            "class_weight",
            "run_id",
            "model_type",
            "max_iter",
            "test_size",
            "random_seed",
        ),
        *(
            "feature_cols",
            "train_rows",
            "test_rows",
            *CONFUSION_COLUMNS,
            "accuracy",
            "f1",
            "roc_auc",
            "pr_auc",
        ),
    )


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune regularisation strength by five-fold cross-validation of the full training pipeline."""
    return cross_validate(read_table(spark, data_dir, "training_cohort"))


def later_patients_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = CUTOFF,
    age_on: date = AGE_ON,
) -> DataFrame:
    """Run out-of-time validation: train on a snapshot and score patients delivered after it."""
    run_dir = out_dir or new_run_dir(spark, "validation")
    tables = read_tables(spark, data_dir, FEATURE_SOURCES)
    scores = validate_on_later_patients(
        tables, as_of, age_on, f"{run_dir}/model", f"{run_dir}/runs"
    )
    return scores.select(
        F.col("patient_token").alias("patient"),
        "first_month",
        LABEL,
        "probability",
        "prediction",
    )


def raw_drops_to_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_on: date = AGE_ON,
) -> DataFrame:
    """Run the end-to-end pipeline: land, mask, build features, train, and score each patient."""
    pseudonymizer = Pseudonymizer(spark)
    run_dir = out_dir or new_run_dir(spark, "all-stages")
    scores = run_pipeline(read_tables(spark, data_dir), run_dir, pseudonymizer, age_on)
    history_columns = (
        "encounter_count",
        "avg_enc_duration_days",
        "active_span_days",
        "condition_count",
    )
    return scores.select("patient_token", *history_columns, *_OUTCOME_COLUMNS)
