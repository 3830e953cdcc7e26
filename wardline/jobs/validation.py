"""Cross-validation and temporal validation of the full training pipeline."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.jobs.training import FitSettings, cast_target, get_row_key, train_on_split
from wardline.operators.features import compute_patient_features
from wardline.operators.fitting import TrainingSet
from wardline.operators.metrics import compute_classification_metrics
from wardline.operators.model import score_with_models
from wardline.operators.snapshots import Tables, filter_as_of
from wardline.operators.splitting import with_folds
from wardline.runtime import cached, map_concurrently, materialize
from wardline.schemas import LABEL, MODEL_INPUTS


def cross_validate(
    features: DataFrame,
    c_values: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    num_folds: int = 5,
    seed: int = 42,
    target: str = LABEL,
    parallelism: int = 2,
) -> DataFrame:
    """Return mean held-out ROC AUC and average precision per C value, and flag the best C.

    The encoding is refit for each fold to prevent data leakage, and is shared by all values of C.
    Up to ``parallelism`` folds run concurrently, and each caches its own design matrix.
    """
    feature_cols = [name for name in MODEL_INPUTS if name in features.columns]
    folds_df = with_folds(
        cast_target(features, target), target, get_row_key(features), num_folds, seed
    )

    def score_fold(fold: int) -> DataFrame:
        with TrainingSet(df.filter(F.col("fold") != fold), target) as training_set:
            models = map_concurrently(training_set.fit, map(float, c_values))
        holdout_df = df.filter(F.col("fold") == fold)
        return score_with_models(holdout_df, models, "c_value double", ["fold", target])

    with cached(folds_df.select(*feature_cols, target, "fold")) as df:
        scores = union_by_name(
            map_concurrently(score_fold, range(num_folds), parallelism).values()
        )
        fold_metrics = compute_classification_metrics(
            scores, target, ["c_value", "fold"]
        )

    rank_window = Window.orderBy(F.desc("mean_roc_auc"), "c_value")
    return (
        fold_metrics.groupBy("c_value")
        .agg(
            F.lit(num_folds).alias("fold_count"),
            F.sum("row_count").alias("rows_scored"),
            F.avg("roc_auc").alias("mean_roc_auc"),
            F.avg("pr_auc").alias("mean_pr_auc"),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def validate_on_later_patients(
    tables: Tables, cutoff: str, age_on: date, model_dir: str, runs_dir: str
) -> DataFrame:
    """Train on the snapshot at ``cutoff``, then score the patients that first appear after it.

    The model and its metrics on those patients are recorded like any other training run.
    """
    tables = filter_as_of(tables)
    new_patients = (
        tables["patients"]
        .groupBy(F.col("id").alias("patient_token"))
        .agg(F.min("drop_month").alias("first_month"))
        .filter(F.col("first_month") > cutoff)
    )
    splits = {
        "train": compute_patient_features(filter_as_of(tables, cutoff), age_on),
        "test": compute_patient_features(tables, age_on).join(
            new_patients, "patient_token"
        ),
    }
    df = materialize(
        union_by_name(
            split.withColumn("split_name", F.lit(name))
            for name, split in splits.items()
        )
    )
    settings = FitSettings(run_name=f"patients-after-{cutoff}")
    run = train_on_split(df, {model_dir: settings}, runs_dir)[model_dir]
    return run.model.score(df.filter(F.col("split_name") == "test"))
