"""Train, evaluate and save the readmission model, and track training runs."""

import json
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.encoding import MAX_CATEGORIES
from wardline.operators.fitting import ClassWeight, TrainingSet
from wardline.operators.metrics import CONFUSION_COLUMNS, compute_classification_metrics
from wardline.operators.model import ModelMetadata, RiskModel
from wardline.operators.splitting import with_split
from wardline.runtime import cached, map_concurrently, run_concurrently, create_local_df
from wardline.schemas import LABEL, MODEL_INPUTS
from wardline.sources.model_store import (
    ModelRegistry,
    mark_latest_run,
    get_run_model_dir,
    save_model,
)
from wardline.sources.storage import Storage, escape_glob

log = logging.getLogger(__name__)

EXAMPLE_ROWS = 5

_RUN_FIELDS = {
    "run_name": "string",
    "experiment": "string",
    "model_dir": "string",
    "model_type": "string",
    "class_weight": "string",
    "c_value": "double",
    "max_iter": "int",
    "solver": "string",
    "converged": "boolean",
    "test_size": "double",
    "random_seed": "int",
    "feature_cols": "array<string>",
    "train_rows": "bigint",
    "test_rows": "bigint",
    **dict.fromkeys(CONFUSION_COLUMNS, "bigint"),
    **dict.fromkeys(("accuracy", "f1", "roc_auc", "pr_auc"), "double"),
}
_RUN_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _RUN_FIELDS.items())


@dataclass(frozen=True)
class SplitSettings:
    """Target and train/test split settings. ``key`` defaults to ``row_no``, then ``patient_token``."""

    target: str = LABEL
    test_size: float = 0.2
    seed: int = 42
    key: str | None = None


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for one model, plus the run and experiment names used for tracking.

    A fit that does not converge raises an error. With ``keep_unconverged``, the model is saved and
    recorded as unconverged instead, but is not marked as the latest under its model root.
    """

    class_weight: ClassWeight = "balanced"
    c: float = 1.0
    max_iter: int = 500
    run_name: str = "readmission"
    experiment: str = "wardline"
    max_categories: int = MAX_CATEGORIES
    keep_unconverged: bool = False


@dataclass(frozen=True)
class TrainingRun:
    """A saved model, its test metrics, and all input rows with their ``split_name``."""

    model: RiskModel
    metrics: dict
    rows: DataFrame
    model_dir: str
    solver: str
    converged: bool

    def report(self) -> str:
        """Return a text summary of the run ID, model directory, solver status and test metrics."""
        summary = {"run_id": self.model.metadata.run_id, "model": self.model_dir}
        summary |= {"solver": self.solver, "converged": self.converged, **self.metrics}
        return "\n".join(f"{name}: {value}" for name, value in summary.items())


class RunTable:
    """Append-only table of training runs. Each run has its own partition, so runs cannot conflict."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def add(self, run_id: str, record: Mapping) -> None:
        df = create_local_df(
            self._spark, [[record.get(name) for name in _RUN_FIELDS]], _RUN_SCHEMA
        )
        df = df.withColumn("finished_at", F.current_timestamp())
        df.write.mode("errorifexists").parquet(f"{self._folder}/run_id={run_id}")

    def read(self) -> DataFrame:
        schema = f"{_RUN_SCHEMA}, finished_at timestamp, run_id string"
        return self._spark.read.schema(schema).parquet(escape_glob(self._folder))


def cast_target(features: DataFrame, target: str) -> DataFrame:
    """Cast the target column to an integer. Raises ``ValueError`` if it is missing."""
    if target not in features.columns:
        raise ValueError(f"The feature table has no target column {target!r}")
    return features.withColumn(target, F.col(target).cast("int"))


def get_row_key(features: DataFrame) -> str:
    """Return the name of the feature table's unique key column."""
    for name in ("row_no", "patient_token"):
        if name in features.columns:
            return name
    raise ValueError(
        "The feature table needs a unique row_no or patient_token to be split by"
    )


def train(
    features: DataFrame,
    model_root: str,
    runs_dir: str,
    split: SplitSettings = SplitSettings(),
    fit: FitSettings = FitSettings(),
) -> TrainingRun:
    """Split the data, fit on the training set, save the model and record its test metrics.

    Each run saves its model in a separate directory under ``model_root``. Loading the root itself
    returns the latest model.
    """
    return train_variants(features, {model_root: fit}, runs_dir, split)[model_root]


def train_and_register(
    features: DataFrame,
    model_root: str,
    runs_dir: str,
    registry: ModelRegistry,
    split: SplitSettings = SplitSettings(),
    fit: FitSettings = FitSettings(),
) -> tuple[TrainingRun, int]:
    """Run ``train`` and register the model for serving. Returns the run and the new version."""
    run = train(
        features, model_root, runs_dir, split, replace(fit, keep_unconverged=False)
    )
    return run, registry.register(run.model_dir)


def train_variants(
    features: DataFrame,
    variants: Mapping[str, FitSettings],
    runs_dir: str,
    split: SplitSettings = SplitSettings(),
) -> dict[str, TrainingRun]:
    """Like ``train``, for several variants keyed by model root that share a split and encoding."""
    df = cast_target(features, split.target)
    df = with_split(
        df, split.target, split.key or get_row_key(df), split.test_size, split.seed
    )
    split_parameters = {"test_size": split.test_size, "random_seed": split.seed}
    return train_on_split(df, variants, runs_dir, split.target, split_parameters)


def train_on_split(
    df: DataFrame,
    variants: Mapping[str, FitSettings],
    runs_dir: str,
    target: str = LABEL,
    split_parameters: Mapping | None = None,
) -> dict[str, TrainingRun]:
    """Like ``train_variants``, for data with ``split_name`` already set to 'train' or 'test'."""
    feature_cols = [name for name in MODEL_INPUTS if name in df.columns]
    train_df, test_df = (
        df.filter(F.col("split_name") == name).select(*feature_cols, target)
        for name in ("train", "test")
    )
    max_categories = min(settings.max_categories for settings in variants.values())
    with cached(train_df), TrainingSet(
        train_df, target, max_categories
    ) as training_set:

        def fit_and_evaluate(model_root: str) -> TrainingRun:
            settings = variants[model_root]
            metadata = ModelMetadata(
                uuid.uuid4().hex, settings.experiment, target, tuple(feature_cols)
            )
            result = training_set.solve(
                settings.c, settings.max_iter, settings.class_weight
            )
            model = (
                result.model if settings.keep_unconverged else result.converged_model()
            )
            model = replace(model, metadata=metadata)
            metrics = (
                compute_classification_metrics(model.score(test_df), target)
                .first()
                .asDict()
            )
            model_dir = get_run_model_dir(model_root, metadata.run_id)
            return TrainingRun(
                model, metrics, df, model_dir, result.solver, result.converged
            )

        runs, input_description = run_concurrently(
            lambda: map_concurrently(fit_and_evaluate, variants),
            lambda: _describe_inputs(train_df.drop(target)),
        )

    split_info = {
        **(split_parameters or {}),
        "train_rows": sum(training_set.counts.values()),
    }
    for model_root, run in runs.items():
        # Save artifacts first so the run table and model root never point to a partial model.
        _save_run(run, input_description)
        run_id = run.model.metadata.run_id
        record = _build_run_record(run, variants[model_root]) | split_info
        RunTable(df.sparkSession, runs_dir).add(run_id, record)
        if run.converged:
            mark_latest_run(df.sparkSession, model_root, run_id)
        log.info(
            "Run %s saved %s; test metrics: %s", run_id, run.model_dir, run.metrics
        )
    return runs


def _save_run(run: TrainingRun, input_description: Mapping) -> None:
    spark = run.rows.sparkSession
    save_model(spark, run.model, run.model_dir)
    confusion_matrix = {name: run.metrics[name] for name in CONFUSION_COLUMNS}
    artifacts = {
        **input_description,
        "metrics": run.metrics,
        "confusion": confusion_matrix,
    }
    for name, content in artifacts.items():
        Storage(spark).write_json(f"{run.model_dir}/{name}.json", content)


def _build_run_record(run: TrainingRun, settings: FitSettings) -> dict:
    weights = settings.class_weight or "none"
    return {
        "run_name": settings.run_name,
        "experiment": settings.experiment,
        "model_type": "logistic_regression",
        "class_weight": (
            weights if isinstance(weights, str) else json.dumps(dict(weights))
        ),
        "c_value": settings.c,
        "max_iter": settings.max_iter,
        "model_dir": run.model_dir,
        "solver": run.solver,
        "converged": run.converged,
        "feature_cols": run.model.metadata.feature_cols,
        "test_rows": run.metrics["row_count"],
        **run.metrics,
    }


def _describe_inputs(inputs: DataFrame) -> dict:
    """The schema of the model's inputs, and a few training rows as examples of them."""
    examples = inputs.orderBy(F.xxhash64(*inputs.columns)).take(EXAMPLE_ROWS)
    return {
        "input_schema": inputs.schema.jsonValue(),
        # NaN is not valid JSON, and the model treats it the same as null.
        "input_example": [
            {
                name: None if value != value else value
                for name, value in row.asDict().items()
            }
            for row in examples
        ],
    }
