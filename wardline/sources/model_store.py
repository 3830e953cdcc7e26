"""Save and load models as JSON files and as rows of the ``registered_models`` table."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.operators.encoding import CategoricalInput, Encoding, NumericInput
from wardline.operators.model import ModelMetadata, RiskModel
from wardline.runtime import create_local_df
from wardline.schemas import FIXED_SCHEMAS
from wardline.sources.storage import Storage
from wardline.sources.tables import parquet_writer, read_parquet

MAX_COMPARED_MODELS = 1000

_REGISTRY_SCHEMA = FIXED_SCHEMAS["registered_models"]


class ModelRegistry:
    """A ``registered_models`` table partitioned by version. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder

    def read(self) -> DataFrame:
        if not self._storage.exists(self._folder):
            return create_local_df(self._spark, [], _REGISTRY_SCHEMA)
        registry_df = read_parquet(self._spark, self._folder, _REGISTRY_SCHEMA)
        return registry_df.select(
            "model_version", *registry_df.drop("model_version").columns
        )

    def adopt(self, models_df: DataFrame) -> None:
        """Import models from another registry table, skipping versions that already exist."""
        new_df = models_df.join(
            self.read().select("model_version"), "model_version", "left_anti"
        )
        parquet_writer(new_df, dynamic=True).partitionBy("model_version").save(
            self._folder
        )

    def register(self, model_dir: str) -> int:
        """Register a fully saved model and return its version, reusing its run's version if any."""
        model = load_model(self._spark, model_dir)
        if not model.metadata.run_id:
            raise ValueError(
                f"The model at {model_dir} has no run id to be registered under"
            )
        version = F.col("model_version")
        run_version = F.max(F.when(F.col("run_id") == model.metadata.run_id, version))
        existing_version, next_version = (
            self.read().agg(run_version, F.zeroifnull(F.max(version)) + 1).first()
        )
        if existing_version is not None:
            return existing_version
        self.adopt(
            create_local_df(
                self._spark, [_to_registry_row(model, next_version)], _REGISTRY_SCHEMA
            )
        )
        return next_version


def save_model(spark: SparkSession, model: RiskModel, folder: str) -> None:
    """Write ``model.json`` (encoding and coefficients) and ``metadata.json`` into ``folder``."""
    storage = Storage(spark)
    path = f"{folder}/model.json"
    coefficients = {"intercept": model.intercept, "weights": model.weights}
    storage.write_json(path, {"encoding": model.encoding.to_dict()} | coefficients)
    storage.write_json(
        f"{folder}/metadata.json", asdict(model.metadata) | {"model_path": path}
    )


def get_run_model_dir(root: str, run_id: str) -> str:
    """Return the model directory for a training run under ``root``."""
    return f"{root}/run-{run_id}"


def mark_latest_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Atomically mark a fully saved run as the latest, so loading ``root`` returns its model."""
    storage = Storage(spark)
    storage.make_folder(
        f"{root}/_runs/{len(storage.find(root, '_runs/*')):08d}-{run_id}"
    )


def load_model(spark: SparkSession, folder: str) -> RiskModel:
    """Load a saved model, or the latest under a model root. It must exist; metadata is optional."""
    storage = Storage(spark)
    if run_markers := storage.find(folder, "_runs/*"):
        folder = get_run_model_dir(folder, run_markers[-1].rpartition("-")[2])
    model_json = storage.read_json(storage.require(f"{folder}/model.json", "model"))
    metadata = ModelMetadata()
    if storage.exists(f"{folder}/metadata.json"):
        metadata = _parse_metadata(storage.read_json(f"{folder}/metadata.json"))
    encoding = Encoding.from_dict(model_json["encoding"])
    return RiskModel(
        encoding, model_json["intercept"], tuple(model_json["weights"]), metadata
    )


def load_latest_models(registry_df: DataFrame, limit: int) -> list[RiskModel]:
    """Load up to ``limit`` registered models, highest version first. Raise if there are none."""
    rows = registry_df.orderBy(F.desc("model_version")).take(limit)
    if not rows:
        raise LookupError("No model is registered")
    return [_from_registry_row(row) for row in rows]


def model_in_service(registry_df: DataFrame) -> RiskModel:
    """Return the registered model with the highest version."""
    return load_latest_models(registry_df, 1)[0]


def load_all_models(
    registry_df: DataFrame, max_models: int = MAX_COMPARED_MODELS
) -> dict[int, RiskModel]:
    """Load all registered models, keyed by version.

    Raises if there are more than ``max_models``, as compared models are serialized with every task.
    """
    models = load_latest_models(registry_df, max_models + 1)
    if len(models) > max_models:
        raise ValueError(
            f"Over {max_models} models are registered; filter or raise max_models"
        )
    return {model.metadata.model_version: model for model in models}


def _to_registry_row(model: RiskModel, version: int) -> tuple:
    metadata = model.metadata
    encoding = model.encoding
    numeric_terms = [
        asdict(entry) | {"weight": w}
        for entry, w in zip(encoding.numeric, model.weights)
    ]
    category_fills = [(entry.feature, entry.fill) for entry in encoding.categorical]
    category_terms = [
        (entry.feature, category, model.weights[index])
        for entry, indices in encoding.category_slots()
        for category, index in zip(entry.categories, indices)
    ]
    metadata_values = (
        version,
        metadata.run_id,
        metadata.experiment,
        metadata.target_col,
        metadata.feature_cols,
    )
    return (
        *metadata_values,
        model.intercept,
        numeric_terms,
        category_fills,
        category_terms,
    )


def _parse_metadata(values: dict) -> ModelMetadata:
    feature_cols = values.get("feature_cols")
    return ModelMetadata(
        run_id=values.get("run_id"),
        experiment=values.get("experiment"),
        target_col=values.get("target_col"),
        feature_cols=None if feature_cols is None else tuple(feature_cols),
        model_version=values.get("model_version"),
    )


def _from_registry_row(row: Row) -> RiskModel:
    category_fills = dict(row.category_fills)
    weights_by_feature: dict[str, dict[str, float]] = {}
    for term in row.category_terms:
        weights_by_feature.setdefault(term.feature, {})[term.category] = term.weight
    encoding = Encoding(
        tuple(
            NumericInput(t.feature, t.fill, t.center, t.spread)
            for t in row.numeric_terms
        ),
        tuple(
            CategoricalInput(feature, category_fills.get(feature), tuple(weights))
            for feature, weights in weights_by_feature.items()
        ),
    )
    weights = [term.weight for term in row.numeric_terms]
    weights += [
        w for by_category in weights_by_feature.values() for w in by_category.values()
    ]
    return RiskModel(
        encoding, row.intercept, tuple(weights), _parse_metadata(row.asDict())
    )
