"""Fitted risk model, scored as a single column expression with no shuffle or Python UDF."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import literal, quoted
from wardline.operators.encoding import Encoding, impute_categorical, impute_numeric

DEFAULT_THRESHOLD = 0.5

_NUMERIC_TERM_SCHEMA = (
    "struct<fill double, center double, spread double, weight double>"
)
_CATEGORICAL_TERM_SCHEMA = "struct<fill string, weights map<string, double>>"


@dataclass(frozen=True)
class ModelMetadata:
    """Model lineage metadata. All fields are optional."""

    run_id: str | None = None
    experiment: str | None = None
    target_col: str | None = None
    feature_cols: tuple[str, ...] | None = None
    model_version: int | None = None


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression with an encoding, an intercept and one weight per encoded feature."""

    encoding: Encoding
    intercept: float
    weights: tuple[float, ...]
    metadata: ModelMetadata = ModelMetadata()

    def require_features(self, available_cols: Collection[str]) -> None:
        """Raise a ``ValueError`` listing any required features missing from ``available_cols``."""
        required_cols = self.metadata.feature_cols or self.encoding.features
        if missing := [name for name in required_cols if name not in available_cols]:
            raise ValueError(
                f"The input lacks features that the model needs: {', '.join(missing)}"
            )

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution to the log-odds. Unseen categories contribute 0."""
        numeric_terms = zip(self.encoding.numeric, self.weights)
        contributions = {
            encoder.feature: encoder.scaled() * weight
            for encoder, weight in numeric_terms
        }
        for encoder, slots in self.encoding.category_slots():
            weight = encoder.look_up([self.weights[slot] for slot in slots], "double")
            contributions[encoder.feature] = F.coalesce(weight, F.lit(0.0))
        return contributions

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        return _probability(F.lit(self.intercept), self.contributions())

    def score(self, df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Add the ``probability``, ``threshold``, ``prediction`` and ``run_id`` columns."""
        self.require_features(df.columns)
        if not 0 <= threshold <= 1:
            raise ValueError("threshold must lie between 0 and 1")
        return df.withColumn("probability", self.probability()).withColumns(
            {
                "threshold": F.lit(float(threshold)),
                "prediction": (F.col("probability") >= threshold).cast("int"),
                "run_id": F.lit(self.metadata.run_id).cast("string"),
            }
        )

    def top_contributions(
        self, df: DataFrame, keys: Sequence[str], n: int
    ) -> DataFrame:
        """Return each row's top ``n`` features by signed contribution, breaking ties by name."""
        self.require_features(df.columns)
        sorted_contributions = F.sort_array(
            F.array(
                *(
                    F.struct(
                        (0.0 - contribution).alias("negated"),
                        F.lit(feature).alias("feature"),
                    )
                    for feature, contribution in self.contributions().items()
                )
            )
        )
        return df.select(
            *keys, F.posexplode(F.slice(sorted_contributions, 1, n))
        ).select(
            *keys,
            (F.col("pos") + 1).alias("driver_rank"),
            "col.feature",
            (0.0 - F.col("col.negated")).alias("contribution"),
        )


def score_with_models(
    df: DataFrame,
    models: Mapping[int | float, RiskModel],
    key_ddl: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Score every row with every model in a single scan.

    Returns ``passthrough_cols``, the model key column defined by ``key_ddl``, and ``probability``.
    Model parameters are passed as data, so the query plan does not grow with the number of models.
    """
    for model in models.values():
        model.require_features(df.columns)
    numeric_features = sorted(
        {e.feature for m in models.values() for e in m.encoding.numeric}
    )
    categorical_features = sorted(
        {e.feature for m in models.values() for e in m.encoding.categorical}
    )
    key_col = key_ddl.split()[0]
    fields = [key_ddl, "intercept double"]
    fields += [
        f"{quoted(feature)} {_NUMERIC_TERM_SCHEMA}" for feature in numeric_features
    ]
    fields += [
        f"{quoted(feature)} {_CATEGORICAL_TERM_SCHEMA}"
        for feature in categorical_features
    ]
    model_records = [
        {key_col: key} | _get_model_parameters(model) for key, model in models.items()
    ]
    exploded_models = F.explode(
        literal(model_records, f"array<struct<{', '.join(fields)}>>")
    )

    # Features that a model does not use have null parameters and contribute 0.
    contributions = {}
    for feature in numeric_features:
        term = F.col(f"_model.{quoted(feature)}")
        scaled = (impute_numeric(feature, term["fill"]) - term["center"]) / term[
            "spread"
        ]
        contributions[feature] = F.zeroifnull(scaled * term["weight"])
    for feature in categorical_features:
        term = F.col(f"_model.{quoted(feature)}")
        weight = F.try_element_at(
            term["weights"], impute_categorical(feature, term["fill"])
        )
        contributions[feature] = F.zeroifnull(weight)
    probability = _probability(F.col("_model.intercept"), contributions).alias(
        "probability"
    )
    return df.withColumn("_model", exploded_models).select(
        *passthrough_cols, f"_model.{key_col}", probability
    )


def _get_model_parameters(model: RiskModel) -> dict:
    parameters = {"intercept": model.intercept}
    for encoder, weight in zip(model.encoding.numeric, model.weights):
        parameters[encoder.feature] = asdict(encoder) | {"weight": weight}
    for encoder, slots in model.encoding.category_slots():
        weights = {
            category: model.weights[slot]
            for category, slot in zip(encoder.categories, slots)
        }
        parameters[encoder.feature] = {"fill": encoder.fill, "weights": weights}
    return parameters


def _probability(intercept: Column, contributions: Mapping[str, Column]) -> Column:
    # Sum in feature name order so that every scoring path produces bit-identical results.
    log_odds = sum(
        (contributions[feature] for feature in sorted(contributions)), intercept
    )
    return 1 / (1 + F.exp(-log_odds))
