"""Class-weighted, L2-regularised logistic regression with MLlib.

The objective is ``c * sum(weight * logistic loss) + |coefficients|^2 / 2``; the intercept is not
regularised.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.encoding import MAX_CATEGORIES, Encoding
from wardline.operators.model import RiskModel
from wardline.runtime import run_concurrently
from wardline.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS

ClassWeight = str | Mapping[int, float] | None

# For any solver, a fit has converged if no component of its mean gradient exceeds this.
GRADIENT_TOLERANCE = 1e-5

# Each Newton iteration aggregates a slots-by-slots matrix, which is too costly beyond this size.
MAX_NEWTON_SLOTS = 512
_MAX_NEWTON_STEPS = 40
# The intercept is modelled as a constant feature, large enough to make its penalty negligible.
_INTERCEPT_FEATURE = 1000.0
_PADDING_WEIGHT_FACTOR = 1e6
# MLlib cannot sum vectors whose weights are all zero.
_TINY_WEIGHT = 1e-100


@dataclass(frozen=True)
class FitResult:
    """A fitted model, the solver used and the final gradient."""

    model: RiskModel
    solver: str
    gradient: float

    @property
    def converged(self) -> bool:
        return self.gradient <= GRADIENT_TOLERANCE

    def converged_model(self) -> RiskModel:
        """Return the model, or raise ``ValueError`` if the fit did not converge."""
        if not self.converged:
            raise ValueError(
                f"No convergence: the gradient is {self.gradient:.1e}; raise max_iter"
            )
        return self.model


class _SolverResult(NamedTuple):
    """Fitted coefficients and the training ``rows`` with their predicted probability ``p``."""

    intercept: float
    weights: tuple[float, ...]
    rows: DataFrame


def label_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    """Count rows per label, raising ``ValueError`` unless every label is 0 or 1."""
    counts = dict(df.groupBy(label_col).count().orderBy(label_col).take(3))
    if not set(counts) <= {0, 1}:
        raise ValueError(f"{label_col} must be 0 or 1 in every row")
    return counts


def compute_class_weights(
    counts: Mapping[int, int], class_weight: ClassWeight = "balanced"
) -> dict[int, float]:
    """Compute class weights from 'balanced', 'none' or None (all 1), or a per-label mapping.

    Balanced weights give every class the same total weight and sum to the row count.
    """
    if class_weight == "balanced":
        return {
            label: sum(counts.values()) / (len(counts) * n)
            for label, n in counts.items()
        }
    if class_weight in (None, "none"):
        return dict.fromkeys(counts, 1.0)
    if isinstance(class_weight, str) or min(class_weight.values(), default=1) <= 0:
        raise ValueError(
            "class_weight must be 'balanced', 'none' or a positive weight per label"
        )
    return {label: float(class_weight.get(label, 1)) for label in counts}


class TrainingSet:
    """Training data, encoded and cached once for reuse across fits. Use as a context manager.

    Uses whichever of the 13 model inputs are present in ``df`` and ignores other columns.
    """

    def __init__(
        self, df: DataFrame, label_col: str, max_categories: int = MAX_CATEGORIES
    ):
        numeric_cols = [name for name in NUMERIC_INPUTS if name in df.columns]
        categorical_cols = [name for name in CATEGORICAL_INPUTS if name in df.columns]
        self.counts, self.encoding = run_concurrently(
            lambda: label_counts(df, label_col),
            lambda: Encoding.fit(df, numeric_cols, categorical_cols, max_categories),
        )
        if len(self.counts) < 2:
            raise ValueError(
                f"{label_col} has fewer than two classes in the training rows"
            )
        if not self.encoding.terms:
            raise ValueError("The training rows hold none of the model's inputs")
        self._matrix = _build_design_matrix(df, self.encoding, label_col)

    def __enter__(self) -> "TrainingSet":
        self._matrix.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._matrix.unpersist()

    def fit(
        self,
        c: float = 1.0,
        max_iter: int = 500,
        class_weight: ClassWeight = "balanced",
    ) -> RiskModel:
        """Fit the model to convergence. A smaller ``c`` means stronger regularisation."""
        return self.solve(c, max_iter, class_weight).converged_model()

    def solve(
        self,
        c: float = 1.0,
        max_iter: int = 500,
        class_weight: ClassWeight = "balanced",
    ) -> FitResult:
        """Like ``fit``, but return the solver's result even if it did not converge.

        Newton's method is tried first when there are few enough features for it to be faster.
        """
        if c <= 0:
            raise ValueError("c must be positive")
        weights = compute_class_weights(self.counts, class_weight)
        total_weight = sum(
            weights[label] * count for label, count in self.counts.items()
        )
        weighted_df = self._matrix.withColumn(
            "weight", F.when(F.col("label") == 1, weights[1]).otherwise(weights[0])
        )
        num_features = len(self.encoding.terms)
        newton_iters = min(_MAX_NEWTON_STEPS, max_iter // 2)

        def build_result(solver: str, solution: _SolverResult) -> FitResult:
            model = RiskModel(self.encoding, solution.intercept, solution.weights)
            return FitResult(
                model, solver, _max_abs_gradient(solution, c, total_weight)
            )

        if num_features <= MAX_NEWTON_SLOTS and newton_iters:
            result = build_result(
                "newton",
                _fit_by_newton(
                    weighted_df, num_features, c, total_weight, newton_iters
                ),
            )
            if result.converged:
                return result
            max_iter -= newton_iters
        return build_result(
            "lbfgs", _fit_by_lbfgs(weighted_df, num_features, c, total_weight, max_iter)
        )


def _max_abs_gradient(solution: _SolverResult, c: float, total_weight: float) -> float:
    """Return the objective's largest absolute gradient component, normalised by total weight."""
    weighted_error = F.abs(F.col("p") - F.col("label")) * F.col("weight") + _TINY_WEIGHT
    sums = (
        solution.rows.groupBy("label")
        .agg(Summarizer.sum(F.col("features"), weighted_error))
        .collect()
    )
    gradient = c * sum((1 - 2 * label) * total.toArray() for label, total in sums)
    gradient[:-1] += solution.weights
    gradient[-1] /= _INTERCEPT_FEATURE
    return float(abs(gradient).max()) / max(c * total_weight, 1)


def _build_design_matrix(
    df: DataFrame, encoding: Encoding, label_col: str
) -> DataFrame:
    """Return ``label`` and a sparse ``features`` vector (encoded features, then a constant)."""
    numeric_cols = [entry.feature for entry in encoding.numeric]
    index_cols = [entry.feature for entry in encoding.categorical]
    one_hot_cols = [f"{name}_indicators" for name in index_cols]
    encoded_df = df.select(
        F.col(label_col).cast("double").alias("label"),
        F.lit(_INTERCEPT_FEATURE).alias("constant"),
        *(entry.scaled().alias(entry.feature) for entry in encoding.numeric),
        *(
            # Passing the category count as metadata saves the encoder a pass over the data.
            entry.look_up(range(len(entry.categories)), "double").alias(
                entry.feature,
                metadata={
                    "ml_attr": {"type": "nominal", "num_vals": len(entry.categories)}
                },
            )
            for entry in encoding.categorical
        ),
    )
    if index_cols:
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
        )
        encoded_df = encoder.fit(encoded_df).transform(encoded_df)
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols, "constant"], outputCol="features"
    )
    return assembler.transform(encoded_df).select("label", "features")


def _fit_by_newton(
    weighted_df: DataFrame,
    num_features: int,
    c: float,
    total_weight: float,
    max_iter: int,
) -> _SolverResult:
    """Fit by iteratively reweighted least squares (under 10 passes, versus about 100 for L-BFGS).

    MLlib scales this solver's penalty by ``sum(weight * p * (1 - p))``, which changes with the
    model. A padding row keeps that sum nearly constant: its features are all 0, so it does not
    affect the fit and its p is always 1/2, and its weight dominates that of all other rows.
    """
    padding_weight = _PADDING_WEIGHT_FACTOR * total_weight
    padding_df = weighted_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0.5).alias("label"),
        array_to_vector(F.array_repeat(F.lit(0.0), num_features + 1)).alias("features"),
        F.lit(padding_weight).alias("weight"),
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        fitIntercept=False,
        regParam=4 / (c * padding_weight),
        maxIter=max_iter,
        tol=1e-5,
    ).fit(weighted_df.unionByName(padding_df))
    *weights, constant_coef = model.coefficients.toArray().tolist()
    scored_df = model.transform(weighted_df).withColumnRenamed("prediction", "p")
    return _SolverResult(constant_coef * _INTERCEPT_FEATURE, tuple(weights), scored_df)


def _fit_by_lbfgs(
    weighted_df: DataFrame,
    num_features: int,
    c: float,
    total_weight: float,
    max_iter: int,
) -> _SolverResult:
    slicer = VectorSlicer(
        inputCol="features", outputCol="inputs", indices=range(num_features)
    )
    train_df = slicer.transform(weighted_df)
    model = LogisticRegression(
        featuresCol="inputs",
        weightCol="weight",
        regParam=1 / (c * total_weight),
        standardization=False,
        maxIter=max_iter,
        tol=1e-10,
    ).fit(train_df)
    scored_df = model.transform(train_df).withColumn(
        "p", vector_to_array(F.col("probability"))[1]
    )
    return _SolverResult(
        model.intercept, tuple(model.coefficients.toArray().tolist()), scored_df
    )
