"""Standalone preprocessing steps for the labelled training cohort.

Steps fitted on the cohort save their parameters as JSON in ``out_dir``, so that the same
transformation can be applied to other data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import fitting
from wardline.operators.encoding import (
    Encoding,
    impute_categorical,
    impute_numeric,
    compute_modes,
)
from wardline.operators.quantiles import estimate_quantiles, profile_columns
from wardline.operators.splitting import with_split
from wardline.runtime import new_run_dir, create_local_df
from wardline.schemas import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS
from wardline.sources.storage import Storage
from wardline.sources.tables import read_table, read_tables


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split the cohort into training and test sets of exact size, stratified by label."""
    cohort = read_table(spark, data_dir, "training_cohort").select("row_no", LABEL)
    return with_split(cohort, LABEL, "row_no", seed=seed)


def impute_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric inputs with each column's exact median."""
    cohort = read_table(spark, data_dir, "training_cohort")
    profiles = profile_columns(cohort, NUMERIC_INPUTS)
    medians = {name: profile.median for name, profile in profiles.items()}
    _save_fitted_params(spark, out_dir, "medians", medians)
    imputed_columns = [
        impute_numeric(name, median).alias(name) for name, median in medians.items()
    ]
    return cohort.select("row_no", *imputed_columns)


def impute_mode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing categorical inputs with each column's mode."""
    cohort = read_table(spark, data_dir, "training_cohort")
    modes = compute_modes(cohort, CATEGORICAL_INPUTS)
    _save_fitted_params(spark, out_dir, "modes", modes)
    imputed_columns = [
        impute_categorical(name, mode).alias(name) for name, mode in modes.items()
    ]
    return cohort.select("row_no", *imputed_columns)


def standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute numeric inputs, then scale to zero mean and unit population standard deviation."""
    cohort = read_table(spark, data_dir, "training_cohort")
    encoding = Encoding.fit(cohort, numeric=NUMERIC_INPUTS)
    _save_fitted_params(spark, out_dir, "encoding", encoding.to_dict())
    columns = dict.fromkeys(NUMERIC_INPUTS, F.lit(None).cast("double"))
    columns |= {scaler.feature: scaler.scaled() for scaler in encoding.numeric}
    return cohort.withColumns(columns).select("row_no", *NUMERIC_INPUTS)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoding on the cohort and apply it to the patients table."""
    cohort, patients = read_tables(
        spark, data_dir, ["training_cohort", "patients"]
    ).values()
    encoding = Encoding.fit(cohort, categorical=CATEGORICAL_INPUTS)
    return patients.select(
        "row_no",
        F.lit(len(encoding.terms)).alias("slot_count"),
        encoding.hot_slots().alias("hot_slots"),
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix in long format: scaled numerics, then non-zero one-hot entries."""
    cohort = read_table(spark, data_dir, "training_cohort")
    encoding = Encoding.fit(cohort, NUMERIC_INPUTS, CATEGORICAL_INPUTS)
    return cohort.select("row_no", F.inline(encoding.entries()))


def class_weights(
    spark: SparkSession, data_dir: str, class_weight: fitting.ClassWeight = "balanced"
) -> DataFrame:
    """Compute class weights; balanced weights offset the rarity of readmissions in training."""
    counts = fitting.label_counts(read_table(spark, data_dir, "training_cohort"), LABEL)
    weights = fitting.compute_class_weights(counts, class_weight)
    rows = [(label, count, weights[label]) for label, count in counts.items()]
    return create_local_df(spark, rows, f"{LABEL} int, row_count bigint, weight double")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each numeric input in a single pass."""
    cohort = read_table(spark, data_dir, "training_cohort")
    return estimate_quantiles(cohort, NUMERIC_INPUTS, (1, 25, 50, 75, 99))


def _save_fitted_params(
    spark: SparkSession, out_dir: str | None, name: str, learned: dict
) -> None:
    Storage(spark).write_json(
        f"{out_dir or new_run_dir(spark, name)}/{name}.json", learned
    )
