"""Constants and helpers shared by the query modules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.times import elapsed_days
from wardline.operators.model import RiskModel
from wardline.sources.model_store import model_in_service
from wardline.sources.tables import read_table

# Default query dates, fixed so that results are reproducible.
AGE_ON = date(2026, 1, 1)
CUTOFF = "202509"
YEAR_END = "202512"

_SHIFTED_COLUMN_NAMES = {"start_time": "shifted_start", "stop_time": "shifted_stop"}


def load_serving_model(spark: SparkSession, data_dir: str) -> RiskModel:
    """Load the serving model: the highest registered version in ``data_dir``."""
    return model_in_service(read_table(spark, data_dir, "registered_models"))


def with_shifted_interval(masked_encounters: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, the shifted timestamps and ``duration_days`` from masked encounters."""
    duration = elapsed_days("shifted_start", "shifted_stop").alias("duration_days")
    return masked_encounters.withColumnsRenamed(_SHIFTED_COLUMN_NAMES).select(
        *columns, "shifted_start", "shifted_stop", duration
    )
