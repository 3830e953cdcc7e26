"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import quoted
from wardline.schemas import ARRIVAL_ORDER


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Null keys are treated as equal.

    Uses an aggregation, so duplicates are reduced map-side before the shuffle. Select the
    columns you need beforehand. ``count_as`` adds a column with the input row count per key.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    counts = [F.count("*").alias(count_as)] if count_as else []
    output_cols = [
        quoted(name) if name in keys else f"_first.{quoted(name)}"
        for name in df.columns
    ]
    return (
        df.groupBy(*keys)
        .agg(first_row, *counts)
        .select(*output_cols, *([count_as] if count_as else []))
    )


def deduplicate_patients(
    patients: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the keys and ``columns`` (default: all) of each patient's first delivered record.

    Records with a null key are dropped. If the arrival order is unavailable, a hash of the row's
    values breaks ties so that the result is still deterministic.
    """
    arrival_cols = [name for name in ARRIVAL_ORDER if name in patients.columns]
    output_cols = patients.columns if columns is None else [*keys, *columns]
    required_cols = [
        quoted(name) for name in dict.fromkeys([*output_cols, *arrival_cols])
    ]
    order_by = (
        arrival_cols
        if "row_no" in arrival_cols
        else [*arrival_cols, F.xxhash64(*required_cols)]
    )
    valid_df = patients.dropna(subset=list(keys)).select(*required_cols)
    return keep_first(valid_df, keys, order_by).select(*map(quoted, output_cols))
