"""General helpers for building column expressions."""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_column(col: Column | str) -> Column:
    """Convert an unquoted column name to a Column, or return a Column unchanged."""
    return F.col(quoted(col)) if isinstance(col, str) else col


def literal(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in ascending order."""
    names = [F.when(conditions[name], name) for name in sorted(conditions)]
    return F.array_compact(F.array(*names))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. It cannot inline
    generator output, so the values are wrapped in a single-row generator.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
