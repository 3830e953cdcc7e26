"""Point-in-time snapshots of delivered tables at a cutoff month."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.functions.months import is_month, validate_month
from wardline.runtime import map_concurrently

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Snapshot:
    """Tables keyed by name, filtered to the inclusive cutoff month ``as_of``."""

    as_of: str
    tables: Tables


def union_tables(tables: Tables, *columns: str) -> DataFrame:
    """Union ``columns`` (default: all) across tables, tagging each row with its ``table_name``."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), *(columns or ["*"]))
        for name, df in tables.items()
    )


def filter_as_of(tables: Tables, as_of: str | None = None) -> dict[str, DataFrame]:
    """Keep rows with a valid ``drop_month``, up to and including ``as_of`` if given."""
    predicate = is_month("drop_month")
    if as_of is not None:
        predicate = (F.col("drop_month") <= validate_month(as_of)) & predicate
    return {name: df.filter(predicate) for name, df in tables.items()}


def list_delivered_months(tables: Tables) -> list[str]:
    """Return the months in which any table has rows, in ascending order."""
    months = union_by_name(
        df.select("drop_month") for df in filter_as_of(tables).values()
    ).distinct()
    return sorted(row.drop_month for row in months.collect())


def take_snapshot(
    tables: Tables, as_of: str | None = None, complete: bool = False
) -> Snapshot:
    """Snapshot the tables at ``as_of``. Defaults to the latest month, which requires a scan.

    Raises ``ValueError`` if all tables are empty at the cutoff or, with ``complete``, if any is.
    """
    if as_of is None:
        as_of = max(list_delivered_months(tables), default=None)
        if as_of is None:
            raise ValueError("No delivered month was found")
    filtered = filter_as_of(tables, as_of)
    is_empty = map_concurrently(lambda name: filtered[name].isEmpty(), filtered)
    if all(is_empty.values()):
        raise ValueError(f"No delivered month lies within the cutoff {as_of}")
    if complete and (empty_tables := [name for name in filtered if is_empty[name]]):
        raise ValueError(
            f"No rows of {', '.join(empty_tables)} lie within the cutoff {as_of}"
        )
    return Snapshot(as_of, filtered)
