"""Track the deliveries ingested into a table so that no late-arriving batch is missed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.snapshots import Tables, filter_as_of, union_tables
from wardline.sources.landing_zone import Delivery, in_deliveries
from wardline.sources.storage import Storage

# (table name, month, batch number)
BatchKey = tuple[str, str, int]


@dataclass(frozen=True)
class IngestionStep:
    """A step's input: its ``new`` rows, and all rows ingested ``so_far``, including new ones."""

    number: int
    cutoff: str
    previous_cutoff: str | None
    new: Tables
    so_far: Tables


class IncrementalIngestion:
    """Ingests previously unprocessed (month, batch) pairs in numbered steps.

    A batch must be complete when first seen. A table without ``batch_no`` has one batch per month.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._folder = folder

    def cutoffs(self) -> list[str]:
        """Return the cutoff month of each completed step, in order."""
        return [
            path[-6:] for path in self._storage.find(self._folder, "_finished/*-??????")
        ]

    def take_in(
        self, tables: Tables, as_of: str, process: Callable[[IngestionStep], None]
    ) -> None:
        """Pass all new batches up to month ``as_of`` to ``process``, which must be idempotent.

        An interrupted step is retried first, with its original set of batches.
        """
        tables = filter_as_of(tables)
        batch_keys_df = union_tables(
            filter_as_of(_ensure_batch_no(tables), as_of), "drop_month", "batch_no"
        )
        delivered = set(map(tuple, batch_keys_df.distinct().collect()))
        while True:
            completed_cutoffs = self.cutoffs()
            step_no, previous_cutoff = len(completed_cutoffs), max(
                completed_cutoffs, default=None
            )
            ingested = {
                key for step in range(step_no) for key in self._planned(step)[1]
            }
            if not self._storage.exists(f"{self._folder}/_started/{step_no}"):
                if (
                    delivered <= ingested
                    and completed_cutoffs
                    and as_of <= previous_cutoff
                ):
                    return
                self._plan(
                    step_no, max([as_of, *completed_cutoffs]), delivered - ingested
                )
            cutoff, pending = self._planned(step_no)
            process(
                IngestionStep(
                    step_no,
                    cutoff,
                    previous_cutoff,
                    _filter_by_batches(tables, pending),
                    _filter_by_batches(tables, ingested | pending),
                )
            )
            self._storage.make_folder(
                f"{self._folder}/_finished/{step_no:06d}-{cutoff}"
            )

    def _plan(self, step_no: int, cutoff: str, batch_keys: set[BatchKey]) -> None:
        self._storage.write_json(
            f"{self._folder}/_steps/{step_no}.json", [cutoff, sorted(batch_keys)]
        )
        self._storage.make_folder(f"{self._folder}/_started/{step_no}")

    def _planned(self, step_no: int) -> tuple[str, set[BatchKey]]:
        cutoff, batch_keys = self._storage.read_json(
            f"{self._folder}/_steps/{step_no}.json"
        )
        return cutoff, set(map(tuple, batch_keys))


def _ensure_batch_no(tables: Tables) -> dict[str, DataFrame]:
    return {
        name: df if "batch_no" in df.columns else df.withColumn("batch_no", F.lit(1))
        for name, df in tables.items()
    }


def _filter_by_batches(
    tables: Tables, batch_keys: set[BatchKey]
) -> dict[str, DataFrame]:
    filtered_tables = {}
    for name, df in _ensure_batch_no(tables).items():
        deliveries = (
            Delivery(month, batch_no)
            for table, month, batch_no in batch_keys
            if table == name
        )
        df = df.filter(in_deliveries(deliveries))
        filtered_tables[name] = (
            df if "batch_no" in tables[name].columns else df.drop("batch_no")
        )
    return filtered_tables
