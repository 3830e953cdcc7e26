"""Ingest deliveries of the four clinical tables into a landing zone partitioned by month."""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import union_by_name
from wardline.functions.months import is_month_name, validate_month
from wardline.operators.dedup import keep_first
from wardline.operators.snapshots import Tables, union_tables
from wardline.runtime import map_concurrently, create_local_df
from wardline.schemas import CLINICAL_TABLES, KEYED_TABLES
from wardline.sources.landing_zone import Delivery, LandingZone, in_deliveries


@dataclass(frozen=True)
class LandingResult:
    """A run's input row counts per table and delivery, and the deliveries it landed."""

    spark: SparkSession
    zone: LandingZone
    received: Mapping[tuple[str, Delivery], int]
    landed: Collection[Delivery]

    def status(self, delivery: Delivery) -> str:
        if not is_month_name(delivery.month):
            return "refused"
        return "landed" if delivery in self.landed else "replaced"

    def receipt(self) -> DataFrame:
        """Return the status and the received and stored row counts per table and delivery."""
        received_df = create_local_df(
            self.spark,
            [
                (table, *delivery, self.status(delivery), n)
                for (table, delivery), n in self.received.items()
            ],
            "table_name string, drop_month string, batch_no int, "
            "status string, rows_received bigint",
        )
        if not self.landed:
            return received_df.withColumn("rows_stored", F.lit(0).cast("bigint"))
        join_keys = ["table_name", "drop_month", "batch_no"]
        stored_counts_df = self.zone.row_counts(
            {delivery.month for delivery in self.landed}
        )
        return received_df.join(stored_counts_df, join_keys, "left").fillna(
            0, ["rows_stored"]
        )


def land_month(
    tables: Tables,
    month: str,
    root: str,
    *,
    overwrite: bool = False,
    append: bool = False,
    batch_no: int | None = None,
    compress: bool = False,
) -> LandingResult:
    """Land one delivery in the ``month`` partition; see ``land_deliveries`` for the write modes.

    In append mode, ``batch_no`` defaults to the month's last complete batch plus one, so retrying
    an interrupted run reuses the same number. Rows without a ``row_no`` are ranked in read order.
    """
    validate_month(month)
    _check_arguments(tables, overwrite, append)
    if batch_no is None:
        complete_batches = LandingZone(
            tables["patients"].sparkSession, root
        ).complete_batches(month)
        batch_no = max(complete_batches, default=0) + 1 if append else 1

    def add_delivery_metadata(table: str) -> DataFrame:
        df = tables[table]
        if table in KEYED_TABLES and "row_no" not in df.columns:
            df = df.withColumn("row_no", F.monotonically_increasing_id())
        return df.withColumns({"drop_month": F.lit(month), "batch_no": F.lit(batch_no)})

    tagged_tables = {table: add_delivery_metadata(table) for table in CLINICAL_TABLES}
    announced = {Delivery(month, batch_no)}
    return _land(tagged_tables, root, overwrite, append, compress, announced)


def land_deliveries(
    tables: Tables,
    root: str,
    *,
    overwrite: bool = False,
    append: bool = False,
    compress: bool = False,
) -> LandingResult:
    """Land any number of deliveries, keyed by ``drop_month`` and ``batch_no``, in one pass.

    The result is equivalent to landing them sequentially in batch order:

    - ``overwrite``: keep only the latest delivery for each month.
    - ``append``: add rows. Once a month has multiple deliveries, patients and encounters are
      deduplicated by ID, keeping the first row, so existing rows take precedence.
    - neither: same as ``overwrite``, but raise if a month already contains all four tables.

    Deliveries with an invalid month name are rejected. Other months are left unchanged.
    With ``compress``, the files are written as ``.csv.gz``.
    """
    _check_arguments(tables, overwrite, append)
    return _land(tables, root, overwrite, append, compress, announced=set())


def _check_arguments(tables: Tables, overwrite: bool, append: bool) -> None:
    if overwrite and append:
        raise ValueError("Choose overwrite or append, not both")
    if missing_tables := [table for table in CLINICAL_TABLES if table not in tables]:
        raise ValueError(f"The delivery lacks {', '.join(missing_tables)}")


def _land(
    tables: Tables,
    root: str,
    overwrite: bool,
    append: bool,
    compress: bool,
    announced: set[Delivery],
) -> LandingResult:
    """Land the non-empty deliveries, plus those in ``announced`` even if they are empty."""
    spark = tables["patients"].sparkSession
    zone = LandingZone(spark, root, compress)
    keys_df = union_tables(tables, "drop_month", "batch_no")
    row_counts = {
        (table, Delivery(month, batch_no)): count
        for table, month, batch_no, count in keys_df.groupBy(*keys_df.columns)
        .count()
        .collect()
    }
    incoming = announced | {
        delivery for _, delivery in row_counts if is_month_name(delivery.month)
    }
    if not append:
        incoming = _latest_delivery_per_month(incoming)
    if not append and not overwrite:
        if conflicts := sorted(
            month for month, _ in incoming if zone.complete_batches(month)
        ):
            raise FileExistsError(
                f"{', '.join(conflicts)} is complete: choose overwrite or append"
            )

    def land_table(table: str) -> None:
        zone.finish_rewrites(table)
        (_append if append else _overwrite)(zone, table, tables[table], incoming)
        non_empty = {
            delivery
            for delivery in zone.deliveries(table)
            if (table, delivery) in row_counts
        }
        for delivery in incoming - non_empty:
            zone.write_header(table, delivery, tables[table])

    map_concurrently(land_table, CLINICAL_TABLES)
    return LandingResult(spark, zone, row_counts, incoming)


def _overwrite(
    zone: LandingZone, table: str, rows: DataFrame, incoming: set[Delivery]
) -> None:
    stale_months = {month for month, _ in set(zone.deliveries(table)) - incoming}
    replacements = {delivery for delivery in incoming if delivery.month in stale_months}
    for delivery in replacements:
        zone.replace_month(
            table, delivery.month, rows.filter(in_deliveries([delivery]))
        )
    if remaining := incoming - replacements:
        zone.write(
            table,
            _repartition_by_delivery(rows.filter(in_deliveries(remaining)), remaining),
        )


def _append(
    zone: LandingZone, table: str, rows: DataFrame, incoming: set[Delivery]
) -> None:
    months = {month for month, _ in incoming}
    rows = rows.filter(F.col("drop_month").isin(sorted(months)))
    if table not in KEYED_TABLES or "id" not in rows.columns:
        zone.write(table, _repartition_by_delivery(rows, incoming))
        return

    existing = {
        delivery for delivery in zone.deliveries(table) if delivery.month in months
    }
    retained = existing - incoming
    # A month's only delivery is stored as is, so deduplicate it when a second one arrives.
    if sole_deliveries := retained & _sole_deliveries_in_month(existing):
        zone.rewrite(
            table, _deduplicate_by_id(_with_id(zone.read(table, sole_deliveries)))
        )

    skip_dedup = F.col("drop_month").isin(
        [month for month, _ in _sole_deliveries_in_month(existing | incoming)]
    )
    deduped_df = _deduplicate_by_id(rows.filter(~skip_dedup))
    if retained:
        existing_ids_df = (
            _with_id(zone.read(table, retained)).select("drop_month", "id").distinct()
        )
        join_condition = [
            deduped_df[name].eqNullSafe(existing_ids_df[name])
            for name in existing_ids_df.columns
        ]
        deduped_df = deduped_df.join(existing_ids_df, join_condition, "left_anti")
    zone.write(
        table,
        _repartition_by_delivery(
            union_by_name([rows.filter(skip_dedup), deduped_df]), incoming
        ),
    )


def _repartition_by_delivery(rows: DataFrame, deliveries: set[Delivery]) -> DataFrame:
    """Rebalance by delivery into similarly sized partitions to avoid small files.

    Otherwise, every task could write one file per delivery.
    """
    return (
        rows.hint("rebalance", "drop_month", "batch_no")
        if len(deliveries) > 1
        else rows
    )


def _latest_delivery_per_month(deliveries: set[Delivery]) -> set[Delivery]:
    return set({delivery.month: delivery for delivery in sorted(deliveries)}.values())


def _sole_deliveries_in_month(deliveries: set[Delivery]) -> set[Delivery]:
    counts_by_month = Counter(month for month, _ in deliveries)
    return {delivery for delivery in deliveries if counts_by_month[delivery.month] == 1}


def _with_id(existing_df: DataFrame) -> DataFrame:
    if "id" not in existing_df.columns:
        raise ValueError(
            "Cannot merge by id into a month whose stored rows have no id column"
        )
    return existing_df


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["drop_month", "id"], ["batch_no", "row_no"])
