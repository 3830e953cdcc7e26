"""Window calculations over groups that may be too large for one task.

Each group is split into contiguous chunks in sort order. Window functions run within each chunk,
and the window across the whole group processes only one summary row per chunk.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.runtime import materialize

CHUNK_COL = "_chunk"


def range_chunks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``rows`` by ``order`` into similar-sized chunks identified by ``CHUNK_COL``.

    The result is materialised because Spark resamples the range boundaries on every evaluation.
    The column is omitted if the rows end up in a single partition.
    """
    chunked_df = materialize(
        rows.repartitionByRange(*order).withColumn(CHUNK_COL, F.spark_partition_id())
    )
    return (
        chunked_df
        if chunked_df.rdd.getNumPartitions() > 1
        else chunked_df.drop(CHUNK_COL)
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, each up to and including the current row.

    ``CHUNK_COL`` must be non-decreasing when ``rows`` is sorted by ``order``. It may be null for
    all rows of a key that is too small to need chunking, or absent if no key needs chunking.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_exprs = {name: F.sum(value) for name, value in sums.items()}
    agg_exprs |= {name: F.max(value) for name, value in maxima.items()}

    def build_running_exprs(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {name: agg_expr.over(window) for name, agg_expr in agg_exprs.items()}

    if CHUNK_COL not in rows.columns:
        return rows.withColumns(build_running_exprs(*keys)).fillna(0, list(sums))
    # Struct fields compare null-safely, so the window and the join can share one shuffle.
    rows = rows.withColumn("_part", F.struct(*keys, CHUNK_COL))

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(CHUNK_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals_df = (
        rows.filter(F.col(CHUNK_COL).isNotNull())
        .groupBy(*keys, CHUNK_COL)
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
        .select(
            F.struct(*keys, CHUNK_COL).alias("_part"),
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in sums),
                *(F.max(name).over(preceding_window).alias(name) for name in maxima),
            ).alias("_carried"),
        )
    )

    partial_df = rows.withColumns(build_running_exprs("_part"))
    total_exprs = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}") for name in sums
    }
    total_exprs |= {name: F.greatest(name, f"_carried.{name}") for name in maxima}
    result_df = partial_df.join(preceding_totals_df, "_part", "left").withColumns(
        total_exprs
    )
    return result_df.drop("_part", "_carried", CHUNK_COL)


def with_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the next ``value_col`` per key, or null for the key's last row.

    ``CHUNK_COL`` must be present, non-null and non-decreasing when ``rows`` is sorted by ``order``.
    """
    chunk_window = Window.partitionBy(*keys, CHUNK_COL).orderBy(*order)
    partial_df = rows.withColumns(
        {
            output_col: F.lead(value_col).over(chunk_window),
            "_opening": F.first(value_col).over(chunk_window),
            # Null on each chunk's last row, so the next window spans chunks only for those rows.
            "_settled_in": F.lead(CHUNK_COL).over(chunk_window),
        }
    )
    boundary_window = Window.partitionBy(*keys, "_settled_in").orderBy(CHUNK_COL)
    next_chunk_value = F.when(
        F.col("_settled_in").isNull(), F.lead("_opening").over(boundary_window)
    )
    return partial_df.withColumn(
        output_col, next_chunk_value.otherwise(F.col(output_col))
    ).drop("_opening", "_settled_in", CHUNK_COL)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based rank in ``rank_col``.

    The limit is first applied within each input partition, before a key's rows are shuffled to
    one task. Spark does this automatically for small ``n``.
    """

    def filter_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = filter_top_n(
            rows.withColumn(CHUNK_COL, F.spark_partition_id()), *keys, CHUNK_COL
        ).drop(CHUNK_COL)
    return filter_top_n(rows, *keys)
