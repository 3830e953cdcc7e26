"""Binary classification metrics for a ``probability`` column and a 0/1 label.

Ranking metrics are exact and avoid a single-partition sort: rows are first aggregated by distinct
score, then cumulative sums are computed over range-partitioned chunks. All other windows in this
module run over a fixed number of thresholds, bands or bins.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.model import DEFAULT_THRESHOLD
from wardline.operators.ordered import range_chunks, with_running
from wardline.runtime import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

_AUC_BINS = 4096


def confusion_aggregates(
    is_flagged: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates from per-row label counts."""
    cells = product((is_flagged, ~is_flagged), (positives, negatives))
    return [
        F.zeroifnull(F.sum(F.when(condition, count))).alias(name)
        for name, (condition, count) in zip(CONFUSION_COLUMNS, cells)
    ]


def accuracy() -> Column:
    """Compute accuracy from the confusion matrix columns, or null if there are no rows."""
    return F.expr("try_divide(tp + tn, tp + fp + fn + tn)")


def f1_score() -> Column:
    """Compute the positive-class F1 score from the confusion matrix columns, or 0 if undefined."""
    return F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)")


def compute_classification_metrics(
    scored_df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix and classification metrics for each group.

    The metrics are ``row_count``, ``accuracy``, ``f1``, ``roc_auc`` and ``pr_auc``. Tied scores get
    half credit in ROC AUC. ``pr_auc`` is non-interpolated average precision. Both AUCs are null
    unless both classes are present.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_desc = F.desc("probability")
    score_counts_df = scored_df.groupBy(*group_cols, "probability").agg(
        *_label_count_aggregates(label_col)
    )
    ranked_df = with_running(
        range_chunks(score_counts_df, [*group_cols, score_desc]),
        group_cols,
        [score_desc],
        sums={"positives_so_far": positives, "rows_so_far": positives + negatives},
    )

    cumulative_positives = F.col("positives_so_far")
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    roc_auc = F.sum(negatives * (cumulative_positives - positives / 2)) / F.nullifzero(
        pair_count
    )
    precision = cumulative_positives / F.col("rows_so_far")
    pr_auc = F.sum(positives * precision) / F.when(pair_count > 0, F.sum(positives))
    return (
        ranked_df.groupBy(*group_cols)
        .agg(
            *confusion_aggregates(
                F.col("probability") >= threshold, positives, negatives
            ),
            roc_auc.alias("roc_auc"),
            pr_auc.alias("pr_auc"),
        )
        .withColumns(
            {
                "row_count": F.expr("tp + fp + fn + tn"),
                "accuracy": accuracy(),
                "f1": f1_score(),
            }
        )
    )


def compute_subgroup_metrics(
    scored_df: DataFrame,
    label_col: str,
    features: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute metrics per ``feature`` and ``category``, treating null as its own category."""
    group_cols = ["feature", "category"]
    unpivoted_df = scored_df.unpivot(
        [label_col, "probability"], list(features), *group_cols
    )
    return compute_classification_metrics(
        unpivoted_df, label_col, group_cols, threshold
    ).selectExpr(
        *group_cols,
        "row_count",
        "tp + fn AS positives",
        "(tp + fp) / row_count AS flagged_share",
        "accuracy",
        "try_divide(tp, tp + fn) AS recall",
        "f1",
        "roc_auc",
    )


def compute_confusion_counts(
    scored_df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each group's ``row_count`` for all four ``actual``/``predicted`` combinations."""
    is_positive = F.col(label_col).cast("bigint")
    agg_exprs = confusion_aggregates(
        F.col("probability") >= threshold, is_positive, 1 - is_positive
    )
    stack_expr = "stack(4, 1, 1, tp, 0, 1, fp, 1, 0, fn, 0, 0, tn) AS (actual, predicted, row_count)"
    return (
        scored_df.groupBy(*group_cols)
        .agg(*agg_exprs)
        .selectExpr(*group_cols, stack_expr)
    )


def compute_threshold_curve(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute confusion counts, ``ppv``, ``recall``, ``fpr`` and ``f1`` at thresholds 1% to 99%."""
    nearest_pct = F.rint(F.col("probability") * 100).cast("int")
    # Multiplying by 100 can round a score across a threshold, so compare with it directly.
    threshold_pct = nearest_pct - (F.col("probability") < nearest_pct / 100).cast("int")
    thresholds_df = scored_df.sparkSession.range(1, 100, numPartitions=1).select(
        F.col("id").cast("int").alias("threshold_pct")
    )
    counts_df = (
        scored_df.select(threshold_pct.alias("threshold_pct"), label_col)
        .unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(*_label_count_aggregates(label_col))
    )
    threshold_window = Window.orderBy("threshold_pct")
    flagged_window = threshold_window.rowsBetween(0, Window.unboundedFollowing)
    unflagged_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    cells = product((flagged_window, unflagged_window), ("positives", "negatives"))
    confusion_exprs = [
        F.zeroifnull(F.sum(count_col).over(window)).alias(name)
        for name, (window, count_col) in zip(CONFUSION_COLUMNS, cells)
    ]
    return (
        counts_df.select("threshold_pct", *confusion_exprs)
        .filter(F.col("threshold_pct").between(1, 99))
        .withColumns(
            {
                "ppv": F.expr("try_divide(tp, tp + fp)"),
                "recall": F.expr("try_divide(tp, tp + fn)"),
                "fpr": F.expr("try_divide(fp, fp + tn)"),
                "f1": f1_score(),
            }
        )
    )


def compute_risk_bands(
    scored_df: DataFrame, label_col: str, tie_breaker: str, bands: int = 10
) -> DataFrame:
    """Compute calibration and cumulative gains for equal-sized risk bands.

    Rows are assigned to bands by exact rank, highest risk first.
    """
    order = [F.desc("probability"), tie_breaker]
    chunked_df = range_chunks(
        scored_df.select("probability", tie_breaker, label_col), order
    )
    total_rows = chunked_df.select(F.count("*")).scalar()
    ranked_df = with_running(chunked_df, [], order, sums={"rank": F.lit(1)})
    band = F.call_function("div", bands * (F.col("rank") - 1), total_rows) + 1

    cumulative_window = Window.orderBy("band")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.sum("positives")
    return (
        ranked_df.withColumn("band", band.cast("int"))
        .groupBy("band")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.avg(label_col).alias("observed_rate"),
            F.avg("probability").alias("mean_probability"),
            F.min("probability").alias("min_probability"),
        )
        .withColumn(
            "captured_share",
            F.try_divide(
                positives.over(cumulative_window), positives.over(total_window)
            ),
        )
    )


def estimate_roc_auc(
    scored_df: DataFrame, label_col: str, group_col: str, max_width: float = 0.01
) -> DataFrame:
    """Return each group's ``auc_estimate`` with guaranteed bounds at most ``max_width`` apart.

    Scores are counted in fixed-width bins in one pass. The only error comes from pairs that share
    a bin containing different scores. Groups whose bounds are too wide fall back to the exact AUC.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    bins_df = scored_df.groupBy(
        group_col, F.floor(F.col("probability") * _AUC_BINS).alias("bin")
    ).agg(
        *_label_count_aggregates(label_col),
        (F.min("probability") < F.max("probability")).alias("is_mixed"),
    )
    cumulative_window = Window.partitionBy(group_col).orderBy(F.desc("bin"))
    pair_count = F.nullifzero(F.sum(positives).cast("double") * F.sum(negatives))
    max_bin_error = F.when(F.col("is_mixed"), positives / 2 * negatives).otherwise(0)
    estimates_df = materialize(
        bins_df.withColumn(
            "outranked_by", F.sum(positives).over(cumulative_window) - positives / 2
        )
        .groupBy(group_col)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            (F.sum(negatives * F.col("outranked_by")) / pair_count).alias(
                "auc_estimate"
            ),
            (F.sum(max_bin_error) / pair_count).alias("margin"),
        )
    )

    estimate = F.col("auc_estimate")
    margin = F.col("margin")
    fallback_groups_df = estimates_df.filter(2 * margin > max_width).select(group_col)
    if not fallback_groups_df.isEmpty():
        exact_df = compute_classification_metrics(
            scored_df.join(fallback_groups_df, group_col, "left_semi"),
            label_col,
            [group_col],
        )
        estimates_df = estimates_df.join(
            exact_df.select(group_col, "roc_auc"), group_col, "left"
        )
        estimate = F.coalesce("roc_auc", estimate)
        margin = F.when(F.col("roc_auc").isNull(), margin).otherwise(0)
    return estimates_df.select(
        group_col,
        "positives",
        "negatives",
        estimate.alias("auc_estimate"),
        F.when(estimate < margin, 0).otherwise(estimate - margin).alias("auc_low"),
        F.when(estimate + margin > 1, 1).otherwise(estimate + margin).alias("auc_high"),
    )


def _label_count_aggregates(label_col: str) -> list[Column]:
    return [
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    ]
