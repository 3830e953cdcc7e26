"""Tests comparing metrics with hand-computed values and estimates with exact results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import roc_auc
from tests.support import assert_same_rows, collect_rows
from wardline.operators import metrics
from wardline.operators.delivery_audits import estimate_coverage
from wardline.plans import deliveries
from wardline.plans.common_sql import IS_VALID_MONTH
from wardline.runtime import create_local_df
from wardline.sources.tables import read_table

SCORES = [
    (0.9, 1),
    (0.8, 0),
    (0.5, 1),
    (0.5, 0),
    (0.3, 1),
    (0.2, 0),
    (0.1, 0),
    (0.05, 0),
]

parametrize_data_dirs = pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])


def make_scores(spark, rows):
    return create_local_df(spark, rows, "probability double, label int")


def test_classification_metrics_with_tie_at_threshold(spark):
    result = metrics.compute_classification_metrics(
        make_scores(spark, SCORES), "label"
    ).first()
    assert (result.tp, result.fp, result.fn, result.tn) == (2, 2, 1, 3)
    assert (result.accuracy, result.f1) == pytest.approx((5 / 8, 4 / 7))
    assert (result.roc_auc, result.pr_auc) == pytest.approx((23 / 30, 0.7))


@pytest.mark.parametrize("label", [0, 1])
def test_auc_is_null_for_single_class(spark, label):
    scores_df = make_scores(spark, [(0.1, label), (0.2, label)])
    result = metrics.compute_classification_metrics(scores_df, "label").first()
    assert (result.roc_auc, result.pr_auc, result.f1) == (None, None, 0)
    confusion_counts = collect_rows(
        metrics.compute_confusion_counts(scores_df, "label")
    )
    assert len(confusion_counts) == 4 and (label, 0, 2) in confusion_counts


def test_classifies_scores_at_and_just_below_threshold(spark):
    at_threshold = [(percent / 100, 1) for percent in range(101)]
    below_threshold = [
        (float(np.nextafter(percent / 100, 0)), 0) for percent in range(101)
    ]
    curve_df = metrics.compute_threshold_curve(
        make_scores(spark, at_threshold + below_threshold), "label"
    )
    expected = [(percent, 101 - percent, 100 - percent) for percent in range(1, 100)]
    assert collect_rows(curve_df.select("threshold_pct", "tp", "fp")) == expected


def test_auc_bounds_stay_tight_when_scores_share_one_bin(spark):
    rng = random.Random(8)
    rows = [
        (model_id, 0.3 + width * (rng.random() + label / 3), label)
        for model_id, width in enumerate([0.0, 1e-9, 0.5])
        for label in rng.choices([0, 1], k=500)
    ]
    scores_df = create_local_df(spark, rows, "model int, probability double, label int")
    for estimate in metrics.estimate_roc_auc(scores_df, "label", "model").collect():
        _, scores, labels = zip(*(row for row in rows if row[0] == estimate.model))
        assert (
            estimate.auc_low - 1e-9
            <= roc_auc(labels, scores)
            <= estimate.auc_high + 1e-9
        )
        assert estimate.auc_high - estimate.auc_low <= 0.01


def test_high_cardinality_coverage_estimate_is_accurate_and_ignores_duplicates(spark):
    df = spark.range(600_000).selectExpr(
        "string(202501 + id % 2) AS drop_month",
        "string(id div 4) AS patient",
        "string(id) AS id",
    )
    coverage_df = estimate_coverage({"encounters": df}).drop("row_count")
    duplicated_df = df.union(df.filter(F.col("id").endswith("7"))).repartition(3)
    assert_same_rows(
        estimate_coverage({"encounters": duplicated_df}).drop("row_count"), coverage_df
    )
    estimates = [count for row in collect_rows(coverage_df) for count in row[2:]]
    assert estimates == pytest.approx([150_000, 300_000, 150_000, 600_000], rel=0.03)
