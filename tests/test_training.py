"""Tests for data splitting, model fitting and run tracking against brute-force references."""

import json
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import ReferenceModel, average_precision, roc_auc
from tests.support import assert_same_rows, collect_rows, run_sql
from wardline.jobs.training import FitSettings, RunTable, SplitSettings, train
from wardline.operators import fitting
from wardline.operators.encoding import Encoding
from wardline.operators.fitting import TrainingSet, compute_class_weights
from wardline.operators.splitting import with_folds, with_split
from wardline.plans import common_sql, evaluation, preparation, training
from wardline.runtime import create_local_df
from wardline.schemas import LABEL, MODEL_INPUTS
from wardline.session import temporary_defaults
from wardline.sources.model_store import (
    ModelRegistry,
    load_all_models,
    load_model,
    model_in_service,
)
from wardline.sources.tables import read_table


def make_labelled_rows(spark, *counts):
    labels = [label for label, count in enumerate(counts) for _ in range(count)]
    return create_local_df(spark, enumerate(labels), f"row_no bigint, {LABEL} int")


def assert_optimal(model, reference):
    actual_loss = reference.objective(np.array([model.intercept, *model.weights]))
    assert actual_loss == pytest.approx(reference.objective(reference.beta), rel=1e-5)


@pytest.mark.parametrize("counts", [(2, 2), (13, 2), (901, 100), (20_000, 3_001)])
def test_stratified_split_has_exact_sizes_per_class(spark, counts):
    test_df = with_split(make_labelled_rows(spark, *counts), LABEL, "row_no").where(
        "split_name = 'test'"
    )
    test_counts = Counter(row[LABEL] for row in test_df.collect())
    expected_size = -(-sum(counts) // 5)
    assert test_counts.total() == expected_size
    assert all(
        abs(test_counts[y] - expected_size * n / sum(counts)) < 1
        for y, n in enumerate(counts)
    )


def test_split_depends_on_seed_but_not_partitioning(spark, sample_dir):
    split_df = preparation.stratified_split(spark, sample_dir)
    repartitioned_df = split_df.drop("split_name").repartition(5, "row_no")
    assert_same_rows(with_split(repartitioned_df, LABEL, "row_no"), split_df)
    assert collect_rows(
        preparation.stratified_split(spark, sample_dir, seed=7)
    ) != collect_rows(split_df)
    is_test = [name == "test" for _, _, name in collect_rows(split_df)]
    assert all(0.13 < quarter.mean() < 0.27 for quarter in np.array_split(is_test, 4))


def test_split_stratifies_only_binary_labels(spark):
    with pytest.raises(ValueError, match="at least two rows"):
        with_split(make_labelled_rows(spark, 9, 1), LABEL, "row_no")
    for counts in [(11,), (9, 1, 1)]:
        split_df = with_split(make_labelled_rows(spark, *counts), LABEL, "row_no")
        assert split_df.where("split_name = 'test'").count() == 3


def test_split_rejects_non_unique_key(spark):
    with pytest.raises(ValueError, match="unique"):
        with_split(
            make_labelled_rows(spark, 10, 10).withColumn("row_no", F.lit(1)),
            LABEL,
            "row_no",
        )


def test_fold_sizes_differ_by_at_most_one_per_label(spark):
    folds_df = with_folds(make_labelled_rows(spark, 1003, 3), LABEL, "row_no")
    sizes = Counter((row[LABEL], row.fold) for row in folds_df.collect())
    assert sorted(sizes[0, fold] for fold in range(5)) == [200, 200, 201, 201, 201]
    assert sorted(sizes[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


def test_class_weights_support_balanced_none_and_explicit_values():
    counts = {0: 6, 1: 2}
    assert compute_class_weights(counts) == {0: 8 / 12, 1: 2.0}
    assert (
        compute_class_weights(counts, None)
        == compute_class_weights(counts, "none")
        == {0: 1.0, 1: 1.0}
    )
    assert compute_class_weights(counts, {1: 5}) == {0: 1.0, 1: 5.0}
    with pytest.raises(ValueError):
        compute_class_weights(counts, "heavy")


@pytest.mark.parametrize("count", [4, 300])
def test_fit_handles_separable_labels_with_outlier_and_single_category(spark, count):
    rng = random.Random(count)
    rows = [
        (rng.random() + n % 2, rng.random() if n else 1e9, "F", n % 2)
        for n in range(count)
    ]
    schema = f"age_years double, income double, gender string, {LABEL} int"
    cohort_df = create_local_df(spark, rows, schema)
    with TrainingSet(cohort_df, LABEL) as training_set:
        for c in (1.0, 1000.0):
            assert_optimal(training_set.fit(c), ReferenceModel(cohort_df.toPandas(), c))


def test_fit_handles_rare_separable_positives_and_rare_categories(spark):
    rng = random.Random(9)
    labels = [int(n % 500 == 0) for n in range(5000)]
    rows = [
        (rng.gauss(50 * y, 1), str(int(rng.paretovariate(1)) % 60), y) for y in labels
    ]
    cohort_df = create_local_df(
        spark, rows, f"age_years double, state string, {LABEL} int"
    )
    with TrainingSet(cohort_df, LABEL) as training_set:
        for c in (0.01, 10.0):
            assert_optimal(training_set.fit(c), ReferenceModel(cohort_df.toPandas(), c))


def test_high_dimensional_fit_converges_to_optimum(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_NEWTON_SLOTS", 0)
    cohort_df = read_table(spark, tiny_dir, "training_cohort")
    with TrainingSet(cohort_df, LABEL) as training_set:
        assert_optimal(training_set.fit(), ReferenceModel(cohort_df.toPandas()))


@pytest.mark.parametrize("newton_slots", [0, 512])
def test_solvers_raise_on_non_convergence(spark, tiny_dir, monkeypatch, newton_slots):
    monkeypatch.setattr(fitting, "MAX_NEWTON_SLOTS", newton_slots)
    with TrainingSet(
        read_table(spark, tiny_dir, "training_cohort"), LABEL
    ) as training_set:
        with pytest.raises(ValueError, match="No convergence"):
            training_set.fit(max_iter=3)


def test_train_saves_every_model_but_serves_only_converged_models(
    spark, tiny_dir, tmp_path
):
    cohort_df = read_table(spark, tiny_dir, "training_cohort")
    output_dirs = (f"{tmp_path}/model", f"{tmp_path}/runs")
    settings = [
        FitSettings(),
        FitSettings(c=0.1),
        FitSettings(max_iter=2, keep_unconverged=True),
    ]
    runs = [train(cohort_df, *output_dirs, fit=fit) for fit in settings]
    assert load_model(spark, output_dirs[0]) == runs[1].model
    records = RunTable(spark, output_dirs[1]).read().orderBy("finished_at").collect()
    assert [load_model(spark, record.model_dir) for record in records] == [
        r.model for r in runs
    ]
    outcomes = [(record.solver, record.converged) for record in records]
    assert outcomes == [("newton", True), ("newton", True), ("lbfgs", False)]


def test_registered_models_match_saved_models_and_are_evaluated(
    spark, tiny_dir, tmp_path
):
    models_df = training.train_and_register_models(spark, tiny_dir, str(tmp_path))
    existing_df = read_table(spark, tiny_dir, "registered_models")
    *_, last_existing, first_new, second_new = models_df.orderBy(
        "model_version"
    ).collect()
    assert [first_new.model_version, second_new.model_version] == [
        last_existing[0] + 1,
        last_existing[0] + 2,
    ]
    assert collect_rows(models_df.where("in_service").select("run_id")) == [
        (second_new.run_id,)
    ]
    assert first_new.intercept != second_new.intercept

    registry_path = f"{tmp_path}/registered_models.parquet"
    registry = ModelRegistry(spark, registry_path)
    assert (
        registry.register(f"{tmp_path}/model/run-{first_new.run_id}")
        == first_new.model_version
    )
    assert (
        registry.read().subtract(existing_df).count()
        == registry.read().count() - 3
        == 2
    )
    cohort_df = read_table(spark, tiny_dir, "training_cohort")
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert_same_rows(
        model_in_service(registry.read()).score(cohort_df), saved_model.score(cohort_df)
    )
    with temporary_defaults(
        spark, {"spark.wardline.table.registered_models": registry_path}
    ):
        registered_df = read_table(spark, tiny_dir, "registered_models")
    assert registered_df.count() == 5
    (tmp_path / "training_cohort.parquet").symlink_to(
        f"{tiny_dir}/training_cohort.parquet"
    )
    evaluation_df = evaluation.evaluate_models(spark, str(tmp_path))
    assert_same_rows(models_df.select(*evaluation_df.columns), evaluation_df)


def test_max_categories_and_max_models_are_configurable(spark, tiny_dir):
    states_df = create_local_df(spark, [("a",), ("b",), ("c",)], "state string")
    assert (
        len(Encoding.fit(states_df, categorical=["state"], max_categories=3).terms) == 3
    )
    with pytest.raises(ValueError, match="max_categories"):
        Encoding.fit(states_df, categorical=["state"], max_categories=2)
    registry_df = read_table(spark, tiny_dir, "registered_models")
    assert len(load_all_models(registry_df, max_models=3)) == 3
    with pytest.raises(ValueError, match="max_models"):
        load_all_models(registry_df, max_models=2)


def test_coefficients_are_optimal_and_match_design_matrix_terms(spark, sample_dir):
    coefficients = training.logreg_fit(spark, sample_dir).orderBy("slot").collect()
    reference = ReferenceModel(
        read_table(spark, sample_dir, "training_cohort").toPandas()
    )
    actual_loss = reference.objective(
        np.array([row.coefficient for row in coefficients])
    )
    assert actual_loss == pytest.approx(reference.objective(reference.beta), rel=1e-6)
    slots = collect_rows(
        preparation.design_matrix(spark, sample_dir).select("slot", "term").distinct()
    )
    assert [(row.slot, row.term) for row in coefficients] == [(-1, "intercept"), *slots]


def test_training_saves_optimal_model_and_test_metrics(spark, sample_dir, tmp_path):
    scores_df = training.train_readmission_model(spark, sample_dir, str(tmp_path)).drop(
        LABEL
    )
    scored_pdf = (
        read_table(spark, sample_dir, "training_cohort")
        .join(scores_df, "row_no")
        .toPandas()
    )
    reference = ReferenceModel(scored_pdf[scored_pdf.split_name == "train"])
    assert (
        np.abs(scored_pdf.probability - reference.probabilities(scored_pdf)).max()
        < 1e-3
    )
    assert (scored_pdf.prediction == (scored_pdf.probability >= 0.5)).all()

    test_pdf = scored_pdf[scored_pdf.split_name == "test"]
    (run,) = RunTable(spark, f"{tmp_path}/runs").read().collect()
    assert run.roc_auc == pytest.approx(roc_auc(test_pdf[LABEL], test_pdf.probability))
    assert run.pr_auc == pytest.approx(
        average_precision(test_pdf[LABEL], test_pdf.probability)
    )
    assert run.accuracy == pytest.approx(
        (test_pdf.prediction == test_pdf[LABEL]).mean()
    )
    assert run.roc_auc > 0.65

    artifacts = {
        path.stem: json.loads(path.read_text())
        for path in tmp_path.glob("model/*/*.json")
    }
    assert artifacts["metadata"]["run_id"] == run.run_id
    assert (
        artifacts["metadata"]["feature_cols"] == run.feature_cols == list(MODEL_INPUTS)
    )
    assert [
        field["name"] for field in artifacts["input_schema"]["fields"]
    ] == run.feature_cols
    assert len(artifacts["input_example"]) == 5
    assert artifacts["confusion"]["tp"] == (test_pdf.prediction & test_pdf[LABEL]).sum()


def test_model_ignores_test_rows_and_non_feature_columns(spark, tiny_dir, tmp_path):
    cohort_df = read_table(spark, tiny_dir, "training_cohort").drop("race", "age_years")
    cohort_df = cohort_df.withColumnRenamed(LABEL, "outcome")
    settings = SplitSettings("outcome", test_size=0.3, seed=1), FitSettings(
        class_weight={1: 3}
    )
    first_run = train(cohort_df, f"{tmp_path}/first", f"{tmp_path}/runs", *settings)

    modified_df = first_run.rows.withColumns(
        {
            "income": F.expr("if(split_name = 'test', 1e9, income)"),
            "state": F.expr("if(split_name = 'test', 'Nowhere', state)"),
            "giveaway": F.col("outcome"),
        }
    )
    second_run = train(modified_df, f"{tmp_path}/second", f"{tmp_path}/runs", *settings)
    assert second_run.model.encoding == first_run.model.encoding
    assert second_run.model.weights == pytest.approx(first_run.model.weights, abs=1e-6)
    assert len(first_run.model.metadata.feature_cols) == 11
    assert load_model(spark, f"{tmp_path}/first") == first_run.model
    runs_df = (
        RunTable(spark, f"{tmp_path}/runs").read().select("test_rows", "class_weight")
    )
    assert (
        collect_rows(runs_df) == [(math.ceil(0.3 * cohort_df.count()), '{"1": 3}')] * 2
    )


def test_training_rejects_invalid_input(spark, tiny_dir, tmp_path):
    cohort_df = read_table(spark, tiny_dir, "training_cohort")
    invalid_inputs = {
        "no target column": cohort_df.drop(LABEL),
        "fewer than two classes": cohort_df.withColumn(LABEL, F.lit(0)),
        "must be 0 or 1": cohort_df.withColumn(LABEL, F.col("row_no") % 3),
        "none of the model's inputs": cohort_df.select("row_no", LABEL),
    }
    for message, df in invalid_inputs.items():
        with pytest.raises(ValueError, match=message):
            train(df, f"{tmp_path}/model", f"{tmp_path}/runs")
    assert not list(tmp_path.iterdir())


def test_weighted_and_unweighted_runs_use_same_split(spark, sample_dir):
    balanced, unweighted = (
        training.run_log(spark, sample_dir).orderBy("class_weight").collect()
    )
    total_rows = read_table(spark, sample_dir, "training_cohort").count()
    assert balanced.run_id != unweighted.run_id
    assert balanced.tp + balanced.fn == unweighted.tp + unweighted.fn
    assert balanced.tp > unweighted.tp
    for run in (balanced, unweighted):
        assert (
            run.tp + run.fp + run.fn + run.tn
            == run.test_rows
            == math.ceil(total_rows / 5)
        )
        assert run.train_rows == total_rows - run.test_rows
        assert run.f1 == pytest.approx(2 * run.tp / (2 * run.tp + run.fp + run.fn))
        assert (run.max_iter, run.test_size, run.random_seed) == (500, 0.2, 42)


def test_cross_validation_matches_per_fold_reference_models(spark, sample_dir):
    folds_pdf = with_folds(
        read_table(spark, sample_dir, "training_cohort"), LABEL, "row_no"
    ).toPandas()
    results = training.cross_validate_model(spark, sample_dir).collect()
    assert sorted(result.c_value for result in results) == [0.01, 0.1, 1, 10]
    for result in results:
        fold_aucs = []
        for fold, holdout_pdf in folds_pdf.groupby("fold"):
            scores = ReferenceModel(
                folds_pdf[folds_pdf.fold != fold], result.c_value
            ).probabilities(holdout_pdf)
            fold_aucs.append(
                [
                    metric(holdout_pdf[LABEL], scores)
                    for metric in (roc_auc, average_precision)
                ]
            )
        expected = np.mean(fold_aucs, axis=0)
        assert [result.mean_roc_auc, result.mean_pr_auc] == pytest.approx(
            expected, abs=2e-3
        )
        assert (result.fold_count, result.rows_scored) == (5, len(folds_pdf))
        assert result.is_best == (
            result.mean_roc_auc == max(r.mean_roc_auc for r in results)
        )


def test_temporal_validation_scores_new_patients_with_pre_cutoff_model(
    spark, sample_dir, tmp_path
):
    def query_features(predicate):
        return run_sql(
            f"FROM {common_sql.features(predicate)} ORDER BY patient_token", sample_dir
        ).df()

    train_pdf = query_features(
        f"{common_sql.IS_VALID_MONTH} AND drop_month <= '202509'"
    )
    all_patients_pdf = query_features(common_sql.IS_VALID_MONTH)
    holdout_pdf = all_patients_pdf[
        ~all_patients_pdf.patient_token.isin(train_pdf.patient_token)
    ]
    scored = training.later_patients_validation(spark, sample_dir, str(tmp_path))
    scored = scored.orderBy("patient").toPandas()

    assert list(scored.patient) == list(holdout_pdf.patient_token)
    assert list(scored[LABEL]) == list(holdout_pdf[LABEL])
    assert scored.first_month.min() > "202509"
    assert (
        np.abs(
            scored.probability - ReferenceModel(train_pdf).probabilities(holdout_pdf)
        ).max()
        < 2e-3
    )
    (run,) = RunTable(spark, f"{tmp_path}/runs").read().collect()
    assert run.roc_auc == pytest.approx(roc_auc(scored[LABEL], scored.probability))
