"""DuckDB statements for the queries in ``evaluation``."""

from wardline.plans.common_sql import unpivot_categorical, scored

_SERVING_MODEL_SCORES = scored("training_cohort")
_ALL_MODEL_SCORES = scored("training_cohort", every_model=True)

_ACCURACY = "avg((prediction = readmit_30d)::INT) AS accuracy"
_F1 = """coalesce(2 * sum(prediction * readmit_30d) / nullif(sum(prediction + readmit_30d), 0), 0)
    AS f1"""
# Compute ROC AUC with the Mann-Whitney U statistic, using the mean rank of each row's score.
_ROC_AUC = """(sum(mean_rank * readmit_30d) - sum(readmit_30d) * (sum(readmit_30d) + 1) / 2)
    / nullif(sum(readmit_30d) * sum(1 - readmit_30d), 0) AS roc_auc"""


def _with_score_ranks(source: str, partition_by: str) -> str:
    return f"""(
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
               avg(readmit_30d) OVER (PARTITION BY {partition_by} ORDER BY probability DESC) AS precise
        FROM {source} WINDOW rising AS (PARTITION BY {partition_by} ORDER BY probability))"""


MODEL_METRICS = f"""
SELECT model_version, count(*) AS row_count, {_ACCURACY}, {_F1}, {_ROC_AUC},
       if(roc_auc IS NULL, NULL, avg(precise) FILTER (readmit_30d = 1)) AS pr_auc
FROM {_with_score_ranks(_ALL_MODEL_SCORES, "model_version")} GROUP BY model_version"""

CONFUSION_COUNTS = f"""
SELECT model_version, actual, predicted,
       count(*) FILTER (readmit_30d = actual AND prediction = predicted) AS row_count
FROM {_ALL_MODEL_SCORES}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
GROUP BY model_version, actual, predicted"""

THRESHOLD_CURVE = f"""
SELECT *, tp / nullif(tp + fp, 0) AS ppv, tp / nullif(tp + fn, 0) AS recall,
       fp / nullif(fp + tn, 0) AS fpr, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT pct::INT AS threshold_pct,
             count(*) FILTER (probability >= pct / 100 AND readmit_30d = 1) AS tp,
             count(*) FILTER (probability >= pct / 100 AND readmit_30d = 0) AS fp,
             count(*) FILTER (probability < pct / 100 AND readmit_30d = 1) AS fn,
             count(*) FILTER (probability < pct / 100 AND readmit_30d = 0) AS tn
      FROM {_SERVING_MODEL_SCORES}, range(1, 100) thresholds(pct) GROUP BY pct)"""

RISK_DECILES = f"""
SELECT decile, count(*) AS row_count, sum(readmit_30d)::BIGINT AS positives,
       avg(readmit_30d) AS observed_rate, avg(probability) AS mean_probability,
       min(probability) AS min_probability,
       sum(sum(readmit_30d)) OVER (ORDER BY decile) / sum(sum(readmit_30d)) OVER ()
           AS captured_share
FROM (SELECT *, (10 * (row_number() OVER (ORDER BY probability DESC, row_no) - 1)
                 // count(*) OVER () + 1)::INT AS decile
      FROM {_SERVING_MODEL_SCORES})
GROUP BY decile"""

_SUBGROUP_ROWS = unpivot_categorical("served", "readmit_30d, probability, prediction")
SUBGROUP_METRICS = f"""
WITH served AS {_SERVING_MODEL_SCORES}
SELECT feature, category, count(*) AS row_count, sum(readmit_30d)::BIGINT AS positives,
       avg(prediction) AS flagged_share, {_ACCURACY},
       avg(prediction) FILTER (readmit_30d = 1) AS recall, {_F1}, {_ROC_AUC}
FROM {_with_score_ranks(_SUBGROUP_ROWS, "feature, category")} GROUP BY feature, category"""

MODEL_SCORE_SUMMARY = f"""
SELECT model_version, m.run_id, experiment, target_col, feature_cols, count(*) AS rows_scored,
       min(probability) AS min_probability, avg(probability) AS mean_probability,
       max(probability) AS max_probability
FROM {_ALL_MODEL_SCORES} JOIN registered_models m USING (model_version) GROUP BY ALL"""
