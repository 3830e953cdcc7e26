"""Run the end-to-end pipeline, from raw deliveries to patient risk scores."""

from datetime import date

from pyspark.sql import DataFrame

from wardline.functions.tokens import Pseudonymizer
from wardline.jobs.deidentify import deidentify
from wardline.jobs.features import build_features
from wardline.jobs.landing import land_deliveries
from wardline.jobs.training import train
from wardline.operators.snapshots import Tables
from wardline.sources.model_store import load_model
from wardline.sources.tables import write_parquet


def run_pipeline(
    deliveries: Tables, out_root: str, pseudonymizer: Pseudonymizer, age_on: date
) -> DataFrame:
    """Land, mask, build features, train and score; each stage reads the previous stage's output.

    The stages write ``raw``, ``masked``, ``patient_features``, ``model``, ``runs`` and ``scores``
    under ``out_root``. Each is safe to rerun, so repeating the call completes an interrupted run.
    ``raw`` and ``masked`` each store every input row as text, so their CSV files are compressed.
    """
    zone = land_deliveries(
        deliveries, f"{out_root}/raw", append=True, compress=True
    ).zone
    as_of = zone.months()[-1]
    masked = deidentify(
        zone.read_all(),
        f"{out_root}/masked",
        pseudonymizer,
        as_of,
        like=deliveries,
        compress=True,
    )
    features = build_features(masked.tables, age_on, out_root)
    run = train(features.rows, f"{out_root}/model", f"{out_root}/runs")
    model = load_model(run.rows.sparkSession, run.model_dir)
    return write_parquet(model.score(run.rows), f"{out_root}/scores")
