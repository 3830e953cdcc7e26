"""Command-line interface with one subcommand per job. Set WARDLINE_SECRET for masking."""

import inspect
import json
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.tokens import DEFAULT_SHIFT_RANGE, Pseudonymizer
from wardline.jobs.deidentify import (
    deidentify,
    deidentify_sites,
    read_masked,
    parse_date_columns,
)
from wardline.jobs.end_to_end import run_pipeline
from wardline.jobs.features import build_features
from wardline.jobs.landing import land_month
from wardline.jobs.scoring import score_requests
from wardline.jobs.site_features import build_site_features
from wardline.jobs.site_files import clinical_tables
from wardline.jobs.training import FitSettings, SplitSettings, train, train_and_register
from wardline.operators import drops
from wardline.operators.fitting import ClassWeight
from wardline.operators.masking import FEATURE_DATES
from wardline.operators.model import DEFAULT_THRESHOLD, RiskModel
from wardline.plans.catalog import all_queries
from wardline.schemas import (
    CLINICAL_TABLES,
    FEATURE_SOURCES,
    STREAM_SCHEMAS,
    TIME_COLUMNS,
)
from wardline.session import build_session
from wardline.sources import drop_folders
from wardline.sources.feature_tables import read_feature_table
from wardline.sources.landing_zone import LandingZone
from wardline.sources.model_store import ModelRegistry, load_model, model_in_service
from wardline.sources.tables import (
    read_parquet,
    read_tables,
    stream_files,
    write_parquet,
)
from wardline.streaming.scoring import score_request_stream


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 2 for invalid arguments or input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master, dict(options.conf)), options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"wardline: {error}", file=sys.stderr)
        return 2
    return 0


def _land(spark: SparkSession, options: Namespace) -> None:
    """Ingest a delivery folder of four CSV files into its month partition."""
    file_filter = drops.is_file_of(*CLINICAL_TABLES)
    files_df = drop_folders.read_folder(spark, options.delivery, opened=file_filter)
    tables = clinical_tables(files_df, options.quarantine_in)
    result = land_month(
        tables,
        options.month,
        options.root,
        overwrite=options.overwrite,
        append=options.append,
    )
    result.receipt().show()


def _mask(spark: SparkSession, options: Namespace) -> None:
    """Mask all landed months up to a cutoff."""
    pseudonymizer = Pseudonymizer(spark, shift_range=options.shift_range)
    if options.plain_folders:
        files_df = _site_files(spark, options, one_site=True).filter(
            drops.in_months(options.as_of)
        )
        tables = clinical_tables(files_df, options.quarantine_in)
        months = sorted(
            row.folder for row in files_df.select("folder").distinct().collect()
        )
    else:
        zone = LandingZone(spark, options.root)
        months, tables = zone.months(), zone.read_all()
    as_of = options.as_of or months[-1]
    deidentify(
        tables,
        options.out,
        pseudonymizer,
        as_of,
        options.date_columns,
        options.date_format,
    )
    print(f"Months used: {' '.join(month for month in months if month <= as_of)}")
    print(f"{options.out}/as_of={as_of}")


def _mask_sites(spark: SparkSession, options: Namespace) -> None:
    """Mask <root>/<site number>/<month>/<table>.csv files, preserving the source headers."""
    pseudonymizer = Pseudonymizer(spark, shift_range=options.shift_range)
    files_df = _site_files(spark, options, options.one_site)
    settings = (
        options.date_columns,
        options.as_of,
        options.date_format,
        options.max_columns,
    )
    result = deidentify_sites(files_df, options.out, pseudonymizer, *settings)
    months = result.months_used.select(F.explode("months")).distinct().collect()
    print(f"Months used: {' '.join(sorted(month for (month,) in months))}")
    print(f"Refused sites: {result.refused_sites.count()}")
    print(
        f"Files set aside: {result.set_aside_files.count()}; see {options.out}/reports"
    )


def _site_files(spark: SparkSession, options: Namespace, one_site: bool) -> DataFrame:
    read_files = (
        drop_folders.read_raw_root if one_site else drop_folders.read_site_roots
    )
    file_filter = drops.is_file_of(*CLINICAL_TABLES) & drops.in_months(options.as_of)
    return read_files(spark, options.root, opened=file_filter)


def _features(spark: SparkSession, options: Namespace) -> None:
    """Build <out>/patient_features from a masked snapshot."""
    tables = read_masked(spark, options.masked, FEATURE_SOURCES)
    build_features(
        parse_date_columns(tables, options.date_format), options.age_on, options.out
    )


def _site_features(spark: SparkSession, options: Namespace) -> None:
    """Build <out>/site_features from the output of mask-sites."""
    build_site_features(
        spark, options.masked, options.age_on, options.out, options.date_format
    )
    report_path = f"{options.out}/sites_without_features"
    print(
        f"Sites without features: {read_parquet(spark, report_path).count()}; see {report_path}"
    )


def _sites_to_features(spark: SparkSession, options: Namespace) -> None:
    """Run mask-sites with output to <out>/masked, then run site-features."""
    masked_dir = f"{options.out}/masked"
    _mask_sites(spark, Namespace(**vars(options) | {"out": masked_dir}))
    _site_features(spark, Namespace(**vars(options), masked=masked_dir))


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train and evaluate a model on a feature table, log the run and save the model."""
    split = SplitSettings(options.target, options.test_size, options.seed)
    fit = FitSettings(
        **{field.name: getattr(options, field.name) for field in fields(FitSettings)}
    )
    train_args = (
        read_feature_table(spark, options.features),
        options.model,
        options.runs,
    )
    if options.registry:
        registry = ModelRegistry(spark, options.registry)
        run, version = train_and_register(*train_args, registry, split, fit)
        print(f"model_version: {version}")
    else:
        run = train(*train_args, split, fit)
    print(run.report())


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score every row of a feature table and write the results to <out>/scores."""
    model = _model(spark, options)
    scores_df = model.score(
        read_feature_table(spark, options.features), options.threshold
    )
    write_parquet(scores_df, f"{options.out}/scores")


def _answer(spark: SparkSession, options: Namespace) -> None:
    """Validate and score JSON requests from a Parquet log."""
    model = _model(spark, options)
    score_requests(
        read_parquet(spark, options.requests), model, options.out, options.threshold
    )


def _answer_stream(spark: SparkSession, options: Namespace) -> None:
    """Score JSON requests from a Parquet file stream, resuming from the last checkpoint."""
    model = _model(spark, options)
    requests_df = stream_files(
        spark, options.requests, STREAM_SCHEMAS["score_requests"]
    )
    score_request_stream(
        requests_df, model, options.out, options.threshold, options.every
    ).result()


def _model(spark: SparkSession, options: Namespace) -> RiskModel:
    if options.registry:
        return model_in_service(ModelRegistry(spark, options.registry).read())
    return load_model(spark, options.model)


def _run_all(spark: SparkSession, options: Namespace) -> None:
    """Run the full pipeline on a folder of raw tables: land, mask, build features, train, score."""
    pseudonymizer = Pseudonymizer(spark)
    run_pipeline(
        read_tables(spark, options.data), options.out, pseudonymizer, options.age_on
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data folder; preview the result or write it to <out>/<name>."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.out:
        write_parquet(result_df, f"{options.out}/{options.name}")
    else:
        result_df.show()


def _parse_class_weight(text: str) -> ClassWeight:
    if not text.startswith("{"):
        return text
    return {int(label): float(weight) for label, weight in json.loads(text).items()}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardline", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=lambda setting: setting.partition("=")[::2],
        # Spark's 1 GB default is too small in local mode, where the driver also runs all tasks.
        default=(
            []
            if "PYSPARK_GATEWAY_PORT" in os.environ
            else [("spark.driver.memory", "4g")]
        ),
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, run: Callable, *path_options: str) -> ArgumentParser:
        cmd = commands.add_parser(
            name, help=inspect.getdoc(run), description=inspect.getdoc(run)
        )
        cmd.set_defaults(run=run)
        for option in path_options:
            cmd.add_argument(f"--{option}", required=True, metavar="PATH")
        return cmd

    land = add_command("land", _land, "delivery", "root")
    land.add_argument("--month", required=True, metavar="YYYYMM")
    land.add_argument(
        "--overwrite", action="store_true", help="replace what the month holds"
    )
    land.add_argument(
        "--append", action="store_true", help="merge into what the month holds"
    )

    mask = add_command("mask", _mask, "root", "out")
    mask.add_argument(
        "--plain-folders",
        action="store_true",
        help="the root holds <month>/<table>.csv",
    )
    for ingest_cmd in (land, mask):
        ingest_cmd.add_argument(
            "--quarantine-in",
            metavar="PATH",
            help="set malformed records aside instead of failing",
        )
    mask_sites = add_command("mask-sites", _mask_sites, "root", "out")
    sites_to_features = add_command(
        "sites-to-features", _sites_to_features, "root", "out"
    )
    for site_cmd in (mask_sites, sites_to_features):
        site_cmd.add_argument(
            "--one-site", action="store_true", help="the root is that of one site"
        )
        site_cmd.add_argument("--max-columns", type=int, default=drops.MAX_COLUMNS)
    for mask_cmd in (mask, mask_sites, sites_to_features):
        mask_cmd.add_argument(
            "--as-of", metavar="YYYYMM", help="default: the latest month"
        )
        mask_cmd.add_argument(
            "--shift-range", type=int, default=DEFAULT_SHIFT_RANGE, metavar="DAYS"
        )
        mask_cmd.add_argument(
            "--shift-all-dates",
            dest="date_columns",
            action="store_const",
            const=TIME_COLUMNS,
            default=FEATURE_DATES,
            help="also shift dates of death, conditions and observations",
        )

    features = add_command("features", _features, "masked", "out")
    site_features = add_command("site-features", _site_features, "masked", "out")
    for date_cmd in (mask, mask_sites, sites_to_features, features, site_features):
        date_cmd.add_argument(
            "--date-format", help="of dates that are not ISO, such as MM/dd/yyyy"
        )
    for feature_cmd in (
        features,
        site_features,
        sites_to_features,
        add_command("run-all", _run_all, "data", "out"),
    ):
        today = datetime.now(UTC).date()
        feature_cmd.add_argument(
            "--age-on", type=date.fromisoformat, default=today, metavar="DATE"
        )

    training = add_command("train", _train, "features", "model", "runs")
    training.add_argument("--target", default=SplitSettings.target)
    training.add_argument("--test-size", type=float, default=SplitSettings.test_size)
    training.add_argument("--seed", type=int, default=SplitSettings.seed)
    training.add_argument(
        "--c", type=float, default=FitSettings.c, help="inverse penalty strength"
    )
    training.add_argument("--max-iter", type=int, default=FitSettings.max_iter)
    training.add_argument(
        "--max-categories", type=int, default=FitSettings.max_categories
    )
    training.add_argument("--keep-unconverged", action="store_true")
    training.add_argument(
        "--registry", metavar="PATH", help="put the model into service there"
    )
    training.add_argument("--run-name", default=FitSettings.run_name)
    training.add_argument("--experiment", default=FitSettings.experiment)
    training.add_argument(
        "--class-weight",
        type=_parse_class_weight,
        default=FitSettings.class_weight,
        help="""balanced, none, or JSON such as '{"1": 5}'""",
    )

    streaming = add_command("answer-stream", _answer_stream, "requests", "out")
    streaming.add_argument(
        "--every", help="such as '1 minute'; default: stop when caught up"
    )
    for score_cmd in (
        streaming,
        add_command("answer", _answer, "requests", "out"),
        add_command("score", _score, "features", "out"),
    ):
        source = score_cmd.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--model", metavar="PATH", help="a model root, or one run's folder"
        )
        source.add_argument(
            "--registry", metavar="PATH", help="use the model in service there"
        )
        score_cmd.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)

    query = add_command("query", _query, "data")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--out", metavar="PATH")
    return parser
