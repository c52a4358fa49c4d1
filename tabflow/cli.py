"""Run the jobs that keep state in a workspace. Every command exits with status 1 if its job fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tabflow.ml.registry import PRODUCTION, ModelRegistry
from tabflow.ml.tracking import Tracker
from tabflow.operators.versions import STAGES
from tabflow.plans.cover import cleaning as cover_cleaning
from tabflow.plans.cover import ingest, maintenance, periodic
from tabflow.plans.cover import requests as cover_requests
from tabflow.plans.cover.schema import CLEAN_TABLE, RAW_TABLE
from tabflow.plans.cover.training import train_and_register
from tabflow.plans.cover.warehouse import refreshed_clean_table
from tabflow.plans.exploration.profiles import encounter_report
from tabflow.plans.monitoring import live_panels
from tabflow.plans.readmission import scoring as readmission_scoring
from tabflow.plans.readmission.training import train_and_publish, train_cumulatively
from tabflow.plans.readmission.warehouse import report_loaded_columns
from tabflow.plans.regression import linear
from tabflow.plans.regression.samples import TARGET_TASK, filter_complete_samples
from tabflow.plans.serving import REQUESTS_SCHEMA
from tabflow.plans.species import requests as species_requests
from tabflow.plans.species.training import train_candidates
from tabflow.session import build_session
from tabflow.sources.catalogs import Catalog, Warehouse
from tabflow.sources.databases import Database
from tabflow.sources.files import Location
from tabflow.sources.frames import stream_parquet
from tabflow.sources.workspace import Workspace

log = logging.getLogger(__name__)

_BULK_SCORERS = {
    "cover": cover_requests.score_requests,
    "readmission": readmission_scoring.score_requests,
    "regression": linear.score_requests,
}
_STREAM_SCORERS = {
    "readmission": readmission_scoring.start_scoring,
    "regression": linear.start_scoring,
}


def _cover_ingest(workspace: Workspace, args: Namespace) -> None:
    """Append landed forest-cover batches to the raw table."""
    ingest.start_ingest(workspace, args.landing, args.poll_seconds).awaitTermination()


def _cover_periodic(workspace: Workspace, args: Namespace) -> None:
    """Ingest landed batches, rebuild the clean table, retrain and promote."""
    periodic.start_periodic(
        workspace, args.landing, not args.no_retrain, args.poll_seconds
    ).awaitTermination()


def _cover_train(workspace: Workspace, args: Namespace) -> DataFrame:
    """Rebuild the clean forest-cover table, compare five classifiers and register the best."""
    clean = cover_cleaning.rebuild(workspace, ingest.create_raw_table(workspace).read())
    return train_and_register(workspace, clean, args.promote)


def _cover_reset(workspace: Workspace, args: Namespace) -> DataFrame:
    """Empty the raw and clean forest-cover tables and the lists of fetches."""
    return maintenance.reset_tables(workspace)


def _cover_warehouse(workspace: Workspace, args: Namespace) -> None:
    """Append the fetches in a data folder to a named raw table and refill the named clean table."""
    refreshed_clean_table(
        workspace.spark,
        args.data,
        _create_warehouse(args.database),
        args.raw_table,
        args.clean_table,
    )


def _readmission_warehouse(workspace: Workspace, args: Namespace) -> DataFrame:
    """Recreate the raw and clean readmission tables, each in its own database, from a data folder."""
    return report_loaded_columns(
        workspace.spark,
        args.data,
        _create_warehouse(args.raw_database),
        _create_warehouse(args.clean_database),
    )


def _create_warehouse(name: str) -> Warehouse:
    return Database(name) if name.startswith("jdbc:") else Catalog(name)


def _report(workspace: Workspace, args: Namespace) -> DataFrame:
    """Save the exploratory report on the encounters in a data folder, and show its alerts."""
    path = workspace.table("encounter_report").location.path
    return encounter_report(workspace.spark, args.data, path).filter(
        "section = 'alert'"
    )


def _readmission_train(workspace: Workspace, args: Namespace) -> DataFrame:
    """Go from CSV files of encounters to a published readmission model."""
    return (train_cumulatively if args.cumulative else train_and_publish)(
        workspace, args.csv, args.execution_id
    )


def _species_train(workspace: Workspace, args: Namespace) -> DataFrame:
    """Go from Parquet field sheets to six saved species classifiers."""
    trained = train_candidates(workspace, workspace.spark.read.parquet(args.sheets))
    log.info("The models are in %s", trained.models_folder)
    return trained.standings


def _regression_train(workspace: Workspace, args: Namespace) -> None:
    """Train and promote the linear model, unless one is in Production."""
    samples = filter_complete_samples(
        workspace.spark.read.parquet(args.samples), TARGET_TASK
    )
    log.info("%s", linear.ensure_production_model(workspace, samples))


def _score(workspace: Workspace, args: Namespace) -> DataFrame:
    """Answer a service's logged requests."""
    requests = workspace.spark.read.parquet(args.requests).filter(
        col("service") == args.service
    )
    return _BULK_SCORERS[args.service](
        workspace, requests, int(args.model) if args.model.isdigit() else args.model
    )


def _score_species(workspace: Workspace, args: Namespace) -> DataFrame:
    """Answer logged species requests, each with the model it names."""
    requests = workspace.spark.read.parquet(args.requests).filter(
        col("service") == "species"
    )
    return species_requests.score_requests(
        workspace, requests, Location(workspace.spark, args.models)
    )


def _read_request_stream(workspace: Workspace, folder: str, service: str) -> DataFrame:
    return stream_parquet(workspace.spark, folder, REQUESTS_SCHEMA).filter(
        col("service") == service
    )


def _score_stream(workspace: Workspace, args: Namespace) -> None:
    """Answer a service's requests as their files arrive."""
    requests = _read_request_stream(workspace, args.requests, args.service)
    _STREAM_SCORERS[args.service](
        workspace, requests, args.poll_seconds
    ).awaitTermination()


def _monitor_predictions(workspace: Workspace, args: Namespace) -> None:
    """Score arriving readmission requests into per-minute counts of outcomes and classes."""
    requests = _read_request_stream(workspace, args.requests, "readmission")
    readmission_scoring.start_monitor(
        workspace, requests, args.poll_seconds
    ).awaitTermination()


def _monitor_calls(workspace: Workspace, args: Namespace) -> None:
    """Keep all dashboard panels up to date as files of calls arrive."""
    streams = workspace.spark.streams
    streams.resetTerminated()
    calls = stream_parquet(workspace.spark, args.calls, live_panels.CALLS_SCHEMA)
    queries = [
        live_panels.get_panel(workspace, name).follow(calls, args.poll_seconds)
        for name in live_panels.PANELS
    ]
    # A polling query ends only by failing, and waiting for the panels in turn would overlook all but the first.
    streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


def _runs(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show the recorded runs."""
    return Tracker(workspace).table()


def _versions(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show a model's versions and their stages, newest first."""
    return ModelRegistry(workspace, args.model_name).versions().orderBy(desc("version"))


def _transition(workspace: Workspace, args: Namespace) -> None:
    """Move a version to a stage and archive that stage's holders."""
    ModelRegistry(workspace, args.model_name).transition(args.version, args.stage)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tabflow", description=__doc__)
    parser.add_argument(
        "--workspace",
        required=True,
        help="the folder that holds the tables, models and progress",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[[Workspace, Namespace], DataFrame | None], *positionals: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"), help=job.__doc__
        )
        command.set_defaults(job=job)
        for name in positionals:
            command.add_argument(name)
        return command

    def polling(command: ArgumentParser, seconds: float) -> ArgumentParser:
        command.add_argument("--poll-seconds", type=float, default=seconds)
        command.add_argument(
            "--once",
            dest="poll_seconds",
            action="store_const",
            help="drain the folder and end",
        )
        return command

    polling(add(_cover_ingest, "landing"), ingest.POLL_SECONDS)
    polling(add(_cover_periodic, "landing"), ingest.POLL_SECONDS).add_argument(
        "--no-retrain", action="store_true"
    )
    add(_cover_train).add_argument("--promote", action="store_true")
    add(_cover_reset)
    warehouse = add(_cover_warehouse, "data", "database")
    warehouse.add_argument("--raw-table", default=RAW_TABLE)
    warehouse.add_argument("--clean-table", default=CLEAN_TABLE)
    add(_readmission_warehouse, "data", "raw_database", "clean_database")
    add(_report, "data")
    readmission = add(_readmission_train, "csv")
    readmission.add_argument(
        "--cumulative",
        action="store_true",
        help="train on every growing run of batches",
    )
    readmission.add_argument(
        "--execution-id",
        help="starting again under the same id skips the finished steps",
    )
    add(_species_train, "sheets")
    add(_regression_train, "samples")
    score = add(_score, "requests")
    score.add_argument("--service", required=True, choices=_BULK_SCORERS)
    score.add_argument(
        "--model",
        default=PRODUCTION,
        help="a stage, a version number or the path of a saved model",
    )
    add(_score_species, "requests", "models")
    polling(add(_score_stream, "requests"), 5).add_argument(
        "--service", required=True, choices=_STREAM_SCORERS
    )
    polling(add(_monitor_predictions, "requests"), 5)
    polling(add(_monitor_calls, "calls"), 5)
    add(_runs)
    add(_versions, "model_name")
    transition = add(_transition, "model_name")
    transition.add_argument("version", type=int)
    transition.add_argument("stage", choices=STAGES)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabflow").setLevel(logging.INFO)
    try:
        result = args.job(Workspace(build_session(), args.workspace), args)
        if result is not None:
            result.show(50, truncate=80)
    except Exception:
        log.exception("The job failed")
        return 1
    return 0
