"""Command-line interface. Run ``python -m sensorlane``, or ``spark-submit`` with ``sensorlane/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from sensorlane import catalog, schemas
from sensorlane.plans import ingest
from sensorlane.session import create_session
from sensorlane.sources.id_files import read_id_folder
from sensorlane.streaming.application import ApplicationConfig, SensorApplication

# Options of the "run" command that are forwarded to the job if it has a parameter of the same name.
_JOB_OPTIONS = ("store_dir", "cutoff", "strict", "config")


def _create_cli_session(app_name: str, arguments: argparse.Namespace) -> SparkSession:
    return create_session(app_name, dict(arguments.conf))


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in sorted(catalog.jobs().items()):
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(arguments: argparse.Namespace) -> None:
    print(inspect.getdoc(catalog.jobs()[arguments.job]))


def _run_job(arguments: argparse.Namespace) -> None:
    job = catalog.jobs()[arguments.job]
    options = {
        name: getattr(arguments, name)
        for name in _JOB_OPTIONS
        if getattr(arguments, name)
    }
    if unsupported_options := sorted(
        set(options) - set(inspect.signature(job).parameters)
    ):
        raise SystemExit(
            f"{arguments.job} does not take --{unsupported_options[0].replace('_', '-')}"
        )
    result = job(
        _create_cli_session(arguments.job, arguments), arguments.data, **options
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _publish(arguments: argparse.Namespace) -> None:
    spark = _create_cli_session("publish", arguments)
    submissions = spark.read.schema(schemas.SUBMISSION).parquet(arguments.submissions)
    ingest.publish(
        submissions, arguments.config.open(spark, schemas.RECEIVED_SENSOR_DATA)
    )


def _load_ids(arguments: argparse.Namespace) -> None:
    spark = _create_cli_session("load-ids", arguments)
    ingest.load_ids(
        read_id_folder(spark, arguments.folder),
        arguments.config.open(spark, schemas.ALLOWED_SENSOR_IDS),
    )


def _run_application(arguments: argparse.Namespace) -> None:
    application = SensorApplication(
        _create_cli_session("sensor-application", arguments), arguments.config
    )
    if arguments.once:
        application.catch_up()
        return
    stop_event = threading.Event()
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, lambda *_: stop_event.set())
    application.run(arguments.interval, stop_event)


def _load_config_file(path: str) -> ApplicationConfig:
    try:
        return ApplicationConfig.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sensorlane", description="Analytics for keyed sensor streams on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    job_parent = argparse.ArgumentParser(add_help=False)
    job_parent.add_argument("job", choices=sorted(catalog.jobs()), metavar="JOB")
    spark_parent = argparse.ArgumentParser(add_help=False)
    spark_parent.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_conf_entry,
        help="a Spark setting, as KEY=VALUE",
    )
    config_parent = argparse.ArgumentParser(add_help=False, parents=[spark_parent])
    config_parent.add_argument(
        "--config",
        required=True,
        type=_load_config_file,
        help="JSON file that locates the streams",
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    subparsers.add_parser(
        "describe", parents=[job_parent], help="say what a job does"
    ).set_defaults(command=_describe_job)

    run_parser = subparsers.add_parser(
        "run",
        parents=[job_parent, spark_parent],
        help="run one job on a folder of input tables",
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--store-dir",
        help="folder for the tables, streams or model that a batch job keeps",
    )
    run_parser.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="for predictions: ISO time, by default UTC, where history ends",
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="for decode_readings: fail on an unusable message",
    )
    run_parser.add_argument(
        "--config",
        type=_load_config_file,
        help="for live_broker_run: JSON file that locates the streams",
    )
    run_parser.set_defaults(command=_run_job)

    publish_parser = subparsers.add_parser(
        "publish", parents=[config_parent], help="send submissions to the sensor stream"
    )
    publish_parser.add_argument("submissions", help="Parquet table of submissions")
    publish_parser.set_defaults(command=_publish)

    load_ids_parser = subparsers.add_parser(
        "load-ids",
        parents=[config_parent],
        help="send lists of ids to the allowed-id stream",
    )
    load_ids_parser.add_argument(
        "folder", help="folder of UTF-8 files with one id per line"
    )
    load_ids_parser.set_defaults(command=_load_ids)

    application_parser = subparsers.add_parser(
        "application", parents=[config_parent], help="run the whole application"
    )
    application_parser.add_argument(
        "--interval", default="5 seconds", help="time between micro-batches"
    )
    application_parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    application_parser.set_defaults(command=_run_application)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sensorlane").setLevel(logging.INFO)
    arguments.command(arguments)
