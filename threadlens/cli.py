"""Command-line interface: ``python -m threadlens``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threadlens import catalog
from threadlens.operators.conversion import convert_export, convert_table
from threadlens.schemas import EXPORT_TABLES
from threadlens.session import start_session
from threadlens.sources.xml import LAYOUTS, MAX_INFERRED_COLUMNS, read_records
from threadlens.storage.sinks import write_table
from threadlens.streaming import Pace

log = logging.getLogger(__name__)

PREVIEW_ROWS = 50

# Help text for shared options. Job-specific options are documented in each job's description.
OPTION_HELP = {
    "out_dir": "folder for what the job stores",
    "layout": "XML records one to a line (lines), in any way (any), or auto (default: %(default)s)",
    "max_columns": "refuse to infer more columns than this (default: %(default)s)",
    "tag_limit": "number of top tags, 0 for all (default: %(default)s)",
    "row_limit": "use only this many rows, 0 for all (default: %(default)s)",
    "user_limit": "number of top users by reputation (default: %(default)s)",
    "per_tag": "rows to keep for each tag (default: %(default)s)",
    "question": "1 to 5; by default all",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and two for converting raw XML files."""
    parser = argparse.ArgumentParser(
        prog="threadlens", description="Forum analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--checkpoint-dir", help="shared folder, if spark.checkpoint.dir is unset"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    file_cmd = commands.add_parser(
        "convert_file", help="Convert one XML file to a Parquet table."
    )
    file_cmd.add_argument("xml_path")
    file_cmd.add_argument(
        "parquet_path", help="must not exist; bad records go to <path>.quarantine"
    )
    file_cmd.add_argument(
        "--table", choices=EXPORT_TABLES, help="its schema; inferred by default"
    )
    file_cmd.add_argument("--partition-by", nargs="+", default=[], metavar="COLUMN")
    file_cmd.set_defaults(action=_convert_file)

    export_cmd = commands.add_parser(
        "convert_export", help="Convert the five XML files of an export."
    )
    export_cmd.add_argument("xml_dir")
    export_cmd.add_argument(
        "data_dir", help="where the tables go; finished ones are kept"
    )
    export_cmd.add_argument(
        "--infer", action="store_true", help="infer the schemas from the records"
    )
    export_cmd.set_defaults(action=_convert_export)

    for command in (file_cmd, export_cmd):
        add_argument = command.add_argument
        add_argument(
            "--layout", choices=LAYOUTS, default="auto", help=OPTION_HELP["layout"]
        )
        max_cols = MAX_INFERRED_COLUMNS
        add_argument(
            "--max-columns", type=int, default=max_cols, help=OPTION_HELP["max_columns"]
        )

    for name, job in sorted(catalog.discover_jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir")
        command.add_argument(
            "--save", metavar="PATH", help="write the result as a Parquet table"
        )
        _add_job_options(command, job)
        command.set_defaults(action=_run_job, job=job)
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for option in _get_job_options(job):
        if option.name == "pace":
            command.add_argument(
                "--interval", help='keep running, with batches every "1 minute"'
            )
            command.add_argument(
                "--files-per-batch", type=int, help="by default, 8 GiB of them"
            )
        else:
            command.add_argument(
                "--" + option.name.replace("_", "-"),
                type=(typing.get_args(option.annotation) or [option.annotation])[0],
                default=option.default,
                required=option.name == "out_dir",
                help=OPTION_HELP.get(option.name, "default: %(default)s"),
            )


def _convert_file(spark: SparkSession, arguments: argparse.Namespace) -> None:
    target = arguments.parquet_path.rstrip("/")
    lines = read_records(spark, arguments.xml_path, arguments.layout)
    schema = EXPORT_TABLES.get(arguments.table)
    table = convert_table(
        lines,
        target,
        f"{target}.quarantine",
        schema,
        arguments.partition_by,
        arguments.max_columns,
    )
    log.info(
        "wrote %d rows to %s: %s", table.count(), target, table.schema.simpleString()
    )


def _convert_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    schemas = dict.fromkeys(EXPORT_TABLES) if arguments.infer else EXPORT_TABLES
    options = {"layout": arguments.layout, "max_columns": arguments.max_columns}
    converted = convert_export(
        spark, arguments.xml_dir, arguments.data_dir, schemas, **options
    )
    log.info(
        "converted %s", ", ".join(converted) or "nothing; all tables were finished"
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if "interval" in arguments:
        arguments.pace = Pace(arguments.interval, arguments.files_per_batch)
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    result = arguments.job(spark, arguments.data_dir, **options)
    if arguments.save:
        write_table(result, arguments.save)
        log.info("saved the result to %s", arguments.save)
    else:
        result.show(PREVIEW_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, starting one if none is provided."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("threadlens").setLevel(logging.INFO)
    spark = spark or start_session(arguments.master, arguments.checkpoint_dir)
    try:
        arguments.action(spark, arguments)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(2, f"threadlens: {error}\n")
