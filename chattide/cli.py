"""Command-line interface. See `python -m chattide --help`."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chattide.jobs import discover_jobs
from chattide.panels import PANEL_NAMES, Panels
from chattide.session import build_session
from chattide.sinks.database import DatabaseStore
from chattide.sinks.served import ServedStore
from chattide.sinks.store import ParquetStore, Store, create_views, export
from chattide.sources.tables import stream_topic
from chattide.streaming.application import Application
from chattide.streaming.consumer import start_consumer
from chattide.streaming.runner import QueryGroup
from chattide.topics import KafkaTopic

# Read the password from the environment so it does not appear in process listings.
PASSWORD_VARIABLE = "CHATTIDE_DATABASE_PASSWORD"

# Parsers for parameter types whose constructors cannot correctly parse a string.
_TYPE_PARSERS = {
    type(None): str,
    bool: lambda text: text.lower() in ("true", "yes", "1"),
    tuple: lambda text: tuple(text.split(",")),
}


def list_jobs(options: argparse.Namespace) -> None:
    """List the available jobs with a summary of each."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    print("\n".join(f"{name:32}{summary}" for name, summary in summaries.items()))


def run_job(options: argparse.Namespace) -> None:
    """Run a job on a data directory and show or save the result."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise SystemExit(
            f"There is no job {options.job}; the command `list` shows them all."
        )
    job_kwargs = _parse_job_arguments(job, dict(options.set))
    _output_result(
        job(build_session(options.master), options.data_dir, **job_kwargs), options
    )


def run_panel(options: argparse.Namespace) -> None:
    """Run a dashboard panel query on the current state of the four tables."""
    panel = getattr(
        Panels(_store(build_session(options.master), options)), options.panel
    )
    _output_result(panel(**_parse_job_arguments(panel, dict(options.set))), options)


def run_statement(options: argparse.Namespace) -> None:
    """Run SQL on the current state of the four tables; `--set` binds `:name` parameters."""
    spark = build_session(options.master)
    create_views(_store(spark, options))
    _output_result(spark.sql(options.statement, dict(options.set)), options)


def run_application(options: argparse.Namespace) -> None:
    """Track sessions, publish chat events and consume the topic."""
    spark = build_session(options.master)
    store = _store(spark, options)
    topic = _create_kafka_topic(spark, options)
    application = Application(spark, options.data_dir, options.output_dir, store, topic)
    if options.follow:
        with application.following() as queries:
            queries.wait()
    else:
        application.catch_up()


def run_consumer(options: argparse.Namespace) -> None:
    """Run only the topic consumer, writing to the log, both rate tables and the console."""
    spark = build_session(options.master)
    topic = _create_kafka_topic(spark, options)
    records_df = topic.read_stream() if topic else stream_topic(spark, options.data_dir)
    with QueryGroup() as group:
        start_consumer(
            group,
            records_df,
            _store(spark, options),
            options.output_dir,
            options.follow,
        )
        group.wait()


def compact_tables(options: argparse.Namespace) -> None:
    """Compact the batches written to the four tables to keep reads fast."""
    ParquetStore(
        build_session(options.master), options.output_dir, options.data_dir
    ).compact()


def export_tables(options: argparse.Namespace) -> None:
    """Export a snapshot of the four tables to a new data directory for reporting."""
    export(_store(build_session(options.master), options), options.to)


def create_database_tables(options: argparse.Namespace) -> None:
    """Create the four tables in an empty database."""
    if not options.database:
        raise SystemExit("Name the database with --database.")
    _create_database_store(build_session(options.master), options).create_tables()


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def _parse_job_arguments(job: Callable, settings: dict[str, str]) -> dict[str, object]:
    """Convert each setting to the type of the matching job parameter's default value."""
    parameters = [
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    ]
    parsers = {
        p.name: _TYPE_PARSERS.get(type(p.default), type(p.default)) for p in parameters
    }
    unknown = settings.keys() - parsers.keys()
    if unknown:
        known = ", ".join(parsers) or "nothing"
        raise SystemExit(
            f"{job.__name__} takes {known}, but not {', '.join(sorted(unknown))}."
        )
    return {name: parsers[name](text) for name, text in settings.items()}


def _create_database_store(
    spark: SparkSession, options: argparse.Namespace
) -> DatabaseStore:
    jdbc_options = dict(options.database_option)
    if PASSWORD_VARIABLE in os.environ:
        jdbc_options["password"] = os.environ[PASSWORD_VARIABLE]
    return DatabaseStore(spark, options.database, **jdbc_options)


def _store(spark: SparkSession, options: argparse.Namespace) -> Store:
    if options.database:
        return _create_database_store(spark, options)
    store_class = ServedStore if options.served else ParquetStore
    return store_class(spark, options.output_dir, options.data_dir)


def _create_kafka_topic(
    spark: SparkSession, options: argparse.Namespace
) -> KafkaTopic | None:
    return KafkaTopic(spark, options.kafka, options.topic) if options.kafka else None


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    setting_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data-dir", required=True, help="folder with the landed tables"
    )

    output_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    output_parser.add_argument(
        "--output-dir", required=True, help="folder for tables and checkpoints"
    )

    db_parser = argparse.ArgumentParser(add_help=False)
    db_parser.add_argument(
        "--database", metavar="JDBC_URL", help="keep the tables in a database"
    )
    db_parser.add_argument(
        "--database-option", help="such as user=NAME", **setting_kwargs
    )

    store_parser = argparse.ArgumentParser(
        add_help=False, parents=[output_parser, db_parser]
    )
    store_parser.add_argument(
        "--served", action="store_true", help="keep tables that any tool can read"
    )

    stream_parser = argparse.ArgumentParser(add_help=False, parents=[store_parser])
    stream_parser.add_argument(
        "--follow", action="store_true", help="keep running after the backlog"
    )
    stream_parser.add_argument(
        "--kafka", metavar="SERVERS", help="use a topic on these brokers"
    )
    stream_parser.add_argument(
        "--topic", default="chat-events", help="the name of that topic"
    )

    result_parser = argparse.ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--set", help="a parameter, such as channel_name=NAME", **setting_kwargs
    )
    result_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new folder"
    )
    result_parser.add_argument(
        "--rows", type=int, default=25, help="how many rows to show otherwise"
    )

    parser = argparse.ArgumentParser(
        prog="chattide", description="Live-chat analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", list_jobs)
    add_command("run", run_job, data_parser, result_parser).add_argument("job")
    add_command("panel", run_panel, store_parser, result_parser).add_argument(
        "panel", choices=PANEL_NAMES
    )
    add_command("sql", run_statement, store_parser, result_parser).add_argument(
        "statement"
    )
    add_command("application", run_application, stream_parser)
    add_command("consume", run_consumer, stream_parser)
    add_command("compact", compact_tables, output_parser)
    add_command("export", export_tables, store_parser).add_argument(
        "--to", required=True
    )
    add_command("create-tables", create_database_tables, db_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    options.action(options)
