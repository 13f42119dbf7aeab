"""Find unusual card payments: run the streams, maintain the lake, or query an archive."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import MINUTE
from tillwatch.plans.layers import (
    Copies,
    Layers,
    run_pipeline_continuously,
    refresh_reports,
    run_pipeline,
)
from tillwatch.plans.repairs import RepairJobs
from tillwatch.queries import catalogue
from tillwatch.session import build_session
from tillwatch.settings import (
    WATERMARK_DELAY,
    DEFAULT_RULES,
    DEFAULT_VALIDATION,
    Rules,
    Validation,
)
from tillwatch.sources.lake import Lake
from tillwatch.sources.messages import read_message_stream
from tillwatch.streaming.health import HealthLog
from tillwatch.streaming.preview import preview_stream

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, or on the process's command line."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def run(arguments: Arguments) -> None:
    """Take messages through Bronze, Silver and alerts, and refresh the reports."""
    spark = _session(arguments)
    messages = _read_messages(spark, arguments)
    copies = Copies(arguments.copies) if arguments.copies else None
    layers = Layers(
        _build_lake(arguments),
        _build_validation(arguments),
        _build_rules(arguments),
        arguments.delay_minutes,
        copies,
    )
    if arguments.follow:
        run_pipeline_continuously(messages, layers, duration=arguments.seconds)
    else:
        with HealthLog(spark, layers.lake) as health:
            run_pipeline(messages, layers, health)


def preview(arguments: Arguments) -> None:
    """Show the newest raw payloads of a source."""
    messages = _read_messages(_session(arguments), arguments)
    preview_stream(messages, "message_preview", arguments.rows, arguments.seconds).show(
        arguments.rows, truncate=False
    )


def report(arguments: Arguments) -> None:
    """Rebuild the dashboard's datasets and the daily statistics from the lake's alerts, repairs included."""
    refresh_reports(_session(arguments), _build_lake(arguments))


def backfill(arguments: Arguments) -> None:
    """Recompute all alerts from Silver and the recovered payments, for example under new rules."""
    RepairJobs(
        _build_lake(arguments),
        rules=_build_rules(arguments),
        delay=arguments.delay_minutes,
    ).backfill(_session(arguments))


def compact(arguments: Arguments) -> None:
    """Rewrite Silver and the recovered payments, or some of their dates, into a few files per date."""
    account = RepairJobs(_build_lake(arguments)).compact(
        _session(arguments), arguments.dates
    )
    account.orderBy("eventDate", ascending=False).show()


def recover(arguments: Arguments) -> None:
    """Add the payments that came too late for the stream, and correct the alerts for them."""
    repairs = RepairJobs(
        _build_lake(arguments),
        _build_validation(arguments),
        _build_rules(arguments),
        arguments.delay_minutes,
    )
    repairs.recover(_session(arguments)).groupBy("change").count().show()


def query(arguments: Arguments) -> None:
    """Run a named query on an archive folder, and show or store its result."""
    result = catalogue()[arguments.name](_session(arguments), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows)


def queries(_: Arguments) -> None:
    """List the named queries."""
    for name, function in catalogue().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or the cluster's settings",
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[[Arguments], None], *groups: Callable[..., None]
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for add_group in groups:
            add_group(options)
        return options

    options = add(
        run, _lake_options, _connector_options, _validation_options, _rule_options
    )
    options.add_argument(
        "--follow", action="store_true", help="keep running after the backlog"
    )
    options.add_argument(
        "--copies",
        choices=[mode.value for mode in Copies],
        help="which copy of a payment to keep",
    )

    add(preview, _connector_options).add_argument("--rows", type=int, default=20)
    add(report, _lake_options)
    add(backfill, _lake_options, _rule_options)
    add(compact, _lake_options).add_argument(
        "--dates", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    add(recover, _lake_options, _validation_options, _rule_options)

    options = add(query)
    options.add_argument("name", choices=catalogue(), metavar="NAME")
    options.add_argument("data_dir", metavar="ARCHIVE")
    options.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    options.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add(queries)
    return parser


def _lake_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--lake", required=True, help="storage root of the tables and checkpoints"
    )
    options.add_argument("--table-format", default="parquet")


def _connector_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--format",
        required=True,
        help="Spark connector, such as kafka, text or parquet",
    )
    options.add_argument(
        "--option", action="append", default=[], type=_pair, metavar="KEY=VALUE"
    )
    options.add_argument(
        "--seconds", type=_seconds, help="stop listening after this long"
    )


def _validation_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--max-amount",
        type=float,
        default=DEFAULT_VALIDATION.high,
        help="least amount that is rejected",
    )
    options.add_argument(
        "--currencies",
        nargs="+",
        default=DEFAULT_VALIDATION.currencies,
        help="accepted currency codes",
    )


def _rule_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--window-minutes", type=_minutes, default=DEFAULT_RULES.window
    )
    options.add_argument(
        "--sigma-factor", type=float, default=DEFAULT_RULES.sigma_factor
    )
    options.add_argument(
        "--amount-limit", type=float, default=DEFAULT_RULES.amount_limit
    )
    options.add_argument(
        "--delay-minutes",
        type=_minutes,
        default=WATERMARK_DELAY,
        help="how long streams wait for late rows",
    )


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _minutes(text: str) -> timedelta:
    return float(text) * MINUTE


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _session(arguments: Arguments) -> SparkSession:
    return build_session(arguments.master)


def _build_lake(arguments: Arguments) -> Lake:
    return Lake(arguments.lake, arguments.table_format)


def _build_validation(arguments: Arguments) -> Validation:
    return Validation(
        high=arguments.max_amount,
        currencies=tuple(code.upper() for code in arguments.currencies),
    )


def _build_rules(arguments: Arguments) -> Rules:
    return Rules(
        arguments.window_minutes, arguments.sigma_factor, arguments.amount_limit
    )


def _read_messages(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return read_message_stream(spark, arguments.format, dict(arguments.option))
