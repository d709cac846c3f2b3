"""Command-line interface. Run `python -m lapsewatch <command>`, or pass the same arguments via `spark-submit`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import read_config
from lapsewatch.operators.report import DISPLAY_NAMES
from lapsewatch.plans import feature_table, scoring, training
from lapsewatch.queries import (
    engagement,
    experiments,
    features,
    modelling,
    monitoring,
    stages,
    upkeep,
)
from lapsewatch.queries.programme import Programme
from lapsewatch.session import get_session
from lapsewatch.sources.scratch import write_table
from lapsewatch.streaming.base import AVAILABLE_NOW_TRIGGER
from lapsewatch.streaming.launch import STREAMS, run_stream


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            features,
            modelling,
            experiments,
            monitoring,
            engagement,
            upkeep,
            stages,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:30} {function.__doc__}")
        return
    spark = get_session(
        f"lapsewatch {args.command}",
        dict(setting.split("=", 1) for setting in args.conf),
    )
    try:
        result_df = args.job(spark, args)
    except ValueError as error:
        parser.exit(1, f"lapsewatch: {error}\n")
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(args.show, truncate=False)


def _features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return feature_table.features_from_exports(
        spark,
        args.submissions,
        args.course_structure,
        args.first_course_day,
        args.admin_ids,
        args.multiline,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return training.train_and_evaluate(
        spark, args.config, args.run_log, args.save_model, args.multiline
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return scoring.score_at_checkpoint(
        spark, read_config(spark, args.config), args.multiline
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = args.submissions, args.course_structure, args.gradebook
    settings = args.first_course_day, args.admin_ids, args.checkpoint, args.threshold
    return scoring.risk_report(
        spark,
        *paths,
        *settings,
        dict(zip(DISPLAY_NAMES, args.captions)),
        args.multiline,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_queries()[args.name](spark, args.data_dir)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    return run_stream(
        args.name,
        Programme(spark, args.data_dir),
        args.landing,
        args.state,
        args.model,
        trigger,
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to show (default: 50)",
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether answers may hold line breaks; without them, large submission files are split over tasks",
    )

    exports_parser = argparse.ArgumentParser(add_help=False, parents=[csv_parser])
    exports_parser.add_argument(
        "--submissions", required=True, help="CSV file, folder or glob"
    )
    exports_parser.add_argument(
        "--course-structure", required=True, help="CSV file, folder or glob"
    )
    exports_parser.add_argument(
        "--first-course-day", required=True, type=date.fromisoformat
    )
    exports_parser.add_argument(
        "--admin-ids", nargs="*", type=int, default=[], help="accounts to leave out"
    )

    config_parser = argparse.ArgumentParser(add_help=False, parents=[csv_parser])
    config_parser.add_argument(
        "--config", required=True, help="YAML file with the ten job settings"
    )

    parser = argparse.ArgumentParser(
        prog="lapsewatch", description="Learner engagement and churn analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, parents=[*parents, common])
        subparser.set_defaults(job=job)
        return subparser

    add_command(
        "features",
        _features,
        "build the feature table from CSV exports",
        exports_parser,
    )
    train = add_command("train", _train, "backtest the configured model", config_parser)
    train.add_argument(
        "--run-log", help="folder of the experiment log, needed when tracking is on"
    )
    train.add_argument(
        "--save-model", help="new folder in which to store the fitted model"
    )
    add_command(
        "score",
        _score,
        "score the learners at the configured checkpoint",
        config_parser,
    )
    report = add_command(
        "report", _report, "rank the learners short of the certificate", exports_parser
    )
    report.add_argument("--gradebook", required=True, help="CSV file, folder or glob")
    report.add_argument("--checkpoint", required=True, type=date.fromisoformat)
    report.add_argument(
        "--threshold",
        required=True,
        type=float,
        help="points needed for the certificate",
    )
    report.add_argument(
        "--captions",
        nargs=2,
        default=DISPLAY_NAMES.values(),
        metavar=("POINTS", "RISK"),
        help="names of the two columns",
    )
    query = add_command(
        "query", _query, "run a named query on a folder of Parquet tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    stream = add_command(
        "stream", _stream, "keep a table current while Parquet exports land"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "data_dir", help="folder with the course_structure and course_admins tables"
    )
    stream.add_argument(
        "--landing", required=True, help="folder in whose subfolders new files land"
    )
    stream.add_argument(
        "--state",
        required=True,
        help="the job's own folder; give the same one to resume",
    )
    stream.add_argument("--model", help="a saved model, for risk_scores")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 hour"'
    )
    commands.add_parser("list", help="list the named queries")
    return parser
