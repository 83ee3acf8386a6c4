"""The command line: one subcommand for each job. Tables are Parquet, or CSV with ``--format csv``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from siftwell.models.dataset import PROBLEMS
from siftwell.operators.missing import STRATEGIES
from siftwell.operators.quality import quality_report
from siftwell.operators.splitting import DEFAULT_TEST_SHARE
from siftwell.operators.validation import validate
from siftwell.plans.cleaning import validate_and_clean
from siftwell.plans.customers import study_high_value_customers
from siftwell.plans.preprocessing import preprocess_csv
from siftwell.plans.retraining import retrain_by_period
from siftwell.plans.scoring import score_table
from siftwell.plans.training import train_best_model
from siftwell.session import build_session
from siftwell.sources.csv_tables import stage_csv_as_parquet
from siftwell.sources.experiments import ExperimentLog
from siftwell.sources.sample_customers import generate_sample_customers
from siftwell.sources.tables import format_table, write_table
from siftwell.streaming.ingest import ingest_exports

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def _read_input(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.format == "parquet":
        return spark.read.parquet(options.input)
    return stage_csv_as_parquet(
        spark, options.input, options.quarantine, options.multiline
    )


def _sample(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a table of made-up customers to try the other commands on."""
    write_table(generate_sample_customers(spark, options.rows), options.output)


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """List a table's missing values and repeated rows. The exit status is 1 if there are any."""
    issues = validate(_read_input(spark, options)).collect()
    for issue in issues:
        print(f"{issue.issue} in {issue.column_name}: {issue.n}")
    return 1 if issues else 0


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a table's quality report and write it to a JSON file."""
    print(format_table(quality_report(_read_input(spark, options), options.output)))


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store a table without repeated rows and with medians for missing numbers."""
    validate_and_clean(_read_input(spark, options), options.output, options.measures)


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn raw CSV into processed CSV: filled, rid of outliers, standardised and with date features."""
    preprocess_csv(
        spark,
        options.input,
        options.output,
        options.schema,
        options.exclude,
        options.outlier_columns,
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the CSV exports that have landed since the last run to a table, and quarantine their bad records."""
    ingest_exports(
        spark, options.input, options.schema, options.output, options.interval
    ).finish()


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare three models, tune the forest, evaluate it on held-out rows and save it."""
    settings = {
        name: getattr(options, name)
        for name in ("key", "exclude", "missing", "test_share", "problem")
    }
    run = train_best_model(
        _read_input(spark, options), options.target, options.output, **settings
    )
    if options.experiment_log:
        ExperimentLog(spark, options.experiment_log).record(
            [run.as_experiment(options.target)]
        )
    print(format_table(run.summary()))


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store a table with the predictions of a saved model."""
    score_table(
        _read_input(spark, options), options.model, options.output, options.keep
    )


def _retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit, test, save and log a linear model for each period, learned from the periods before it."""
    table = _read_input(spark, options).drop(*options.exclude)
    print(
        format_table(
            retrain_by_period(
                table, options.target, options.period, options.output, options.target
            )
        )
    )


def _study(spark: SparkSession, options: argparse.Namespace) -> None:
    """Explore a customer table, train two models for high value, evaluate both and save the forest."""
    study_high_value_customers(_read_input(spark, options), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="siftwell", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *paths: str, reads_table: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(path)
        if reads_table:
            added.add_argument(
                "--format",
                choices=("parquet", "csv"),
                default="parquet",
                help="that of the input",
            )
            added.add_argument(
                "--quarantine",
                metavar="PATH",
                help="where broken CSV records go instead of failing",
            )
            added.add_argument(
                "--multiline",
                action="store_true",
                help="quoted CSV fields may hold line breaks",
            )
        return added

    def add_columns(
        command: argparse.ArgumentParser,
        flag: str,
        meaning: str,
        default: tuple | None = None,
    ) -> None:
        command.add_argument(
            flag, nargs="+", metavar="COLUMN", default=default, help=meaning
        )

    add(_sample, "output", reads_table=False).add_argument(
        "--rows", type=int, default=1000
    )
    add(_validate, "input")
    add(_report, "input", "output")
    add_columns(
        add(_clean, "input", "output"),
        "--measures",
        "the numbers to fill; by default all",
    )

    preprocess = add(_preprocess, "input", "output", reads_table=False)
    preprocess.add_argument(
        "--schema",
        help="declared types, as in 'id bigint, amount double'; by default inferred",
    )
    add_columns(
        preprocess,
        "--exclude",
        "numbers to leave as they are, such as ids and the target",
        (),
    )
    add_columns(
        preprocess,
        "--outlier-columns",
        "where to look for outliers; by default the first two numbers",
    )

    ingest = add(_ingest, "input", "output", reads_table=False)
    ingest.add_argument(
        "--schema",
        required=True,
        help="declared types, as in 'id bigint, amount double'",
    )
    ingest.add_argument(
        "--interval", help="keep watching, and look this often, as in '1 minute'"
    )

    train = add(_train, "input", "output")
    train.add_argument("--target", required=True)
    train.add_argument(
        "--missing",
        choices=STRATEGIES,
        default="drop",
        help="what to do about missing numbers",
    )
    train.add_argument(
        "--test-share",
        type=float,
        default=DEFAULT_TEST_SHARE,
        help="the share of rows to hold out",
    )
    train.add_argument(
        "--problem",
        choices=PROBLEMS,
        default="auto",
        help="by default the target decides",
    )
    train.add_argument(
        "--experiment-log", metavar="PATH", help="a log to add this run to"
    )
    add_columns(
        train, "--key", "what identifies a row; without it the table is sorted once", ()
    )
    add_columns(train, "--exclude", "columns that are no features", ())

    add_columns(
        add(_score, "input", "model", "output"),
        "--keep",
        "the columns to store; by default all",
    )

    retrain = add(_retrain, "input", "output")
    retrain.add_argument("--target", required=True)
    retrain.add_argument("--period", required=True)
    add_columns(retrain, "--exclude", "columns that are no features", ())

    add(_study, "input", "output")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job, logging its progress, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("siftwell").setLevel(logging.INFO)
    return options.command(build_session(options.master), options) or 0
