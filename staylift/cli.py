"""Identify members whose churn can be prevented by outreach."""

from __future__ import annotations

import argparse
import dataclasses
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from staylift.functions.times import TimeWindow
from staylift.jobs import delivery_check, ingest, scoring, training
from staylift.models.learners import Boosting
from staylift.models.xlearner import XLearner
from staylift.operators.cleaning import Rules
from staylift.plans import catalog
from staylift.runtime import build_session
from staylift.schema import WINDOW_END
from staylift.sources.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("staylift").setLevel(logging.INFO)
    options.run(build_session(), options)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model on the CSV files in train/ and evaluate it on train/ and test/."""
    params = Boosting(
        **{f.name: getattr(options, f.name) for f in dataclasses.fields(Boosting)}
    )
    learner = (XLearner.hard_labels if options.hard_labels else XLearner.boosted)(
        params
    )
    training.train_and_report(
        spark,
        options.data_folder,
        options.output_folder,
        learner,
        _build_rules(options),
        options.strict,
        options.window_end,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank the members in a folder of CSV files with a trained model. Labels are not required."""
    scoring.score_folder(
        spark,
        options.data_folder,
        options.model_folder,
        options.output_folder,
        _build_rules(options),
        options.strict,
        options.window_end,
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a folder of CSV files into cleaned, typed Parquet tables."""
    tables = ingest.ingest_folder(
        spark,
        options.data_folder,
        options.output_folder,
        _build_rules(options),
        options.strict,
    )
    ingest.describe(spark, tables).show(len(tables), truncate=False)


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a folder of CSV files for unclosed quotes, wrong field counts and invalid keys."""
    delivery_check.check_delivery(
        spark, options.data_folder, options.output_folder
    ).show()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables and write the result."""
    output_dir = f"{options.output_folder}/{options.query.__name__}"
    query_kwargs = {"output": output_dir} if catalog.writes_files(options.query) else {}
    result = options.query(spark, options.data_folder, **query_kwargs)
    write_table(result, output_dir, "result").show(truncate=False)


def _build_rules(options: argparse.Namespace) -> Rules:
    window = TimeWindow(options.first_time, options.last_time)
    return Rules(window=window, window_web_visits=options.window_web_visits)


def _build_parser() -> argparse.ArgumentParser:
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}

    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument("--data-folder", required=True, help="where the input is")
    io_args.add_argument(
        "--output-folder", default="output", help="default: %(default)s"
    )

    load_args = argparse.ArgumentParser(add_help=False, parents=[io_args])
    load_args.add_argument(
        "--first-time", **time_kwargs, help="drop earlier app sessions and claims"
    )
    load_args.add_argument(
        "--last-time", **time_kwargs, help="drop later app sessions and claims"
    )
    load_args.add_argument(
        "--window-web-visits", action="store_true", help="bound page views too"
    )
    load_args.add_argument(
        "--strict", action="store_true", help="stop at a bad record or time"
    )

    window_args = argparse.ArgumentParser(add_help=False)
    window_args.add_argument(
        "--window-end", **time_kwargs, default=WINDOW_END, help="default: %(default)s"
    )

    parser = argparse.ArgumentParser(prog="staylift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    train = commands.add_parser(
        "train", parents=[load_args, window_args], help=_train.__doc__
    )
    train.set_defaults(run=_train)
    train.add_argument(
        "--hard-labels", action="store_true", help="predict classes in both stages"
    )
    for field in dataclasses.fields(Boosting):
        flag = "--" + field.name.replace("_", "-")
        default = field.default
        train.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )

    score = commands.add_parser(
        "score", parents=[load_args, window_args], help=_score.__doc__
    )
    score.set_defaults(run=_score)
    score.add_argument(
        "--model-folder", required=True, help="the output folder of 'train'"
    )

    commands.add_parser(
        "ingest", parents=[load_args], help=_ingest.__doc__
    ).set_defaults(run=_ingest)
    commands.add_parser("check", parents=[io_args], help=_check.__doc__).set_defaults(
        run=_check
    )

    query = commands.add_parser("query", help=_query.__doc__)
    query_commands = query.add_subparsers(required=True, metavar="NAME")
    for name, query_fn in catalog.discover_queries().items():
        description = catalog.get_query_description(query_fn).replace("%", "%%")
        subparser = query_commands.add_parser(name, parents=[io_args], help=description)
        subparser.set_defaults(run=_query, query=query_fn)
    return parser
