"""The command line: run the study, prepare an export, or run any query by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from crosstally.catalog import QUERIES, get_query_description
from crosstally.plans.preparation.job import preprocess_export
from crosstally.plans.study.job import run_study
from crosstally.runtime.session import build_session
from crosstally.sources.csv_files import write_csv
from crosstally.sources.outputs import save_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with status 1 and a one-line error message."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {get_query_description(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("crosstally").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except (
        ValueError,
        FileExistsError,
        AnalysisException,
        SparkRuntimeException,
    ) as exc:
        raise SystemExit(f"crosstally: {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crosstally", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the queries and say what each returns")

    jobs = [
        (
            "study",
            run_study,
            "turn a raw CSV export into the encoded table and all result tables",
        ),
        ("prepare", preprocess_export, "turn a raw CSV export into the encoded table"),
    ]
    for name, job, help_text in jobs:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("export", help="a headed CSV file, or a folder of them")
        subparser.add_argument("output_dir")
        subparser.add_argument(
            "--time-format", help="Spark datetime pattern, if not M/d/yyyy H:mm"
        )
        subparser.set_defaults(action=partial(_process_export, job))

    run_parser = subparsers.add_parser("run", help="run one query on a data folder")
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument(
        "data_dir", help="the folder that holds the tables as NAME.parquet"
    )
    run_parser.add_argument(
        "--output-dir", help="where a job keeps its files, such as a quarantine"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result instead of showing it"
    )
    run_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.set_defaults(action=_run_query)
    return parser


def _process_export(
    job: Callable, spark: SparkSession, options: argparse.Namespace
) -> None:
    job(spark, options.export, options.output_dir, options.time_format)
    print(f"The results are in {options.output_dir}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.query]
    query_kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise ValueError(
            f"{options.query} writes no files of its own; use --save for its result"
        )
    result_df = query(spark, options.data_dir, **query_kwargs)
    if not options.save:
        result_df.show(options.rows, truncate=40)
    elif options.format == "csv":
        write_csv(result_df, options.save)
    else:
        save_table(result_df, options.save)
