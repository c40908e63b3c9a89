"""Command-line interface: `halfstar list`, `run`, `study`, `ingest` and `load-lines`."""

from __future__ import annotations

import argparse
import inspect
import logging
import tempfile
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.ingest import ingest, load_rating_lines
from halfstar.plans.study import Study
from halfstar.queries import (
    effects,
    exploration,
    feeds,
    ingestion,
    learning,
    preparation,
    profiling,
    recommendation,
    submissions,
    tuning,
)
from halfstar.session import build_session, is_local
from halfstar.sources.archives import EXPORT_MEMBERS, Members, read_zip_files
from halfstar.sources.lines import read_text_lines
from halfstar.storage.publish import OutputFolder

QUERY_MODULES = (
    ingestion,
    preparation,
    profiling,
    exploration,
    effects,
    tuning,
    submissions,
    learning,
    recommendation,
    feeds,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in available_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = build_session(options.master)
    if is_local(spark) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    result_df = options.action(spark, options)
    if options.save:
        result_df.write.parquet(options.save)
        result_df = spark.read.parquet(options.save)
    result_df.show(options.show, truncate=60)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = available_queries()[options.name]
    if options.output is None:
        return query(spark, options.data)
    if "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} keeps no tables of its own; use --save to store its result"
        )
    return query(spark, options.data, options.output)


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    archives = read_zip_files(spark, options.archives, options.whole)
    folder = OutputFolder(spark, options.output)
    return Study.open(
        archives,
        folder,
        options.seed,
        Members(options.ratings_member, options.movies_member),
    ).run_all()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    archives = read_zip_files(spark, options.archives, options.whole)
    folder = OutputFolder(spark, options.output)
    return ingest(
        archives, folder, Members(options.ratings_member, options.movies_member)
    )


def _load_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    version = load_rating_lines(
        read_text_lines(spark, options.files), OutputFolder(spark, options.output)
    )
    return version.table("accepted")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--save",
        metavar="PATH",
        help="also write the result as Parquet to this new path",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="the number of rows to print"
    )

    zip_parser = argparse.ArgumentParser(add_help=False)
    zip_parser.add_argument(
        "--archives", required=True, help="the folder with the zip files"
    )
    zip_parser.add_argument(
        "--output", required=True, help="the job's folder; give it again to resume"
    )
    zip_parser.add_argument(
        "--whole",
        action="store_true",
        help="let Spark read each file whole, if Arrow can't reach it",
    )
    zip_parser.add_argument(
        "--ratings-member", default=EXPORT_MEMBERS.ratings, help="default: %(default)s"
    )
    zip_parser.add_argument(
        "--movies-member", default=EXPORT_MEMBERS.movies, help="default: %(default)s"
    )

    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics and prediction on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all queries")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one query over a data folder"
    )
    run_parser.add_argument("name", choices=available_queries(), metavar="NAME")
    run_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="where the job keeps its tables; give it again to resume"
    )
    run_parser.set_defaults(action=_run_query)

    study_parser = subparsers.add_parser(
        "study",
        parents=[common_parser, zip_parser],
        help="run the whole study on a folder of zip files",
    )
    study_parser.add_argument(
        "--seed", type=int, default=1, help="the seed of the validation draw"
    )
    study_parser.set_defaults(action=_run_study)

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[common_parser, zip_parser],
        help="load new zip files into one joined table",
    )
    ingest_parser.set_defaults(action=_ingest)

    lines_parser = subparsers.add_parser(
        "load-lines",
        parents=[common_parser],
        help="parse rating text files into a table",
    )
    lines_parser.add_argument(
        "--files", required=True, help="a text file, a folder of them, or a pattern"
    )
    lines_parser.add_argument(
        "--output", required=True, help="the folder for the accepted and rejected lines"
    )
    lines_parser.set_defaults(action=_load_lines)
    return parser
