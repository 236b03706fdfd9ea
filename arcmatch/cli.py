"""Command-line interface. Run with ``python -m arcmatch <command>`` or through spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arcmatch.catalog import all_queries
from arcmatch.functions.grid import LADDERS
from arcmatch.functions.sphere import STANDARD_RADII_KM, validate_radius
from arcmatch.jobs.daily_matches import run_daily_matches
from arcmatch.jobs.ingest import run_load
from arcmatch.jobs.pairs import PointSource, run_distance_join
from arcmatch.jobs.scenarios import (
    generate_random_scenarios,
    run_grid_join,
    run_radius_sweep,
)
from arcmatch.operators.points import InvalidInputError
from arcmatch.session import build_session
from arcmatch.sources.files import FORMATS, read_files, write_files
from arcmatch.sources.tables import SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("arcmatch").setLevel(logging.INFO)
    try:
        args.run(args)
    except InvalidInputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _join(args: argparse.Namespace) -> None:
    """Join two point tables and write all pairs within a radius."""

    def build_source(side: str) -> PointSource:
        suffixes = ("", "_label", "_id", "_name", "_lat", "_lon", "_format", "_schema")
        return PointSource(*(getattr(args, side + suffix) for suffix in suffixes))

    run_distance_join(
        build_session(),
        build_source("left"),
        build_source("right"),
        args.radius_km,
        args.output,
        on_invalid=args.on_invalid,
        file_format=args.format,
    )


def _cmd_grid_join(args: argparse.Namespace) -> None:
    """Join two point tables, per scenario if present, on a grid from a resolution ladder."""
    run_grid_join(
        *_read_scenarios(build_session(), args),
        args.radius_km,
        args.ladder,
        args.output,
    )


def _cmd_sweep(args: argparse.Namespace) -> None:
    """Report grids, candidates and matches of two point tables for every radius and ladder."""
    run_radius_sweep(
        *_read_scenarios(build_session(), args), args.radii_km, args.output
    )


def _cmd_study(args: argparse.Namespace) -> None:
    """Run the sweep on uniform random points over the three standard extents."""
    scenario_dfs = generate_random_scenarios(
        build_session(), args.sizes, seed=args.seed
    )
    run_radius_sweep(*scenario_dfs, args.radii_km, args.output)


def _cmd_load(args: argparse.Namespace) -> None:
    """Parse a table of raw CSV lines into points and quarantine the invalid lines."""
    lines = read_files(build_session(), args.lines, SCHEMAS["point_lines"])
    run_load(lines, args.output, strict=args.strict)


def _cmd_backfill(args: argparse.Namespace) -> None:
    """Backfill the daily match table from the searches that arrived in a date range."""
    spark = build_session()
    searches = read_files(spark, args.searches, SCHEMAS["searches"])
    hotels = read_files(spark, args.hotels, SCHEMAS["hotels"])
    run_daily_matches(searches, hotels, args.first, args.last, args.output)


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory and write its result."""
    options = dict(args.set) | ({"output": args.keep_in} if args.keep_in else {})
    result = all_queries()[args.name].run(build_session(), args.data_dir, **options)
    write_files(result, args.output, args.format)


def _cmd_list(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    sys.stdout.write(
        "".join(f"{name}: {q.summary}\n" for name, q in sorted(all_queries().items()))
    )


def _read_scenarios(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    return [spark.read.parquet(path) for path in (args.left, args.right)]


def _radius(text: str) -> float:
    try:
        return validate_radius(float(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="arcmatch", description="Great-circle joins on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    join = add_command("join", _join, "left", "right", "output")
    join.add_argument("--radius-km", type=_radius, required=True)
    join.add_argument("--on-invalid", choices=("drop", "fail"), default="drop")
    join.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the output"
    )
    for side in ("left", "right"):
        join.add_argument(
            f"--{side}-label", default=side, help="prefix of its output columns"
        )
        for column in ("id", "name", "lat", "lon"):
            join.add_argument(f"--{side}-{column}", default=column, metavar="COLUMN")
        join.add_argument(f"--{side}-format", choices=FORMATS, default="parquet")
        join.add_argument(f"--{side}-schema", metavar="DDL")

    grid_join = add_command("grid-join", _cmd_grid_join, "left", "right", "output")
    grid_join.add_argument("--radius-km", type=_radius, required=True)
    grid_join.add_argument("--ladder", choices=sorted(LADDERS), required=True)

    sweep = add_command("sweep", _cmd_sweep, "left", "right", "output")
    study = add_command("study", _cmd_study, "output")
    for subparser in (sweep, study):
        subparser.add_argument(
            "--radii-km", type=_radius, nargs="+", default=STANDARD_RADII_KM
        )
    study.add_argument(
        "--sizes", type=int, nargs="+", default=[100_000], help="points per side"
    )
    study.add_argument("--seed", type=int, default=0)

    load = add_command("load", _cmd_load, "lines", "output")
    load.add_argument("--strict", action="store_true", help="fail on a bad line")

    backfill = add_command("backfill", _cmd_backfill, "searches", "hotels", "output")
    for flag in ("--first", "--last"):
        backfill.add_argument(
            flag, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
        )

    query = add_command("query", _cmd_query)
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("output")
    query.add_argument("--format", choices=FORMATS, default="parquet")
    query.add_argument(
        "--set", type=_parse_parameter, nargs="+", default=[], metavar="NAME=NUMBER"
    )
    query.add_argument(
        "--keep-in", metavar="FOLDER", help="for the tables or models it stores"
    )

    add_command("list", _cmd_list)
    return parser
