"""CLI with one subcommand per job, ``quote`` to price a trip and ``seed`` to write dimensions."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from citytrips.ml.forest import DEFAULT_FOREST, ForestSettings
from citytrips.ml.model import PriceModel
from citytrips.ml.scoring import predict_trip_price
from citytrips.operators.routes import get_route_distances
from citytrips.plans import (
    dashboard,
    databases,
    incremental,
    ingest,
    quality,
    quoting,
    refresh,
    reporting,
    route_facts,
    training,
    warehouse,
)
from citytrips.session import build_session, object_store_settings
from citytrips.sources.inputs import Inputs
from citytrips.sources.lake import Lake
from citytrips.sources.seeds import write_standard_dimensions
from citytrips.streaming import requests, trips

JOB_MODULES = (
    refresh,
    ingest,
    warehouse,
    incremental,
    databases,
    quality,
    dashboard,
    reporting,
    route_facts,
    training,
    quoting,
    trips,
    requests,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a flag, scalar or integer list option, inferring its type from the default."""
    flag = f"--{name.replace('_', '-')}"
    help_text = f"default: {default}" if default else None
    if default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, type=int, nargs="+", default=default, help=help_text)
    else:
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "--data", dest="data_dir", required=True, help="folder of the input tables"
    )
    parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "lake_dir":
            parser.add_argument(
                "--lake", dest=name, help="root of the stored tables and models"
            )
        elif name == "settings":
            for setting, default in asdict(DEFAULT_FOREST).items():
                _add_option(parser, setting, default)
        elif parameter.default is not parameter.empty:
            _add_option(parser, name, parameter.default)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job, args = discover_jobs()[options.command], vars(options) | {"spark": spark}
    job_params = inspect.signature(job).parameters
    if "settings" in job_params:
        args["settings"] = ForestSettings(
            **{name: args[name] for name in asdict(DEFAULT_FOREST)}
        )
    result_df = job(**{name: args[name] for name in job_params})
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _quote(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lake(spark, options.lake)
    zones = (options.pickup_zone, options.dropoff_zone)
    saved_model = lake.models().serving()
    min_miles, max_miles, mean_miles = get_route_distances(
        lake.fact().read(), *zones
    ).values()
    distance = mean_miles if options.distance is None else options.distance
    model = PriceModel(spark, saved_model.forest_path)
    price = predict_trip_price(
        spark, model, distance, *zones, options.passengers, options.time
    )
    print(
        f"{price:.2f} $ for {distance} miles (model error: {saved_model.error_text()})"
    )
    if not min_miles <= distance <= max_miles:
        print(f"Atypical distance: this route takes {min_miles} to {max_miles} miles")


def _seed(spark: SparkSession, options: argparse.Namespace) -> None:
    write_standard_dimensions(Inputs(spark, options.data), options.zones_csv)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Each subcommand sets an ``action(spark, options)`` handler."""
    parser = argparse.ArgumentParser(
        "citytrips", description="Jobs on city taxi trips."
    )
    parser.add_argument(
        "--s3-endpoint", help="URL of the object store behind s3a:// paths"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        _add_job_options(job_parser, job)
        job_parser.set_defaults(action=_run_job)

    quote = subparsers.add_parser(
        "quote", help="Price one trip with a lake's model and history."
    )
    quote.add_argument("pickup_zone", type=int)
    quote.add_argument("dropoff_zone", type=int)
    quote.add_argument("--lake", required=True)
    quote.add_argument(
        "--distance", type=float, help="miles; default: the route's mean"
    )
    quote.add_argument("--passengers", type=int, help="default: 1")
    quote.add_argument("--time", help="such as '2026-01-31 23:00'; default: now")
    quote.set_defaults(action=_quote)

    seed = subparsers.add_parser(
        "seed", help="Write the dimension tables for New York's records."
    )
    seed.add_argument("zones_csv", help="the city's zone lookup file")
    seed.add_argument("--data", required=True, help="folder of the input tables")
    seed.set_defaults(action=_seed)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the process exits with a non-zero status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("citytrips").setLevel(logging.INFO)
    settings = object_store_settings(options.s3_endpoint) if options.s3_endpoint else {}
    options.action(build_session(f"citytrips {options.command}", settings), options)
