"""Run a built-in job or report on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tidyledger.queries import (
    deliveries,
    market,
    models,
    quality,
    runs,
    sources,
    streams,
    transactions,
    zones,
)
from tidyledger.session import build_session
from tidyledger.storage import scratch_scope

RESALE_MODULES = (
    zones,
    runs,
    sources,
    quality,
    deliveries,
    streams,
    transactions,
    market,
    models,
)


def discover_queries(
    modules: Sequence[ModuleType] = RESALE_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = RESALE_MODULES
) -> None:
    """Run the CLI, exposing each query as a subcommand with its docstring as help text."""
    parser = ArgumentParser(prog="tidyledger-query", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in discover_queries(modules).items():
        summary = query.__doc__.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=query.__doc__)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "output_dir",
            help="gets the result, as 'result', and whatever else the job writes",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    accepts_output_dir = "output_dir" in inspect.signature(args.query).parameters

    spark = build_session(f"tidyledger {args.query.__name__}")
    with scratch_scope(spark):
        result = args.query(
            spark, args.data_dir, *([args.output_dir] if accepts_output_dir else [])
        )
        result.write.mode("overwrite").parquet(f"{args.output_dir}/result")


if __name__ == "__main__":
    main()
