"""Run the cleaning job from the command line or through spark-submit, and print its counts and checks."""

from __future__ import annotations

import json
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from tidyledger.config import RunConfig
from tidyledger.plans.run import run, run_archives
from tidyledger.session import build_session
from tidyledger.storage import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the job. Every `RunConfig` field is exposed as a command-line option."""
    parser = ArgumentParser(
        prog="tidyledger", description=__doc__, argument_default=SUPPRESS
    )
    parser.add_argument(
        "input_path",
        help="a folder of CSV files, a CSV file, a ZIP archive or a packed folder",
    )
    parser.add_argument("output_dir", help="where the zones and the manifest go")
    parser.add_argument(
        "--archives",
        action="store_true",
        help="read the folder's ZIP archives, not its CSV files",
    )
    for name, default in asdict(RunConfig()).items():
        convert = date.fromisoformat if isinstance(default, date) else type(default)
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=convert, help=f"default: {default}"
        )
    options = vars(parser.parse_args(argv))
    input_path = options.pop("input_path")
    output_dir = options.pop("output_dir")
    job = run_archives if options.pop("archives", False) else run
    config = RunConfig(**options)

    spark = build_session()
    with scratch_scope(spark):
        print(json.dumps(job(spark, input_path, output_dir, config).summary, indent=2))


if __name__ == "__main__":
    main()
