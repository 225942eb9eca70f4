"""Command-line interface: ``python -m fleetfit.llm JOB --input FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from fleetfit.llm.jobs import JOBS
from fleetfit.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "fleetfit.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the Parquet result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = build_session(f"fleetfit {options.job.__name__}")
    options.job(spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
