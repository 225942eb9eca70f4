"""Command-line interface: ``python -m fleetfit JOB --input FOLDER --output FOLDER [options]``."""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date

from fleetfit.catalog import JOB_REGISTRY
from fleetfit.runtime import build_session
from fleetfit.sources.store import Store

_COMMON_PARAMETERS = ("spark", "data_dir", "out_dir")


def _get_argument_converter(annotation: type) -> Callable[[str], object]:
    arg_type = (typing.get_args(annotation) or [annotation])[0]
    return arg_type.fromisoformat if issubclass(arg_type, date) else arg_type


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetfit", description="Capacity analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOB_REGISTRY.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to publish tables in"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _COMMON_PARAMETERS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_get_argument_converter(parameter.annotation),
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and publish its result as the table ``<job>_result``."""
    options = vars(build_parser().parse_args(argv))
    name, data_dir, out_dir, num_rows = (
        options.pop(key) for key in ("job", "input", "output", "show")
    )
    spark = build_session(f"fleetfit {name}")
    try:
        result_df = JOB_REGISTRY[name](spark, data_dir, out_dir, **options)
    except ValueError as error:
        print(f"fleetfit: {error}", file=sys.stderr)
        return 1
    store = Store(spark, out_dir)
    with store.publish() as transaction:
        result_df = transaction.replace(f"{name}_result", result_df)
    if num_rows:
        result_df.show(num_rows, truncate=False)
    print(f"Tables in {out_dir}: {', '.join(store.names())}")
    return 0
