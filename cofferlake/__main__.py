"""Command-line entry point: ``python -m cofferlake JOB [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import get_args, get_origin

from cofferlake.catalogue import JOBS
from cofferlake.session import build_session

_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}


def _add_job_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for a job parameter, skipping unsupported types."""
    value_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    if value_type not in _PARSERS:
        return
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=_PARSERS[value_type])
        return
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=_PARSERS[value_type],
        nargs="*" if get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def build_argument_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="cofferlake", description="Run one job of the bank's lakehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_job_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show its result or write it to Parquet."""
    options = vars(build_argument_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cofferlake").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
