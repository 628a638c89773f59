"""Run one corpus job over a folder of tables and write its result."""

import argparse
from collections.abc import Sequence

from foyer.llm.queries import JOBS
from foyer.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="python -m foyer.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--inputs", required=True, metavar="DIR", help="the folder of corpus tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="DIR",
            help="a new Parquet folder for the result",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
