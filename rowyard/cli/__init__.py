"""Command-line interface: ``python -m rowyard [JOB] --output LOCATION ...``."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowyard.cli import ingest, observe, upkeep
from rowyard.cli.options import Jobs
from rowyard.session import build_session

DEFAULT_JOB = "probe"


def parse_arguments(argv: Sequence[str]) -> Namespace:
    """Parse command-line arguments, falling back to the default job if none is specified."""
    parser = ArgumentParser(prog="rowyard", description="Route rows to many tables.")
    jobs = Jobs(parser, f"jobs (default: {DEFAULT_JOB})")
    for job_module in (ingest, upkeep, observe):
        job_module.register(jobs)
    first_arg = argv[0] if argv else "-"
    uses_default = first_arg.startswith("-") and first_arg not in ("-h", "--help")
    return parser.parse_args([DEFAULT_JOB, *argv] if uses_default else argv)


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowyard").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)
