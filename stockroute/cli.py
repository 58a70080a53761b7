"""Command-line interface: ``python -m stockroute JOB [DATE] --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from stockroute.jobs import (
    DAILY_JOBS,
    JOB_GROUPS,
    build_job_arguments,
    run_jobs_by_name,
)
from stockroute.session import build_session
from stockroute.storage import scratch


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value.lower() if value in ("True", "False") else value)
    except json.JSONDecodeError:
        return name, value


def _format_job_list() -> str:
    lines = []
    for title, jobs in JOB_GROUPS.items():
        lines += [
            "",
            f"{title}:",
            *[f"  {job.__name__:<32} {job.__doc__.splitlines()[0]}" for job in jobs],
        ]
    return "\n".join(lines).replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockroute",
        description="Run supply-chain jobs over an ERP extract.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "jobs", help="a job, several separated by commas, or 'daily' for the daily run"
    )
    parser.add_argument(
        "date",
        nargs="?",
        help="YYYY-MM-DD; by default today, or a load sheet's next delivery day",
    )
    parser.add_argument(
        "--source",
        help="folder of the ERP extract or of its versions, or database:NAME",
    )
    parser.add_argument("--output", required=True, help="folder to write under")
    parser.add_argument("--start", help="first day, for a job that covers a period")
    parser.add_argument("--end", help="the day after that period")
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print the first N rows of each result",
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's option, as text or JSON",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job_names = DAILY_JOBS if args.jobs == "daily" else args.jobs.split(",")
    period = {
        bound: getattr(args, bound)
        for bound in ("start", "end")
        if getattr(args, bound) is not None
    }
    options = dict(args.set) | period
    try:
        for name in job_names:
            build_job_arguments(name, args.source, args.date, args.output, **options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stockroute").setLevel(logging.INFO)
    spark = build_session()
    with scratch():
        counts_df = run_jobs_by_name(
            spark, args.source, job_names, args.date, args.output, args.show, **options
        )
        for job, row_count in counts_df.collect():
            print(f"{job}: {row_count} rows")
