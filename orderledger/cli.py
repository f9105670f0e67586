"""Command-line interface: ``python -m orderledger JOB DATA_DIR [--out-dir DIR] [options]``.

A job's keyword-only parameters are exposed as options. The exit code is 1 if the job validated the store and
found an actionable error, or if one of its files or exports failed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from orderledger.catalog import discover_jobs
from orderledger.plans.run_log import STATUS_NOTE
from orderledger.session import build_session
from orderledger.store import Store

_JOBS_WITH_STATUS = (
    "inbox_run",
    "daily_run",
    "delivery_update_run",
    "retry_files",
    "backfill_run",
    "validation_run",
)
# argparse settings by parameter type annotation. An empty string disables an optional filter.
_OPTION_TYPES = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "bool | None": {"action": argparse.BooleanOptionalAction},
    "float": {"type": float},
    "int": {"type": int},
    "int | None": {"type": int},
    "date | None": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "str": {},
    "str | None": {"type": lambda value: value or None},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderledger", description="Order reconciliation and sales analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            job_name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        params = inspect.signature(job).parameters
        requires_out_dir = params["out_dir"].default is inspect.Parameter.empty
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--out-dir",
            required=requires_out_dir,
            help="folder of the tables and files that jobs write",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        for param in params.values():
            if param.kind is param.KEYWORD_ONLY and param.annotation in _OPTION_TYPES:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **_OPTION_TYPES[param.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, out_dir, num_rows = (
        options.pop(key) for key in ("job", "data_dir", "out_dir", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("orderledger").setLevel(logging.INFO)

    spark = build_session()
    out_dir = out_dir or Store(spark, data_dir).out_dir
    discover_jobs()[job_name](spark, data_dir, out_dir, **options).show(
        num_rows, truncate=False
    )
    has_status = job_name in _JOBS_WITH_STATUS and not options.get("dry_run")
    return int(
        has_status and Store(spark, data_dir, out_dir).notes[STATUS_NOTE] != "ok"
    )
