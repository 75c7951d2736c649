"""Command-line entry point for running a single job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from cohortpay.plans import (
    classifiers,
    cleaning,
    deliveries,
    extracts,
    forecasts,
    publishing,
    records,
    reports,
    requests,
    salary_model,
    samples,
    scoring,
    training_sets,
)
from cohortpay.session import build_session
from cohortpay.streaming import records as record_streams
from cohortpay.streaming import salaries as salary_streams

JOB_MODULES = (
    reports,
    forecasts,
    requests,
    deliveries,
    extracts,
    publishing,
    cleaning,
    training_sets,
    salary_model,
    samples,
    classifiers,
    scoring,
    records,
    salary_streams,
    record_streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in the job modules whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    settings = [*args.set, *([f"output_dir={args.output}"] if args.output else [])]
    try:
        parameters = dict(_parse_parameter(job, setting) for setting in settings)
    except ValueError as error:
        parser.error(str(error))
    result_df = job(build_session(f"cohortpay {args.job}"), args.data_dir, **parameters)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="cohortpay",
        description="Run one job.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=discover_jobs(), metavar="job")
    parser.add_argument(
        "data_dir", help="the folder of input tables or delivered files"
    )
    parser.add_argument("--output", help="where the job stores its tables and models")
    parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; else its start is shown",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter, as text or JSON",
    )
    return parser


def _parse_parameter(job: Callable[..., DataFrame], setting: str) -> tuple[str, Any]:
    name, _, raw_value = setting.partition("=")
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.default is inspect.Parameter.empty:
        raise ValueError(f"{job.__name__} has no parameter {name!r}")
    if parameter.annotation in ("str", "str | None"):
        return name, raw_value
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value
