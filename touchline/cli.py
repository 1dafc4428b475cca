"""Run a job from the command line: `python -m touchline <job> --input DIR --output DIR`."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from touchline.catalog import Jobs, discover_jobs
from touchline.runtime import build_session
from touchline.sources.tables import write_table


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> DataFrame:
    """Run a job from `offered` (default: the league jobs) and show the first rows of its result.

    Jobs that write their own tables use `--output` as the output directory. For other jobs, the
    result is written to `--output`, if given, as a table named after the job.
    """
    offered = offered or discover_jobs()
    options = vars(_build_parser(offered).parse_args(argv))
    job = offered[options["job"]]
    out_dir = options["output"]
    job_kwargs = {
        name: _resolve_option(name, default, options)
        for name, default in _get_job_defaults(job).items()
    }

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"touchline {job.__name__}")
    if _writes_output(job):
        result = job(spark, options["input"], out_dir, **job_kwargs)
    else:
        result = job(spark, options["input"], **job_kwargs)
        if out_dir:
            result = write_table(result, out_dir, job.__name__)
    if options["show"]:
        result.show(options["show"], truncate=40)
    return result


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in offered.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=_writes_output(job), help="folder to write to"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for parameter, default in _get_job_defaults(job).items():
            _add_option(subparser, parameter, default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default) -> None:
    if dataclasses.is_dataclass(default):
        for field in dataclasses.asdict(default).items():
            _add_option(parser, *field)
        return
    if isinstance(default, bool):
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        option_kwargs = {"nargs": "+", "type": type(default[0])}
    else:
        option_kwargs = {"type": str if default is None else type(default)}
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help="default: %(default)s", **option_kwargs
    )


def _get_job_defaults(job: Callable) -> dict:
    """Return a job's parameter defaults, excluding `spark`, `data_dir` and `out_dir`."""
    _spark, _data_dir, *parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.name != "out_dir"}


def _resolve_option(name: str, default, options: dict):
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{field: options[field] for field in dataclasses.asdict(default)}
        )
    return options[name]


def _writes_output(job: Callable) -> bool:
    return "out_dir" in inspect.signature(job).parameters
