"""Run a job from the command line: ``python -m riskward JOB --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from riskward.jobs import BATCH_JOBS, STREAMS, Stream
from riskward.session import build_session
from riskward.sources.files import write_csv
from riskward.sources.schemas import OPTIONAL_TABLES, TABLE_SCHEMAS
from riskward.sources.tables import Inputs, read_parquet_stream


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    all_jobs = BATCH_JOBS | {name: stream.job for name, stream in STREAMS.items()}
    job_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in all_jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="riskward",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    assignment_kwargs = {"type": _assignment, "action": "append", "default": []}
    parser.add_argument("job", choices=all_jobs, metavar="JOB")
    parser.add_argument(
        "--data", default=".", help="folder that holds the inputs as TABLE.parquet"
    )
    parser.add_argument(
        "--table",
        metavar="TABLE=PATH",
        help="read one input from elsewhere",
        **assignment_kwargs,
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="set a parameter of a batch job",
        **assignment_kwargs,
    )
    parser.add_argument(
        "--out",
        help="folder for what the job itself writes: tables, models, quarantines",
    )
    parser.add_argument(
        "--result",
        help="store the table that a batch job returns, as CSV if the path ends in .csv",
    )
    parser.add_argument(
        "--every", help='keep a stream running at an interval such as "1 minute"'
    )
    return parser


def _parameters(
    job: Callable[..., DataFrame], settings: dict[str, str]
) -> dict[str, Any]:
    """Convert settings to job kwargs, using the type of each default, or the annotation if the default is None."""
    param_types = {
        name: (
            get_args(parameter.annotation)[0]
            if parameter.default is None
            else type(parameter.default)
        )
        for name, parameter in list(
            inspect.signature(job, eval_str=True).parameters.items()
        )[2:]
    }
    if "out_dir" in settings and "out_dir" not in param_types:
        raise ValueError(
            f"{job.__name__} writes nothing itself; use --result to store its table"
        )
    if unknown := sorted(set(settings) - set(param_types)):
        raise ValueError(f"{job.__name__} has no parameter {', '.join(unknown)}")
    converters = {int: int, float: float, tuple: lambda text: tuple(text.split(","))}
    return {
        name: converters.get(param_types[name], str)(text)
        for name, text in settings.items()
    }


def _run_batch(
    job: Callable[..., DataFrame],
    inputs: Inputs,
    parameters: dict[str, Any],
    path: str | None,
) -> None:
    result_df = job(build_session(), inputs, **parameters)
    if not path:
        result_df.show()
    elif path.endswith(".csv"):
        write_csv(result_df, path)
    else:
        result_df.write.parquet(path)


def _run_stream(
    stream: Stream, inputs: Inputs, out_dir: str, every: str | None
) -> None:
    spark = build_session()
    stream_dfs = [
        read_parquet_stream(spark, inputs[table], table) for table in stream.arriving
    ]
    resources = [load(spark, inputs) for load in stream.resources]
    stream.job(spark, out_dir).start(
        *stream_dfs, *resources, every=every
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    overrides = dict(args.table)
    if unknown := sorted(set(overrides) - set(TABLE_SCHEMAS)):
        parser.error(
            f"unknown table {', '.join(unknown)}; the tables are {', '.join(TABLE_SCHEMAS)}"
        )
    inputs = {
        table: f"{args.data}/{table}.parquet"
        for table in TABLE_SCHEMAS
        if table not in OPTIONAL_TABLES
    } | overrides

    if stream := STREAMS.get(args.job):
        if not args.out or not set(stream.arriving) <= set(overrides):
            parser.error(
                f"{args.job} needs --out, and --table with a folder for {' and '.join(stream.arriving)}"
            )
        run = partial(_run_stream, stream, inputs, args.out, args.every)
    else:
        job = BATCH_JOBS[args.job]
        settings = dict(args.set) | ({"out_dir": args.out} if args.out else {})
        try:
            run = partial(
                _run_batch, job, inputs, _parameters(job, settings), args.result
            )
        except ValueError as error:
            parser.error(str(error))

    try:
        run()
    except AnalysisException as error:
        parser.exit(1, f"riskward: error: {error}\n")
