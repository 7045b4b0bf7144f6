"""Command-line interface with one subcommand per job, exposing the job's parameters as options.

Results contain patient data, so rows are printed only on request.
"""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortlake.jobs import get_all_jobs
from cohortlake.session import get_session
from cohortlake.sources.csv_files import export_csv
from cohortlake.sources.tables import save_table
from cohortlake.streaming.feeds import Feed

SHEET_PREVIEW_ROWS = 1_000
ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for a type annotation, or None if it cannot be parsed from a string."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return (
            {"type": _limit, "metavar": "N|all"}
            if type_args == (int, NoneType)
            else _get_argparse_kwargs(type_args[0])
        )
    if origin in (Sequence, tuple):
        return {
            "type": ARG_PARSERS[type_args[0]],
            "nargs": len(type_args) if origin is tuple else "+",
        }
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": ARG_PARSERS[annotation]} if annotation in ARG_PARSERS else None


def _add_job_subcommand(subparsers: Any, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    subparser.set_defaults(job=job)
    signature = inspect.signature(job)
    for parameter in list(signature.parameters.values())[1:]:
        if parameter.annotation is Feed:
            subparser.add_argument(
                "--feed", required=True, help="folder in which the files arrive"
            )
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument("--state-partitions", type=int)
            subparser.add_argument(
                "--every", help="keep watching at this interval, such as '5 minutes'"
            )
        elif kwargs := _get_argparse_kwargs(parameter.annotation):
            required = parameter.default is parameter.empty
            default = getattr(parameter.default, "__name__", parameter.default)
            help_text = (
                None if required or default in (None, ()) else f"default: {default}"
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                help=help_text,
                **kwargs,
            )
    if signature.return_annotation is DataFrame:
        output_group = subparser.add_argument_group(
            "what to do with the result (default: count its rows)"
        )
        output_group.add_argument("--to-csv", metavar="FOLDER", help="export it as CSV")
        output_group.add_argument(
            "--to-table", metavar="FOLDER", help="store it as a Parquet table"
        )
        output_group.add_argument(
            "--show", type=int, metavar="N", help="print its first N rows"
        )


def _output_result(
    df: DataFrame, csv_path: str | None, table_path: str | None, show_rows: int | None
) -> None:
    if csv_path:
        print(f"Wrote {export_csv(df, csv_path).path}")
    if table_path:
        print(f"Stored {save_table(df, table_path).count()} rows in {table_path}")
    if show_rows:
        df.show(show_rows, truncate=False)
    if not (csv_path or table_path or show_rows):
        print(f"{df.count()} rows")


def _run_job(job: Callable, options: dict[str, Any]) -> None:
    spark = get_session(options.pop("master"))
    csv_path = options.pop("to_csv", None)
    table_path = options.pop("to_table", None)
    show_rows = options.pop(
        "show", SHEET_PREVIEW_ROWS if options.get("inspect") else None
    )
    if "feed" in options:
        stream_options = {
            name: options.pop(name)
            for name in ("files_per_batch", "every", "state_partitions")
            if name in options
        }
        options["feed"] = Feed(options["feed"], **stream_options)

    result = job(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        _output_result(result, csv_path, table_path, show_rows)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="cohortlake", description="Clinical cohort jobs on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, or all local cores)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in get_all_jobs().values():
        _add_job_subcommand(subparsers, job)
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cohortlake").setLevel(logging.INFO)
    try:
        _run_job(options.pop("job"), options)
    except (AnalysisException, LookupError, OSError, ValueError) as error:
        print(f"Error: {error}", file=sys.stderr)
        return 1
    return 0
