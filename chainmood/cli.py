"""Command-line interface: `python -m chainmood JOB DATA_DIR [--output FOLDER] [job options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from chainmood.plans import (
    exploration,
    features,
    indicators,
    ingestion,
    live,
    prediction,
    quality,
    regimes,
    study,
)
from chainmood.session import build_session

JOB_MODULES = (
    study,
    ingestion,
    quality,
    indicators,
    exploration,
    features,
    regimes,
    prediction,
    live,
)

# Option parsers, keyed by the type of the default value. Lists are passed as JSON.
OPTION_PARSERS = {int: int, float: float, tuple: json.loads}
MAX_CELL_WIDTH = 120


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_option_parser(default: object) -> Callable[[str], object]:
    """Return the parser for an option. Named tuple configs take field overrides as JSON."""
    if hasattr(default, "_replace"):
        return lambda text: default._replace(**json.loads(text))
    return OPTION_PARSERS.get(type(default), str)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword argument."""
    parser = argparse.ArgumentParser(
        prog="chainmood", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="a folder of tables, vendor files or an export"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=get_option_parser(param.default),
                default=param.default,
                help="default: %(default)s" if param.default else None,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job, log its metrics, and print the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job, rows_to_show, save_path = (
        options.pop(name) for name in ("job", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chainmood").setLevel(logging.INFO)
    spark = build_session(f"chainmood {job.__name__}")
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.schema(result_df.schema).parquet(save_path)
    result_df.show(rows_to_show, truncate=MAX_CELL_WIDTH)
