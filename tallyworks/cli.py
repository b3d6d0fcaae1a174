"""Command-line interface with one subcommand per batch job. Arguments are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import (
    animals,
    features,
    finalists,
    grades,
    ingest,
    lines,
    profiles,
    rankings,
    robots,
    squads,
)
from tallyworks.jobs.result import log
from tallyworks.jobs.validation import validate_table
from tallyworks.session import build_session

JOBS = (
    ingest.ingest_matches,
    ingest.load_squads,
    ingest.describe_csv,
    ingest.load_csv,
    profiles.profile_table,
    validate_table,
    squads.scrape_squads,
    squads.scrape_caps,
    squads.scrape_then_build_features,
    squads.merge_fetches,
    features.build_team_features,
    features.build_modelling_table,
    features.reconcile_team_names,
    features.merge_matches,
    finalists.sample_training_rows,
    finalists.train_finalist_models,
    finalists.forecast_champions,
    finalists.score_candidates,
    rankings.resolve_brackets,
    animals.clean_animal_names,
    animals.scan_metadata,
    animals.repair_metadata,
    animals.clean_animal_sources,
    grades.validate_marks,
    grades.write_report_cards,
    grades.merge_marks,
    lines.recover_line,
    lines.train_lines,
    robots.report_cleaning_runs,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required job parameters become positional arguments; those with defaults become options."""
    parser = argparse.ArgumentParser(prog="tallyworks")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for name, parameter in _get_job_parameters(job).items():
            if parameter.annotation is DataFrame:
                subparser.add_argument(name, help="a Parquet path")
            elif dataclasses.is_dataclass(parameter.default):
                for field, default in dataclasses.asdict(parameter.default).items():
                    _add_option(subparser, field, default)
            elif parameter.default is not parameter.empty:
                _add_option(subparser, name, parameter.default)
            elif parameter.annotation is not SparkSession:
                subparser.add_argument(name, type=parameter.annotation)
    return parser


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding keyword-only ones, whose values can only be passed from Python."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is not parameter.KEYWORD_ONLY
    }


def _add_option(subparser: argparse.ArgumentParser, name: str, default: Any) -> None:
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        tuple: {"nargs": "*"},
    }
    kwargs = kwargs_by_type.get(type(default), {"type": type(default)})
    subparser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_job_arguments(
    job: Callable, args: dict[str, Any], spark: SparkSession
) -> dict[str, Any]:
    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is SparkSession:
            return spark
        if parameter.annotation is DataFrame:
            return spark.read.parquet(args[parameter.name])
        if dataclasses.is_dataclass(parameter.default):
            return parameter.annotation(
                **{
                    field: args[field]
                    for field in dataclasses.asdict(parameter.default)
                }
            )
        return args[parameter.name]

    return {
        name: resolve_argument(parameter)
        for name, parameter in _get_job_parameters(job).items()
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, log its report, and show the first rows of its table."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    job = args["job"]
    try:
        result = job(
            **_build_job_arguments(
                job,
                args,
                SparkSession.getActiveSession() or build_session(job.__name__),
            )
        )
    except (ValueError, EOFError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result:
        result.table.show(10, truncate=40)
