"""The result type returned by every job."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("tallyworks")


@dataclass(frozen=True)
class JobResult:
    """A job's main output `table` and summary metrics. All output files are written before the job returns."""

    table: DataFrame
    report: dict[str, Any]


def finish_job(job: str, table: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it with the output table as a `JobResult`."""
    for name, value in report.items():
        log.info("%s: %s = %s", job, name, value)
    return JobResult(table, report)
