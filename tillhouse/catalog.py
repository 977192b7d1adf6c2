"""Registry of jobs by name. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.incremental import jobs as incremental_jobs
from tillhouse.maintenance import jobs as maintenance_jobs
from tillhouse.models import jobs as model_jobs
from tillhouse.plans import bronze_jobs, gold_jobs, silver_jobs
from tillhouse.quality import jobs as quality_jobs
from tillhouse.reports import jobs as report_jobs
from tillhouse.streaming import jobs as streaming_jobs

JOB_MODULES = (
    bronze_jobs,
    silver_jobs,
    gold_jobs,
    maintenance_jobs,
    incremental_jobs,
    streaming_jobs,
    quality_jobs,
    report_jobs,
    model_jobs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
