"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from roundstats.plans import (
    curation,
    exploration,
    features,
    ingest,
    market,
    nicknames,
    panel,
    scoring,
    statistics,
    training,
    value,
)
from roundstats.streaming import market as market_streams
from roundstats.streaming import panel as panel_streams
from roundstats.streaming import round_files as file_streams
from roundstats.streaming import scoring as scoring_streams

Job = Callable[..., DataFrame]

# Every public function defined in these modules is registered as a job.
JOB_MODULES = (
    ingest,
    panel,
    curation,
    nicknames,
    statistics,
    value,
    exploration,
    market,
    features,
    training,
    scoring,
    file_streams,
    panel_streams,
    market_streams,
    scoring_streams,
)


def _get_module_jobs(module: ModuleType) -> dict[str, Job]:
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: job
        for name, job in functions.items()
        if job.__module__ == module.__name__ and name[0] != "_"
    }


JOBS: dict[str, Job] = {
    name: job
    for module in JOB_MODULES
    for name, job in _get_module_jobs(module).items()
}
