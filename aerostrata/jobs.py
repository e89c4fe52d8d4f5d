"""Job registry: public functions whose only required arguments are ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from aerostrata import models, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: object) -> bool:
    if not inspect.isfunction(function) or function.__name__.startswith("_"):
        return False
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def _find_jobs() -> Iterator[Job]:
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(import_module(module_info.name), _is_job)
            yield from (job for _, job in members if job.__module__ == module_info.name)


def get_job_summary(job: Job) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())


JOBS: dict[str, Job] = {job.__name__: job for job in _find_jobs()}
