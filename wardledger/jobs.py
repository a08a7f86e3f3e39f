"""Job registry. A job is a public function that takes ``spark``, ``source`` and any options."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "sql", "streaming", "synthetic", "models")


@cache
def all_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (import_module(f"{__package__}.{name}") for name in _JOB_PACKAGES):
        for module_info in walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
