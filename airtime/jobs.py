"""Discovery of batch and streaming jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from airtime import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order.

    A job is a public function that returns a DataFrame and whose only positional parameters are
    `spark` and `source`, the raw table directory. Jobs that only read a stream omit `source`.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: job
                for name, job in members.items()
                if _is_job(job, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    spec = inspect.getfullargspec(member)
    return (
        not member.__name__.startswith("_")
        and spec.args in (["spark"], ["spark", "source"])
        and spec.annotations.get("return") is DataFrame
    )
