"""Job discovery. A job is a library function with the signature `run_<name>(spark, data_dir, ...)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "reports",
    "audits",
    "analysis",
    "plans",
    "streaming",
    "models",
    "listings",
)


def find_jobs(packages: Iterable[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Return the jobs defined in the given `cuadra` subpackages, keyed by name."""
    jobs = {}
    for package in (importlib.import_module(f"cuadra.{name}") for name in packages):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if name.startswith("run_") and function.__module__ == module_info.name:
                    if (
                        jobs.setdefault(name.removeprefix("run_"), function)
                        is not function
                    ):
                        raise ValueError(f"two jobs are called {name}")
    return jobs
