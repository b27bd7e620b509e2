"""Job discovery for the CLI and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("lendlake.plans", "lendlake.streaming")


def all_jobs() -> dict[str, Job]:
    """Return the job packages' public functions that take ``spark, source`` first, by name."""
    modules = (
        import_module(module_info.name)
        for package in _JOB_PACKAGES
        for module_info in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        )
    )
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "source"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job run with default arguments, if one exists."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
