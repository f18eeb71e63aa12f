"""Discovery of the built-in jobs and their reference SQL.

A job is a public function whose first parameters are ``spark`` and ``data_dir``. If its result can
be expressed in plain SQL, a DuckDB query over the input tables is stored alongside it as
``sql/<job>.sql``. The tests compare each job's output with the result of that query.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "jobs",
    "quality",
    "repair",
    "history",
    "market",
    "matching",
    "models",
    "streaming",
    "recipes",
)
_ROOT = Path(__file__).parent


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.iter_modules([str(_ROOT / package)]):
            module = importlib.import_module(
                f"{__package__}.{package}.{module_info.name}"
            )
            for name, function in vars(module).items():
                if inspect.isfunction(function) and _is_job(function, module.__name__):
                    jobs[name] = function
    return jobs


def sql_definition(name: str) -> str | None:
    """Load ``<name>.sql`` if it exists, expanding each ``${other}`` reference into a subquery."""
    path = _sql_files().get(name)
    if path is None:
        return None
    statement = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: "(\n" + sql_definition(match[1]) + ")", statement
    )


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _ROOT.glob("*/sql/*.sql")}


def _is_job(function: Callable, module_name: str) -> bool:
    return (
        function.__module__ == module_name
        and not function.__name__.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    )
