"""Job registry and the reference SQL that defines each job's expected output."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.pages.jobs",
    "plans.crawl.jobs",
    "plans.lake.jobs",
    "plans.bronze.jobs",
    "plans.warehouse.jobs",
    "plans.gold.jobs",
    "plans.quality.jobs",
    "plans.statistics.jobs",
    "plans.rankings.jobs",
    "plans.seasons.jobs",
    "plans.similarity.jobs",
    "plans.models.jobs",
    "streaming.crawl",
    "streaming.records",
)

JobRegistry = dict[str, Callable[..., DataFrame]]


def jobs() -> JobRegistry:
    """Return all jobs defined in `JOB_MODULES`, keyed by name."""
    return discover_jobs(*(import_module(f"careerlake.{name}") for name in JOB_MODULES))


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_sql(name: str) -> str:
    """Render the named SQL template as a single DuckDB statement over the input tables.

    Each `{{other}}` placeholder is replaced with the rendered `other.sql` as a subquery.
    """
    template = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
