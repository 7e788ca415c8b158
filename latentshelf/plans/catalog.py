"""Look up the predefined queries and their SQL statements by name."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

AREAS = (
    "ingestion",
    "linking",
    "profiling",
    "preparation",
    "training",
    "experiments",
    "serving",
    "evaluation",
    "cold_start",
    "exploration",
)

_PLANS_DIR = Path(__file__).parent
_SHARED_VIEWS_PATH = _PLANS_DIR / "shared_views.sql"


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{area}.queries") for area in AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements(folder: Path = _PLANS_DIR) -> dict[str, str]:
    """Load each SQL file under `folder` as a self-contained DuckDB statement over the tables of a data directory."""
    views_sql = _SHARED_VIEWS_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{views_sql}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(folder.rglob("*.sql"))
        if path != _SHARED_VIEWS_PATH
    }
