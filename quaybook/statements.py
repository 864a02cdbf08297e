"""Reference queries in DuckDB SQL for validating job results on data that fits on one machine.

Each query is a ``.sql`` file named after its job and stored next to the job's module. The queries
read the input tables as views and build on the definitions in ``parsed_tables.sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_statement(job: Callable) -> bool:
    """Return whether the job has a reference SQL query."""
    return "." in job.__module__ and _statement_path(job).is_file()


def load_statement(job: Callable) -> str:
    """Load the job's reference query, with the shared definitions prepended."""
    definitions = (files("quaybook") / "parsed_tables.sql").read_text("utf-8")
    return f"{definitions}\nSELECT * FROM (\n{_statement_path(job).read_text('utf-8')})"


def _statement_path(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
