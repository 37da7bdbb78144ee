"""Reference implementations of the queries in plain SQL.

The statements are stored in each package's ``sql`` directory. They target DuckDB and read views
named after the input tables. They are not optimized for scale and share no code with the Spark plans.
Tests compare the two implementations. Within a statement, ``$name`` expands to the statement of that name.
"""

from functools import cache
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


@cache
def statement(name: str) -> str:
    """Return the SQL for ``name`` with all referenced statements expanded recursively."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dependency: statement(dependency) for dependency in template.get_identifiers()}
    )
