"""Reference DuckDB SQL that defines the expected result of each query.

The statements are stored in ``sql`` folders next to the Spark code and serve as executable
specifications: the tests compare each query against its spec. ``${name}`` includes another
statement.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether the query has a SQL spec. Estimates and model scores have none."""
    return name in _find_spec_files()


def load_spec(name: str) -> str:
    """Load the SQL spec ``name`` and recursively expand its includes."""
    template = Template(_find_spec_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {include: load_spec(include) for include in template.get_identifiers()}
    )
