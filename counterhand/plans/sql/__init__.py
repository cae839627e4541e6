"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The queries favour readability over speed: they compare all pairs and process sessions one turn at
a time. ``{{name}}`` includes the statement or fragment of that name, and ``{{name: x}}`` also
substitutes ``x`` for its ``<argument>`` placeholder.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: ([^{}]+))?\}\}")


def render_job_sql(name: str, argument: str = "") -> str:
    """Render the SQL template for the named job, expanding includes recursively."""
    source = files(__name__) / f"{name}.sql"
    if not source.is_file():
        source = files(__name__) / "parts" / f"{name}.sql"
    statement = (
        source.read_text(encoding="utf-8").strip().replace("<argument>", argument)
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: render_job_sql(match[1], match[2] or ""), statement
    )
