"""Reference DuckDB queries that define the expected output of each job.

Each ``.sql`` file is located next to the job it defines. The queries are not meant to scale;
they are short enough to review manually, and the tests compare the Spark jobs against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_SQL_FILES)


def definition(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``{other}`` with the query in ``other.sql``."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: definition(match[1]),
        _SQL_FILES[name].read_text("utf-8"),
    )
