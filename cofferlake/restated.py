"""Reference implementation of the jobs' logic in plain DuckDB SQL, for testing and documentation.

Each ``sql/<name>.sql`` next to a package's code is a single ``SELECT`` over the extract tables and
other such files, which it references as tables. The SQL favours the straightforward formulation over
the scalable one, so that it is independent of the Spark plans. It uses the jobs' default parameters
and expects a UTC session time zone.
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent


def load_sql_definitions(token_key: str, *extra_dirs: Path) -> dict[str, str]:
    """Load all SQL files in the library and ``extra_dirs``, keyed by name, with ``:token_key`` substituted."""
    key_literal = "'" + token_key.replace("'", "''") + "'"
    return {
        path.stem: path.read_text(encoding="utf-8").replace(":token_key", key_literal)
        for directory in (SQL_LIBRARY_DIR, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }


def prepend_ctes(sql: str, definitions: Mapping[str, str]) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in definitions and name not in ctes:
                collect_dependencies(definitions[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{definitions[name]})"

    collect_dependencies(sql)
    return "WITH " + ",\n".join(ctes.values()) + "\n" + sql if ctes else sql
