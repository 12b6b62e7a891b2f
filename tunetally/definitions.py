"""Reference SQL definitions, in DuckDB's dialect, that the queries are tested against.

Each definition is a `.sql` file in the `sql` folder next to the code it describes. It references
the dataset's tables by name and declares dependencies on other definitions in a `-- uses:` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build a runnable SQL statement for the definition `name`, with its dependencies as CTEs."""
    definitions: dict[str, str] = {}
    _collect_dependencies(name, definitions)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, definitions: dict[str, str]) -> None:
    if name in definitions:
        return
    matches = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise KeyError(
            f"Expected one SQL definition named {name}, found {len(matches)}"
        )
    sql = matches[0].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            _collect_dependencies(dependency.strip(), definitions)
    definitions[name] = sql
