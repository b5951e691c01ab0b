"""Reference definitions of the plans in DuckDB SQL, over views named after the dataset's tables.

The SQL is written for readability and is independent of the Spark code; the tests compare their
results. Each plan is defined in `sql/<plan>.sql`, where a `${name}` placeholder expands to the
subquery in `sql/<name>.sql` or `sql/shared/<name>.sql`.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent / "sql"


def list_defined_plans() -> list[str]:
    """List the plans that have a SQL definition. Approximate plans and most models have none."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql_definition(name: str) -> str:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        key: f"(\n{load_sql_definition(key)})" for key in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
