"""DuckDB reference queries over views of the corpus tables, for plans expressible in SQL."""

from importlib import resources


def load_sql_definition(plan: str) -> str:
    return (
        resources.files(__package__).joinpath("sql", f"{plan}.sql").read_text("utf-8")
    )
