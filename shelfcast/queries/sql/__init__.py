"""Reference DuckDB SQL for each query, used by the tests to validate the Spark results.

Statements reference tables in the data directory by name and include other statements via `${name}`.
"""

from importlib import resources
from string import Template


def load_statement(name: str) -> str:
    """Load `<name>.sql`, recursively expanding included statements as subqueries."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    template = Template(sql)
    return template.substitute(
        {
            subquery: f"(\n{load_statement(subquery)})"
            for subquery in template.get_identifiers()
        }
    )
