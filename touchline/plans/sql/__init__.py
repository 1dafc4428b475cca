"""What the queries return, stated a second time in plain DuckDB SQL. The tests compare the two.

`<name>.sql` states the query of that name over views of the input tables. `$name` inside a file
stands for another file, from this folder or from `shared`.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The complete statement of a query or a shared part."""
    path = next(_SQL_DIR.rglob(f"{name}.sql"))
    template = Template(path.read_text(encoding="utf-8").strip())
    return template.substitute(
        {part: load_sql(part) for part in template.get_identifiers()}
    )
