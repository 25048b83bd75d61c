"""Load the reference SQL queries that the Spark jobs are tested against."""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_sql(name: str) -> str:
    """Load a query's DuckDB SQL, which reads from views named after the feed tables."""
    return expand_subqueries(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named query as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
