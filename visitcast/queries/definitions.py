"""Reference implementations of the queries in plain DuckDB SQL.

The ``sql`` directory has one file per relation. The files are written for clarity, share no code with the Spark
jobs, and provide the expected results in tests. A file may reference other relations by name. The scoring
relations read from ``records``, whose source is set by a ``-- records: <relation>`` directive.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_RECORDS_DIRECTIVE_PATTERN = re.compile(r"^-- records: (\w+)$", re.MULTILINE)


def build_relation_sql(name: str, *extra_dirs: Path) -> str:
    """Build one SQL statement for a relation, with dependencies as CTEs. Expects views named after the input tables."""
    sql_files = {
        path.stem: path
        for sql_dir in (SQL_FOLDER, *extra_dirs)
        for path in sql_dir.rglob("*.sql")
    }
    sql_by_name: dict[str, str] = {}
    pending = [name]
    while pending:
        relation = pending.pop()
        if relation in sql_files and relation not in sql_by_name:
            sql_by_name[relation] = sql_files[relation].read_text(encoding="utf-8")
            pending += _TABLE_REFERENCE_PATTERN.findall(sql_by_name[relation])
            for source in _RECORDS_DIRECTIVE_PATTERN.findall(sql_by_name[relation]):
                sql_by_name.setdefault("records", f"SELECT * FROM {source}\n")
                pending.append(source)
    dependencies = {
        cte: sorted(
            set(_TABLE_REFERENCE_PATTERN.findall(query)) & sql_by_name.keys() - {cte}
        )
        for cte, query in sql_by_name.items()
    }
    cte_clauses = (
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(cte_clauses) + f"\nSELECT * FROM {name}"


def defined_relations() -> set[str]:
    """Return the names of the built-in relations available to ``build_relation_sql``."""
    return {path.stem for path in SQL_FOLDER.rglob("*.sql")}
