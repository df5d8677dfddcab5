"""Executable specifications: reference DuckDB SQL that defines each query's result and is not meant to scale.

Each is stored in the ``sql`` folder of its query's package and may use the relations in ``shared_relations.sql``.
The tests run them against views named after the dataset's tables and compare the results.
"""

from __future__ import annotations

from importlib.resources import files


def spec_sql(package: str, name: str) -> str:
    """Return a self-contained SQL statement for the spec ``name`` in a package such as ``kerbline.search``."""
    shared_sql = (files("kerbline") / "shared_relations.sql").read_text(
        encoding="utf-8"
    )
    statement = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement})"
