"""Reference DuckDB SQL that defines the expected result of each corpus query. Not designed to scale."""

from __future__ import annotations

from importlib.resources import files


def corpus_spec_sql(name: str) -> str:
    """Return the reference SQL for the query ``name``. It reads views named ``documents`` and ``pages``."""
    return (files("kerbline.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
