"""Composition of reference SQL texts into one statement over the input tables."""

from __future__ import annotations


def with_views(views: list[tuple[str, str]], body: str, recursive: bool = False) -> str:
    """``WITH name AS (sql), ... body``; later views may read earlier ones."""
    parts = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in views)
    keyword = "WITH RECURSIVE" if recursive else "WITH"
    return f"{keyword} {parts}\n{body.strip()}"
