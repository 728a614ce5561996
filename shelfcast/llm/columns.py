"""Keeping a table's other columns out of the way of an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Holds the other columns while an operator works on ``doc_id`` and ``text``.
PACKED = "other_columns"


def pack_others(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` and all other columns in one, so that none of their names can clash with an operator's."""
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct("doc_id", *others).alias(PACKED))


def unpack(columns: list[str]) -> list[Column]:
    """The given columns of a packed table."""
    return [F.col(c) if c in ("doc_id", "text") else F.col(PACKED)[c].alias(c) for c in columns]
