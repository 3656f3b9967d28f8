"""Helpers for operators that add columns to a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if the table has such a column (names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns whose names an operator is about to write (names are compared without case)."""
    names = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in names])


def text_size(df: DataFrame, column: str) -> int:
    """Bytes of text in a column."""
    return df.agg(F.sum(F.octet_length(F.col(f"`{column}`")))).first()[0] or 0


def schema_with(df: DataFrame, **types: str) -> StructType:
    """The table's schema and further columns."""
    schema = StructType(list(df.schema.fields))
    for name, kind in types.items():
        schema = schema.add(name, kind)
    return schema
