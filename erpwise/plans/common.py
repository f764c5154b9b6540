"""Small building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_spec(spec: str) -> list[tuple[str, str]]:
    """Parse ``"a bigint, b decimal(19,4)"`` into ``[("a", "bigint"), ("b", "decimal(19,4)")]``."""
    parts: list[str] = []
    depth = 0
    current = []
    for ch in spec:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    out = []
    for part in parts:
        name, dtype = part.strip().split(None, 1)
        out.append((name, dtype.strip()))
    return out


def shape(df: DataFrame, spec: str) -> DataFrame:
    """Select the columns of ``spec`` in order, each cast to its declared type."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in split_spec(spec)])


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()
