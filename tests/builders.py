"""Build small typed tables for hand-computed cases."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from erpwise.sources.schemas import RAW_SCHEMAS
from erpwise.sources.tables import Tables

T0 = datetime(2022, 1, 1)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table with the declared schema; columns not given are null."""
    schema = RAW_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"unknown columns for {name}: {unknown}"
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Tables from row lists; every table not given is empty."""
    frames = {name: table(spark, name, rows.get(name, [])) for name in RAW_SCHEMAS}
    return Tables(spark, frames=frames)


def d(x) -> Decimal:
    return Decimal(str(x))


def product(pid: int, name: str, **kw) -> dict:
    return {"product_id": pid, "name": name, "standard_cost": d(kw.pop("cost", 1)), **kw}
