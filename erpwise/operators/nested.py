"""Flatten the nested records that the extracts carry as parallel lists.

A purchase order carries its lines as ``lines_*`` lists, a vendor its catalogue
as ``products_*`` lists, a work order its routing as ``routing_*`` lists, and a
product its offer assignments as ``special_offer_ids``.  Element i of every list
under one prefix forms record i; null or empty lists give no records.

Flattening is a narrow, per-row operation (``arrays_zip`` + ``inline``): no
shuffle, and only the requested lists are read from the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpwise.sources.tables import Tables

PURCHASE_LINE_FIELDS = (
    "purchase_order_detail_id",
    "due_date",
    "order_qty",
    "product_id",
    "unit_price",
    "line_total",
    "received_qty",
    "rejected_qty",
    "stocked_qty",
)

CATALOGUE_FIELDS = (
    "product_id",
    "average_lead_time",
    "standard_price",
    "last_receipt_cost",
    "min_order_qty",
    "max_order_qty",
    "on_order_qty",
)


def unnest(df: DataFrame, prefix: str, fields: Iterable[str], keep: Iterable[str]) -> DataFrame:
    """One row per position of the ``{prefix}*`` lists, beside the ``keep`` columns.

    Positions run to the longest list of the prefix; a null list counts as
    empty and a shorter list reads as null beyond its end, so a record survives
    even when one of its lists is missing.  Output columns are ``keep`` followed
    by ``fields`` (named without the prefix).
    """
    fields = list(fields)
    keep = list(keep)
    lists = [f for f in df.schema.fields if f.name.startswith(prefix) and isinstance(f.dataType, T.ArrayType)]
    zipped = F.arrays_zip(
        *[F.coalesce(F.col(f.name), F.array().cast(f.dataType)).alias(f.name[len(prefix):]) for f in lists]
    )
    inner = F.col("_record")
    return df.select(*keep, F.explode(zipped).alias("_record")).select(
        *keep, *[inner.getField(f).alias(f) for f in fields]
    )


def purchase_lines(t: Tables, fields: Iterable[str] = PURCHASE_LINE_FIELDS, keep: Iterable[str] = ("purchase_order_id", "vendor_id")) -> DataFrame:
    """Purchase-order lines, each with its order's id and vendor id."""
    return unnest(t["purchase_order"], "lines_", fields, keep)


def vendor_catalogue(t: Tables, fields: Iterable[str] = CATALOGUE_FIELDS, keep: Iterable[str] = ("business_entity_id",)) -> DataFrame:
    """Vendor catalogue entries (product_vendor), each with its vendor's columns."""
    return unnest(t["vendor"], "products_", fields, keep)


def offer_assignments(t: Tables, keep: Iterable[str] = ("product_id",)) -> DataFrame:
    """One row per element of ``product.special_offer_ids``, beside the product's columns."""
    keep = list(keep)
    return t["product"].select(*keep, F.explode("special_offer_ids").alias("special_offer_id"))


def list_sum(values: Column, dtype: str = "decimal(38,4)") -> Column:
    """Exact sum of the non-null elements of a list column; null when there are none.

    Evaluated row by row with a higher-order function, so summing a nested list
    needs no explode and no shuffle.
    """
    present = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0).cast(dtype), lambda acc, x: (acc + x).cast(dtype))
    return F.when(F.size(present) > 0, total)
