"""Facts that can arrive more than once.

Sales lines and stock movements are sometimes sent again; a repeated id marks an
identical copy.  Reports count each id once.  De-duplication shuffles on the id,
which is unique apart from copies and so spreads evenly however skewed the
product or offer columns are, over as many tasks as the table's rows call for.
Aggregates by a hot key (product 1, the "No Discount" offer) should follow this
step so their partial aggregation runs before their own shuffle.

Tables loaded by :func:`erpwise.sources.loader.load_erp_tables` are copy-free and
skip the shuffle entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from erpwise.operators.spread import spread
from erpwise.sources.schemas import COPY_KEYS
from erpwise.sources.tables import Tables


def distinct_rows(
    t: Tables, table: str, columns: Iterable[str], keep_if: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``columns`` of ``table`` with one row per id; the id column is always kept.

    ``keep_if`` narrows the rows before the copies are removed (a filter or a
    semi-join); since copies are identical, narrowing first gives the same rows
    and shuffles less.
    """
    key = COPY_KEYS[table]
    columns = list(dict.fromkeys([key, *columns]))
    df = t[table].select(*columns)
    if keep_if is not None:
        df = keep_if(df)
    if t.has_copies(table):
        df = spread(df, t.rows(table), key).dropDuplicates([key])
    return df


def sales_lines(t: Tables, *columns: str, keep_if: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Distinct sales order lines (one per sales_order_detail_id)."""
    return distinct_rows(t, "sales_order_detail", columns, keep_if)


def order_lines(
    t: Tables, *columns: str, keep_if: Callable[[DataFrame], DataFrame] | None = None, by_order: bool = False
) -> DataFrame:
    """Distinct sales order lines, partitioned by sales_order_id for reports that go on to group or join by order.

    Copies of a line share its order, so one shuffle by order serves the removal of copies and
    what follows.  ``by_order`` says that ``keep_if`` joins on sales_order_id, which
    partitions the lines already.
    """
    df = t["sales_order_detail"].select("sales_order_id", "sales_order_detail_id", *columns)
    if keep_if is not None:
        df = keep_if(df)
    if not t.has_copies("sales_order_detail"):
        return df
    if not by_order:
        df = spread(df, t.rows("sales_order_detail"), "sales_order_id")
    return df.dropDuplicates(["sales_order_id", "sales_order_detail_id"])


def stock_movements(t: Tables, *columns: str) -> DataFrame:
    """Distinct stock transactions (one per transaction_id)."""
    return distinct_rows(t, "transaction_history", columns)
