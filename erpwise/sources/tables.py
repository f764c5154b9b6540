"""Typed access to the ERP tables.

``Tables`` binds the logical table names to DataFrames: files under a folder,
catalog tables, or DataFrames handed in directly.  Each table is read lazily,
on first use, with its declared schema: declared columns are cast to their
declared types (a no-op when the stored type already matches, so filters and
column pruning still reach the Parquet scan), extra columns pass through, and a
missing declared column is an error that names it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpwise.sources.schemas import COPY_KEYS, RAW_SCHEMAS, SUBCATEGORY_FIELDS


class MissingColumnsError(ValueError):
    """A table lacks declared columns."""


def conform(df: DataFrame, table: str, keep_extra: bool = True) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table``.

    Declared columns come first, in declared order; undeclared ones follow when
    ``keep_extra`` is set.  Missing declared columns raise ``MissingColumnsError``.
    """
    schema = RAW_SCHEMAS[table]
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"table {table!r} lacks declared column(s): {', '.join(missing)}")
    cols: list[Column] = []
    by_type = dict((f.name, f.dataType) for f in df.schema.fields)
    for field in schema.fields:
        source = present[field.name.lower()]
        col = F.col(f"`{source}`")
        if by_type[source] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    if keep_extra:
        declared = {f.name.lower() for f in schema.fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*cols)


class Tables(Mapping):
    """Lazy mapping from table name to a typed DataFrame.

    ``root`` with ``pattern`` locates files (``{root}/{name}.parquet`` by default;
    use ``"{root}/{name}"`` for folders written by :func:`load_erp_tables`).
    ``database`` reads catalog tables instead.  ``frames`` supplies DataFrames
    directly and wins over the other two.  ``copy_free`` names tables already
    known to hold no resent copies, so reports can skip their de-duplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        pattern: str = "{root}/{name}.parquet",
        fmt: str = "parquet",
        database: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        copy_free: tuple[str, ...] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.pattern = pattern
        self.fmt = fmt
        self.database = database
        self.frames = dict(frames or {})
        self.copy_free = frozenset(copy_free)
        self._loaded: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        if name not in self._loaded:
            self._loaded[name] = conform(self._read(name), name)
        return self._loaded[name]

    def _read(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.database is not None:
            return self.spark.table(f"{self.database}.{name}")
        if self.root is None:
            raise KeyError(f"no source for table {name!r}")
        path = self.pattern.format(root=self.root.rstrip("/"), name=name)
        return self.spark.read.format(self.fmt).load(path)

    def __iter__(self):
        return iter(RAW_SCHEMAS)

    def __len__(self) -> int:
        return len(RAW_SCHEMAS)

    def rows(self, name: str) -> int:
        """The number of stored rows, copies included; Parquet files have it in their footers."""
        if name not in self._rows:
            self._rows[name] = self[name].count()
        return self._rows[name]

    def has_copies(self, name: str) -> bool:
        """Whether ``name`` may still hold resent copies of earlier rows."""
        return name in COPY_KEYS and name not in self.copy_free


def as_tables(source: Tables | SparkSession, data_dir: str | None = None) -> Tables:
    """Accept either a ready ``Tables`` or a session plus a folder of Parquet files."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, SparkSession):
        if data_dir is None:
            raise ValueError("a data folder is needed with a SparkSession")
        return Tables(source, data_dir)
    raise TypeError(f"expected Tables or SparkSession, got {type(source).__name__}")


def typed_view(df: DataFrame, table: str) -> DataFrame:
    """The declared shape of a table, with spread child records gathered back.

    For ``product`` the four subcategory columns become one ``subcategory``
    record (null when all four are null), placed where the columns stood.
    Other tables are returned as declared.
    """
    if table != "product":
        return df.select(*[f.name for f in RAW_SCHEMAS[table].fields])
    raw_cols = [c for c, _ in SUBCATEGORY_FIELDS]
    record = F.struct(*[F.col(c).alias(field) for c, field in SUBCATEGORY_FIELDS])
    all_null = F.col(raw_cols[0]).isNull()
    for c in raw_cols[1:]:
        all_null = all_null & F.col(c).isNull()
    subcategory = F.when(all_null, F.lit(None).cast(record_type())).otherwise(record)
    out: list[Column] = []
    for field in RAW_SCHEMAS[table].fields:
        if field.name == raw_cols[0]:
            out.append(subcategory.alias("subcategory"))
        elif field.name in raw_cols:
            continue
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def record_type() -> T.StructType:
    """Type of the gathered product subcategory record."""
    by_name = {f.name: f.dataType for f in RAW_SCHEMAS["product"].fields}
    return T.StructType([T.StructField(field, by_name[c], True) for c, field in SUBCATEGORY_FIELDS])


def scan_table(source: Tables | SparkSession, data_dir: str | None = None, table: str = "product") -> DataFrame:
    """Return one whole table, read and cast to its declared schema.

    Every stored row comes back once, repeated rows included, nothing filtered,
    trimmed or sorted; lists pass through unchanged.
    """
    t = as_tables(source, data_dir)
    return typed_view(t[table], table)


SCAN_PRODUCT_SQL = """
SELECT product_id, product_number, name, make_flag, color, safety_stock_level, reorder_point, standard_cost,
       list_price, weight,
       CASE WHEN product_subcategory_id IS NULL AND subcategory_name IS NULL AND product_category_id IS NULL
                 AND category_name IS NULL THEN NULL
            ELSE struct_pack(product_subcategory_id := product_subcategory_id, name := subcategory_name,
                             product_category_id := product_category_id, category_name := category_name) END
         AS subcategory,
       special_offer_ids, sell_start_date, discontinued_date, modified_date
FROM product"""
