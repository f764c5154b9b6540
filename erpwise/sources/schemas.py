"""Declared schemas of the twelve ERP extracts.

Every table is read with these names and types, never by inference.  The raw
extracts keep nested records as parallel lists (one list per field, element i of
each list under one prefix forms record i) and spread single child records
(subcategory, location, person) into their owner's columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
QTY_FRACTION = T.DecimalType(9, 2)
LINE_TOTAL = T.DecimalType(25, 6)
RATE = T.DecimalType(10, 4)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _list(dtype: T.DataType) -> T.ArrayType:
    return T.ArrayType(dtype, True)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "product": _schema(
        ("product_id", LONG),
        ("product_number", STR),
        ("name", STR),
        ("make_flag", BOOL),
        ("color", STR),
        ("safety_stock_level", INT),
        ("reorder_point", INT),
        ("standard_cost", MONEY),
        ("list_price", MONEY),
        ("weight", T.DecimalType(8, 2)),
        ("product_subcategory_id", LONG),
        ("subcategory_name", STR),
        ("product_category_id", LONG),
        ("category_name", STR),
        ("special_offer_ids", _list(LONG)),
        ("sell_start_date", TS),
        ("discontinued_date", TS),
        ("modified_date", TS),
    ),
    "special_offer": _schema(
        ("special_offer_id", LONG),
        ("description", STR),
        ("discount_pct", RATE),
        ("offer_type", STR),
        ("category", STR),
        ("start_date", TS),
        ("end_date", TS),
        ("min_qty", INT),
        ("max_qty", INT),
        ("modified_date", TS),
    ),
    "vendor": _schema(
        ("business_entity_id", LONG),
        ("account_number", STR),
        ("name", STR),
        ("credit_rating", INT),
        ("preferred_vendor_status", BOOL),
        ("active_flag", BOOL),
        ("purchasing_web_service_url", STR),
        ("products_product_id", _list(LONG)),
        ("products_average_lead_time", _list(INT)),
        ("products_standard_price", _list(MONEY)),
        ("products_last_receipt_cost", _list(MONEY)),
        ("products_min_order_qty", _list(INT)),
        ("products_max_order_qty", _list(INT)),
        ("products_on_order_qty", _list(INT)),
        ("modified_date", TS),
    ),
    "purchase_order": _schema(
        ("purchase_order_id", LONG),
        ("revision_number", INT),
        ("status", INT),
        ("employee_id", LONG),
        ("vendor_id", LONG),
        ("ship_method_id", INT),
        ("order_date", TS),
        ("ship_date", TS),
        ("sub_total", MONEY),
        ("tax_amt", MONEY),
        ("freight", MONEY),
        ("total_due", MONEY),
        ("modified_date", TS),
        ("lines_purchase_order_detail_id", _list(LONG)),
        ("lines_due_date", _list(TS)),
        ("lines_order_qty", _list(INT)),
        ("lines_product_id", _list(LONG)),
        ("lines_unit_price", _list(MONEY)),
        ("lines_line_total", _list(MONEY)),
        ("lines_received_qty", _list(QTY_FRACTION)),
        ("lines_rejected_qty", _list(QTY_FRACTION)),
        ("lines_stocked_qty", _list(QTY_FRACTION)),
    ),
    "product_inventory": _schema(
        ("product_id", LONG),
        ("location_id", LONG),
        ("location_name", STR),
        ("location_cost_rate", RATE),
        ("location_availability", T.DecimalType(8, 2)),
        ("shelf", STR),
        ("bin", INT),
        ("quantity", INT),
        ("modified_date", TS),
    ),
    "bill_of_materials": _schema(
        ("bill_of_materials_id", LONG),
        ("product_assembly_id", LONG),
        ("component_id", LONG),
        ("start_date", TS),
        ("end_date", TS),
        ("unit_measure_code", STR),
        ("bom_level", INT),
        ("per_assembly_qty", QTY_FRACTION),
        ("modified_date", TS),
    ),
    "work_order": _schema(
        ("work_order_id", LONG),
        ("product_id", LONG),
        ("order_qty", INT),
        ("stocked_qty", INT),
        ("scrapped_qty", INT),
        ("start_date", TS),
        ("end_date", TS),
        ("due_date", TS),
        ("scrap_reason", STR),
        ("modified_date", TS),
        ("routing_operation_sequence", _list(INT)),
        ("routing_location_id", _list(LONG)),
        ("routing_scheduled_start_date", _list(TS)),
        ("routing_scheduled_end_date", _list(TS)),
        ("routing_actual_start_date", _list(TS)),
        ("routing_actual_end_date", _list(TS)),
        ("routing_actual_resource_hrs", _list(T.DecimalType(9, 4))),
        ("routing_planned_cost", _list(MONEY)),
        ("routing_actual_cost", _list(MONEY)),
    ),
    "transaction_history": _schema(
        ("transaction_id", LONG),
        ("product_id", LONG),
        ("reference_order_id", LONG),
        ("reference_order_line_id", INT),
        ("transaction_date", TS),
        ("transaction_type", STR),
        ("quantity", INT),
        ("actual_cost", MONEY),
        ("modified_date", TS),
    ),
    "store": _schema(
        ("business_entity_id", LONG),
        ("name", STR),
        ("sales_person_id", LONG),
        ("demographics", STR),
        ("modified_date", TS),
    ),
    "sales_customer": _schema(
        ("customer_id", LONG),
        ("person_business_entity_id", LONG),
        ("person_type", STR),
        ("title", STR),
        ("first_name", STR),
        ("middle_name", STR),
        ("last_name", STR),
        ("suffix", STR),
        ("email_promotion", INT),
        ("store_id", LONG),
        ("territory_id", INT),
        ("account_number", STR),
        ("modified_date", TS),
    ),
    "sales_order_header": _schema(
        ("sales_order_id", LONG),
        ("revision_number", INT),
        ("order_date", TS),
        ("due_date", TS),
        ("ship_date", TS),
        ("status", INT),
        ("online_order_flag", BOOL),
        ("sales_order_number", STR),
        ("purchase_order_number", STR),
        ("customer_id", LONG),
        ("sales_person_id", LONG),
        ("territory_id", INT),
        ("sub_total", MONEY),
        ("tax_amt", MONEY),
        ("freight", MONEY),
        ("total_due", MONEY),
        ("comment", STR),
        ("modified_date", TS),
    ),
    "sales_order_detail": _schema(
        ("sales_order_id", LONG),
        ("sales_order_detail_id", LONG),
        ("carrier_tracking_number", STR),
        ("order_qty", INT),
        ("product_id", LONG),
        ("special_offer_id", LONG),
        ("unit_price", MONEY),
        ("unit_price_discount", MONEY),
        ("line_total", LINE_TOTAL),
        ("modified_date", TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables in which a repeated id marks a copy of an earlier row that was sent again.
COPY_KEYS: dict[str, str] = {
    "sales_order_detail": "sales_order_detail_id",
    "transaction_history": "transaction_id",
}

# Product's spread subcategory columns, gathered into one record by scan_table.
SUBCATEGORY_FIELDS: tuple[tuple[str, str], ...] = (
    ("product_subcategory_id", "product_subcategory_id"),
    ("subcategory_name", "name"),
    ("product_category_id", "product_category_id"),
    ("category_name", "category_name"),
)


def key_column(table: str) -> str:
    """The identifying first column of a table."""
    return RAW_SCHEMAS[table].fields[0].name
