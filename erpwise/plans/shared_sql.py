"""Common table expressions for the DuckDB statements that state the reports' results.

Each names the flattened or de-duplicated rows it produces from the raw tables.
"""

CATALOGUE_ENTRIES_CTE = """
catalogue AS (
  SELECT business_entity_id, name,
         UNNEST(products_product_id) AS product_id,
         UNNEST(products_average_lead_time) AS average_lead_time,
         UNNEST(products_standard_price) AS standard_price
  FROM vendor)"""

PURCHASE_LINES_CTE = """
lines AS (
  SELECT purchase_order_id, vendor_id,
         UNNEST(lines_purchase_order_detail_id) AS purchase_order_detail_id,
         UNNEST(lines_order_qty) AS order_qty,
         UNNEST(lines_product_id) AS product_id,
         UNNEST(lines_unit_price) AS unit_price,
         UNNEST(lines_line_total) AS line_total,
         UNNEST(lines_received_qty) AS received_qty,
         UNNEST(lines_rejected_qty) AS rejected_qty,
         UNNEST(lines_stocked_qty) AS stocked_qty
  FROM purchase_order)"""

SALES_LINES_CTE = """
sales_lines AS (
  SELECT DISTINCT ON (sales_order_detail_id) * FROM sales_order_detail)"""

STOCK_MOVEMENTS_CTE = """
movements AS (
  SELECT DISTINCT ON (transaction_id) * FROM transaction_history)"""

OFFER_ASSIGNMENTS_CTE = """
assignments AS (
  SELECT product_id, name, UNNEST(special_offer_ids) AS special_offer_id FROM product)"""
