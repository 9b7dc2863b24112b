"""Readers for the raw input tables.

Every input is one Parquet dataset named ``<table>.parquet`` inside a folder that
the caller passes in.  Readers only declare the scan; column pruning and filter
pushdown happen when the calling job selects and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the sales export, in export order.
SALES_COLUMNS = (
    "row_no", "customer_id", "age", "gender", "loyalty_member", "product_type", "sku",
    "rating", "order_status", "payment_method", "unit_price", "quantity", "total_price",
    "purchase_date", "shipping_type", "addons_purchased", "addon_total",
)

DELIVERIES = "file_name string, line_no bigint, delivered_at timestamp, logged_at timestamp, line string"

# The schema each raw table is read with.  Reading with a fixed schema keeps the
# jobs independent of how a writer typed the files and makes a missing column an
# immediate error instead of a silent null.
SCHEMAS = {
    "visit_log": "file_name string, line_no bigint, logged_at timestamp, line string",
    "purchase_log": "file_name string, line_no bigint, logged_at timestamp, line string",
    "shop_orders": (
        "row_no bigint, customer_id bigint, age int, gender string, loyalty_member string, "
        "product_type string, sku string, rating int, order_status string, "
        "payment_method string, unit_price string, quantity int, total_price string, "
        "purchase_date string, shipping_type string, addons_purchased string, "
        "addon_total string"
    ),
    "newspaper_issues": "issue_id bigint, publisher string, raw_date string",
    "period_requests": (
        "request_id bigint, start_date string, end_date string, submitted_at timestamp"
    ),
    "plate_reads": "read_id bigint, camera_id string, read_at timestamp, car_id string",
    "visit_deliveries": DELIVERIES,
    "purchase_deliveries": DELIVERIES,
    "sales_exports": "file_name string, exported_at timestamp, content string",
    "text_files": "file_name string, modified_at timestamp, content string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with the table's fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
