"""Sales exports delivered as whole CSV files: typed rows, and records that can't be read.

Each file names its columns in its first record, in any order.  A record with fewer
fields lacks its last ones; one with more, or with a quote that is never closed, is
refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.csv_records import csv_records, csv_values, has_open_quote, present
from shoplens.functions.money import money_double
from shoplens.operators.filtering import keep_rows
from shoplens.plans.sales import purchase_day
from shoplens.sources.tables import read_table

# Header name of each column.
COLUMNS = {
    "customer_id": "Customer ID", "order_status": "Order Status", "payment_method": "Payment Method",
    "shipping_type": "Shipping Type", "product_type": "Product Type", "total_price": "Total Price",
    "addon_total": "Add-on Total", "purchase_date": "Purchase Date", "comment": "Comment",
}
EXPORT_COLUMNS = ["file_name", "record_no", "customer_id", "order_status", "payment_method", "shipping_type", "product_type",
                  "total_price", "addon_total", "purchase_day", "comment"]
OPEN_QUOTE, TOO_MANY_FIELDS = "open_quote", "too_many_fields"


def classify_records(exports: DataFrame) -> DataFrame:
    """Every record below a header, with ``reason``: why it is refused, or null.

    Columns: file_name, record_no (from 1, refused records counted), record, reason and
    the text of each of COLUMNS, null where missing.  Each file is split into
    records once, and each record into fields once.
    """
    files = keep_rows(exports.select("file_name", csv_records(F.col("content")).alias("records")),
                      F.size("records") > 1, ["file_name", "records"])
    records = (files.withColumn("header", csv_values(F.col("records")[0]))
               .select("file_name", F.size("header").alias("width"),
                       F.struct(*[F.array_position("header", name).alias(c) for c, name in COLUMNS.items()]).alias("place"),
                       F.posexplode(F.slice("records", F.lit(2), F.size("records"))).alias("record_no", "record")))
    fields = records.withColumn("fields", csv_values(F.col("record")))
    reason = (F.when(has_open_quote(F.col("record")), OPEN_QUOTE)
              .when(F.size("fields") > F.col("width"), TOO_MANY_FIELDS))
    text = lambda c: present(F.when(F.col("place")[c] > 0, F.get("fields", F.col("place")[c].cast("int") - 1)))
    return fields.select("file_name", (F.col("record_no") + 1).cast("long").alias("record_no"), "record", reason.alias("reason"),
                         *[text(c).alias(c) for c in COLUMNS])


def typed_exports(classified: DataFrame) -> DataFrame:
    """The records that are read, with amounts, ids and days as such; what can't be read as one is null."""
    whole = F.when(F.col("customer_id").rlike(r"\A[-+]?[0-9]+\z"), F.col("customer_id").try_cast("bigint"))
    return keep_rows(classified, F.col("reason").isNull(), [c for c in classified.columns if c not in ("record", "reason")]).withColumns({
        "customer_id": whole, "total_price": money_double(F.col("total_price")), "addon_total": money_double(F.col("addon_total")),
        "purchase_day": purchase_day(F.col("purchase_date"))}).select(*EXPORT_COLUMNS)


def refused_records(classified: DataFrame) -> DataFrame:
    """The records that are refused, whole, with the reason."""
    return keep_rows(classified, F.col("reason").isNotNull(), ["file_name", "record_no", "record", "reason"])


def load_sales_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of all sales export files."""
    return typed_exports(classify_records(read_table(spark, tables_dir, "sales_exports")))


def sales_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the sales export files that were refused, with the reason."""
    return refused_records(classify_records(read_table(spark, tables_dir, "sales_exports")))
