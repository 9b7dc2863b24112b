"""Sales export jobs: typed rows, the revenue report, customer profiles and breakdowns.

Every report starts from ``typed_sales`` (one pass of column expressions over the
export, no shuffle) and keeps *completed* orders: ``order_status`` exactly
``Completed``.  Amounts are summed as decimals and returned as doubles; a null
amount is skipped and an all-null group sums to 0.  Group keys are exact text and
rows with a null key leave only the report that groups by it.

Each grouped report is one hash aggregation with a map-side partial step, so a
customer or product holding a large share of the rows is pre-aggregated inside
every task before anything is shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_label, parse_day, quarter_label
from shoplens.functions.money import MONEY_TYPE, money, money_double
from shoplens.operators.ordering import top_k
from shoplens.session import scratch_path, written
from shoplens.sources.files import number_lines
from shoplens.sources.sinks import publish_tables
from shoplens.sources.tables import SALES_COLUMNS, read_table

COMPLETED = "Completed"
CANCELLED = "Cancelled"

# purchase_date: yyyy-MM-dd in ASCII digits (year not 0000), optionally one space
# and a valid HH:mm:ss time of day.
PURCHASE_DATE = (r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z")

TYPED_COLUMNS = ["row_no", "customer_id", "order_status", "payment_method", "shipping_type",
                 "product_type", "total_price", "addon_total", "purchase_day", "month",
                 "quarter"]


def purchase_day(text: Column) -> Column:
    """The calendar day of a purchase_date text, or null when it is not a real day/time."""
    return F.when(text.rlike(PURCHASE_DATE),
                  parse_day(F.substring(text, 1, 10), "yyyy-MM-dd"))


def typed_sales(raw: DataFrame) -> DataFrame:
    """Typed sales rows: exact decimal amounts, purchase day, month and quarter labels.

    Amounts stay decimals here (``total_amount``/``addon_amount``) so reports sum
    exactly; ``total_price``/``addon_total`` are the same amounts as doubles.
    """
    day = purchase_day(F.col("purchase_date"))
    return (raw.select(
        "row_no", "customer_id", "order_status", "payment_method", "shipping_type",
        "product_type",
        money(F.col("total_price")).alias("total_amount"),
        money(F.col("addon_total")).alias("addon_amount"),
        money_double(F.col("total_price")).alias("total_price"),
        money_double(F.col("addon_total")).alias("addon_total"),
        day.alias("purchase_day"))
        .withColumn("month", month_label(F.col("purchase_day")))
        .withColumn("quarter", quarter_label(F.col("purchase_day"))))


def completed(typed: DataFrame) -> DataFrame:
    """Completed orders only: status exactly ``Completed`` (case and spaces matter)."""
    return typed.where(F.col("order_status") == COMPLETED)


def money_sum(amount: str) -> Column:
    """Sum of a decimal amount as a double; an all-null group gives 0."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(MONEY_TYPE)).cast("double")


def load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_sales(read_table(spark, tables_dir, "shop_orders"))


def load_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completed(load_sales(spark, tables_dir))


# --------------------------------------------------------------------------- rows

def parse_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales export as typed rows (re-exported copies stay separate rows)."""
    return load_sales(spark, tables_dir).select(*TYPED_COLUMNS)


def sales_head(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the export in file order (smallest row_no), unchanged."""
    raw = read_table(spark, tables_dir, "shop_orders")
    return raw.orderBy("row_no").limit(n).select(*SALES_COLUMNS)


def rejects_of(typed: DataFrame) -> DataFrame:
    """Typed rows with a column that can't be read; an amount too long to be summed can be read."""
    problems = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for c, name in (
        ("total_price", "total_price"), ("addon_total", "addon_total"), ("purchase_day", "purchase_date"))]),
        lambda x: x.isNotNull())
    return typed.select("row_no", problems.alias("problems")).where(F.size("problems") > 0)


def sales_row_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose total_price, addon_total or purchase_date cannot be read, with the culprits."""
    return rejects_of(load_sales(spark, tables_dir))


def duplicate_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows equal in every column but row_no (null equals null)."""
    raw = read_table(spark, tables_dir, "shop_orders")
    content = [c for c in SALES_COLUMNS if c != "row_no"]
    return (raw.groupBy(*content)
            .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_row_no", "copies"))


# ------------------------------------------------------------------ the report

PROFILE = "customer_profile"
REPORTS = (
    # (report name, key column, amount summed)
    ("shipping", "shipping_type", "total_amount"),
    ("product", "product_type", "total_amount"),
    ("month", "month", "addon_amount"),
    ("quarter", "quarter", "addon_amount"),
)


def revenue_report(done: DataFrame) -> DataFrame:
    """All four revenue reports in one aggregation.

    Each completed row fans out into one ``(report, group_key, amount)`` entry per
    report whose key is not null; one hash aggregation then sums them.  That is
    one scan and one shuffle for the four reports, the same work grouping sets do.
    """
    entries = F.filter(F.array(*[
        F.struct(F.lit(name).alias("report"), F.col(key).alias("group_key"),
                 F.col(amount).alias("amount"))
        for name, key, amount in REPORTS]), lambda e: e["group_key"].isNotNull())
    return (done.select(F.inline(entries))
            .groupBy("report", "group_key")
            .agg(money_sum("amount").alias("revenue")))


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by shipping type and product type, add-on revenue by month and quarter."""
    return revenue_report(load_completed(spark, tables_dir))


def report_table(report: DataFrame, name: str) -> DataFrame:
    """One report of ``sales_report`` as ``(group_key, revenue)`` ordered by key."""
    return (report.where(F.col("report") == name).select("group_key", "revenue")
            .orderBy("group_key"))


# ------------------------------------------------------------- customer profile

def customer_profile_of(done: DataFrame) -> DataFrame:
    """Spend, add-on spend and preferred payment method per customer.

    Two aggregations: per (customer, method) the row count ``n``, the first
    ``row_no`` and both partial sums; then per customer the sums and the method
    with the largest ``n``, ties to the smallest first ``row_no``.  Rows with a
    null method keep their group so their amounts still count; the method
    ordering of that group is null and ``min_by`` skips it.
    """
    per_method = (done.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id", "payment_method")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("row_no").alias("first_row"),
                       F.sum("total_amount").alias("total_amount"),
                       F.sum("addon_amount").alias("addon_amount")))
    preference = F.when(F.col("payment_method").isNotNull(),
                        F.struct((-F.col("n")).alias("neg_n"), F.col("first_row")))
    return (per_method.groupBy("customer_id")
            .agg(money_sum("total_amount").alias("total_spend"),
                 money_sum("addon_amount").alias("addon_spend"),
                 F.min_by("payment_method", preference).alias("preferred_payment")))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer of completed orders: total spend, add-on spend, preferred payment."""
    return customer_profile_of(load_completed(spark, tables_dir))


def customer_profile_head(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` customer profiles with the smallest customer_id."""
    return customer_profile(spark, tables_dir).orderBy("customer_id").limit(n)


def write_report_folder(done: DataFrame, root: str) -> str:
    """Publish the four reports and the customer profile of completed orders as one folder of ordered tables.

    Each is sorted as a whole, so that its files, taken in name order, hold its rows
    in order of the key.  Readers see all five change at once.
    """
    report = written(revenue_report(done), "sales-report")
    tables = {name: report_table(report, name) for name, _, _ in REPORTS}
    tables[PROFILE] = customer_profile_of(done).orderBy("customer_id")
    return publish_tables(done.sparkSession, tables, root)


def read_report_folder(spark: SparkSession, path: str) -> DataFrame:
    """All rows that ``write_report_folder`` wrote to ``path``: report, position and what they hold.

    ``position`` counts a table's rows from 1 through its files in name order.  A
    customer's id is its ``group_key`` and the total spend its ``revenue``.
    """
    rows = None
    for name in [n for n, _, _ in REPORTS] + [PROFILE]:
        table = spark.read.parquet(f"{path}/{name}")
        numbered = number_lines(table, table.columns, per_file=False)
        if name == PROFILE:
            numbered = numbered.withColumns({"group_key": F.col("customer_id").cast("string"), "revenue": F.col("total_spend")})
        else:
            numbered = numbered.withColumns({"addon_spend": F.lit(None).cast("double"), "preferred_payment": F.lit(None).cast("string")})
        own = numbered.select(F.lit(name).alias("report"), F.col("line_no").alias("position"), "group_key", "revenue",
                              "addon_spend", "preferred_payment")
        rows = own if rows is None else rows.union(own)
    return rows


def sales_report_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the sales report folder and return what its files hold.

    ``root`` defaults to a new folder below the cluster's shared checkpoint folder.
    """
    root = root or scratch_path(spark, f"sales_report-{uuid.uuid4().hex}")
    return read_report_folder(spark, write_report_folder(load_completed(spark, tables_dir), root))


def top_customers_by_spend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest completed spend, ties to the smaller id."""
    order = (F.col("total_spend").desc(), F.col("customer_id").asc())
    return top_k(customer_profile(spark, tables_dir), k, *order).select(
        "position", "customer_id", "total_spend", "addon_spend")


# ----------------------------------------------------------------- breakdowns

def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders, revenue and add-on revenue per month."""
    return (load_completed(spark, tables_dir).where(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue"),
                 money_sum("addon_amount").alias("addon_revenue")))


def revenue_by_product_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders and revenue per product type and month."""
    return (load_completed(spark, tables_dir)
            .where(F.col("product_type").isNotNull() & F.col("month").isNotNull())
            .groupBy("product_type", "month")
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue")))


def revenue_by_shipping_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders, revenue and add-on revenue per shipping type and quarter."""
    return (load_completed(spark, tables_dir)
            .where(F.col("shipping_type").isNotNull() & F.col("quarter").isNotNull())
            .groupBy("shipping_type", "quarter")
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue"),
                 money_sum("addon_amount").alias("addon_revenue")))


def customer_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's completed orders, spend and add-on spend per month."""
    return (load_completed(spark, tables_dir)
            .where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
            .groupBy("customer_id", "month")
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("spend"),
                 money_sum("addon_amount").alias("addon_spend")))


def revenue_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue and its share per payment method.

    The grand total is a scalar subquery over the per-method rows.
    """
    per_method = (load_completed(spark, tables_dir)
                  .where(F.col("payment_method").isNotNull())
                  .groupBy("payment_method")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.coalesce(F.sum("total_amount"),
                                  F.lit(0).cast(MONEY_TYPE)).alias("amount")))
    total = per_method.agg(F.sum("amount")).scalar()
    return per_method.select(
        "payment_method", "orders", F.col("amount").cast("double").alias("revenue"),
        F.when(total != 0, F.col("amount").cast("double") / total.cast("double")).alias("share"))


def cancellation_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed and cancelled counts and the cancellation rate per product type."""
    counted = (load_sales(spark, tables_dir)
               .where(F.col("order_status").isin(COMPLETED, CANCELLED)
                      & F.col("product_type").isNotNull()))
    return (counted.groupBy("product_type")
            .agg(F.count(F.when(F.col("order_status") == COMPLETED, 1)).alias("completed"),
                 F.count(F.when(F.col("order_status") == CANCELLED, 1)).alias("cancelled"))
            .withColumn("cancel_rate",
                        F.col("cancelled") / (F.col("completed") + F.col("cancelled"))))


def addon_attach_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of completed orders per product type that carried paid add-ons."""
    return (load_completed(spark, tables_dir).where(F.col("product_type").isNotNull())
            .groupBy("product_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("addon_amount") > 0, 1)).alias("with_addons"),
                 money_sum("addon_amount").alias("addon_revenue"))
            .select("product_type", "orders", "with_addons",
                    (F.col("with_addons") / F.col("orders")).alias("attach_rate"),
                    "addon_revenue"))


def customer_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last completed purchase day and completed order count per customer."""
    return (load_completed(spark, tables_dir).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.min("purchase_day").alias("first_day"),
                 F.max("purchase_day").alias("last_day")))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of completed order value per product type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    partial summaries combine across tasks; with ``accuracy`` 10,000 the rank
    error is at most n/10,000, well inside 1% of n.
    """
    q = F.percentile_approx(F.col("total_price"), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (load_completed(spark, tables_dir)
            .where(F.col("product_type").isNotNull() & F.col("total_price").isNotNull())
            .groupBy("product_type")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("product_type", "orders", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase and months since: returning customers, their share, revenue."""
    months = (completed(load_sales(spark, tables_dir)).where("customer_id is not null and month is not null")
              .groupBy("customer_id", "month").agg(F.sum("total_amount").alias("amount")))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("size"))
    since = F.months_between(F.to_date("month", "yyyy-MM"), F.to_date("cohort_month", "yyyy-MM"))
    return (months.join(first, "customer_id").groupBy("cohort_month", since.cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"), money_sum("amount").alias("revenue"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "customers",
                    (F.col("customers") / F.col("size")).alias("retention"), "revenue"))
