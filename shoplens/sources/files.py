"""Readers for raw files: log files, the sales CSV export and plain text files.

They return the same shapes as the raw tables (``sources.tables``), so every job
runs unchanged on files.

Line numbers.  Spark reads a large file as several splits, each in its own task,
and the text and CSV sources expose no row index.  ``number_lines`` recovers the
exact 1-based line number without moving the lines: inside a task
``monotonically_increasing_id`` counts rows in read order, so a line's index
within its split is its id minus the split's first id; one aggregation gives
each split's first id and row count (one small row per split), a prefix sum over
the splits of a file gives the lines before each split, and a join puts the two
together.  The table of splits is broadcast however large the files are: it is no
longer than the list of splits that planning the scan needs anyway, and shuffling
the lines instead would bring all lines of a split together in one task to be sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.functions.csv_fields import field_count

# The sales export's header names and the column each becomes.
SALES_HEADER = {
    "Customer ID": "customer_id",
    "Age": "age",
    "Gender": "gender",
    "Loyalty Member": "loyalty_member",
    "Product Type": "product_type",
    "SKU": "sku",
    "Rating": "rating",
    "Order Status": "order_status",
    "Payment Method": "payment_method",
    "Unit Price": "unit_price",
    "Quantity": "quantity",
    "Total Price": "total_price",
    "Purchase Date": "purchase_date",
    "Shipping Type": "shipping_type",
    "Add-ons Purchased": "addons_purchased",
    "Add-on Total": "addon_total",
}
UNEVEN = "__uneven_record"
# Names of files that Spark decompresses while reading.
COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst)$"
SALES_TYPES = {"customer_id": "bigint", "age": "int", "rating": "int", "quantity": "int"}


def number_lines(scan: DataFrame, columns: list[str], first: int = 1,
                 per_file: bool = True) -> DataFrame:
    """``columns`` of a fresh file scan plus ``file_name``, ``modified_at`` and ``line_no``.

    ``line_no`` counts the scan's rows in file order from ``first``, per file, or
    across all files in ``file_name`` order when ``per_file`` is false (then each
    file also gets a carry: the rows of all earlier files, from a table with one
    row per file).
    """
    rows = scan.select(
        *[F.col(f"`{c}`") for c in columns], F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"))
    splits = rows.groupBy("file_name", "__block").agg(
        F.min("__row").alias("__first_row"), F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    if not per_file:
        files = splits.groupBy("file_name").agg(F.sum("__rows").alias("__file_rows"))
        files = files.select("file_name", F.coalesce(F.sum("__file_rows").over(
            Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("__file_carry"))
        splits = (splits.join(files, "file_name", "inner")
                  .withColumn("__before", F.col("__before") + F.col("__file_carry"))
                  .drop("__file_carry"))
    numbered = rows.join(F.broadcast(splits), ["file_name", "__block"], "inner")
    line_no = F.col("__before") + F.col("__row") - F.col("__first_row") + F.lit(first)
    return numbered.withColumn("line_no", line_no.cast("bigint")).drop(
        "__block", "__row", "__first_row", "__rows", "__before")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Log files as a log table: file_name, line_no, logged_at, line.

    Lines are split on line feeds only, so a carriage return before a line feed
    stays at the end of its line, as in the tables.  Every line is kept,
    header included; ``logged_at`` is the file's modification time.
    """
    scan = spark.read.option("lineSep", "\n").text(path)
    numbered = number_lines(scan, ["value"])
    return numbered.select("file_name", "line_no", F.col("modified_at").alias("logged_at"),
                           F.col("value").alias("line"))


def read_sales_csv(spark: SparkSession, path: str, multi_line: bool = False,
                   missing_values: Sequence[str] = ()) -> DataFrame:
    """The sales export (CSV with a header row) as the ``shop_orders`` table.

    Columns are matched by header name and renamed; text stays text (amounts and
    dates are parsed by the jobs, which refuse what they cannot read), and the
    integer columns are read leniently, a bad value becoming null.  ``row_no`` is
    the data row's position in the export, files taken in name order.  A row with
    fewer fields than the header lacks the last ones; one with more stops the job.

    Set ``multi_line`` if quoted fields may hold line breaks; each file is then read
    by one task.  Text equal to one of ``missing_values``, such as ``NA``, becomes null.
    """
    reader = (spark.read.option("header", "true").option("escape", '"').option("inferSchema", "false")
              .option("columnPruning", "false").option("multiLine", multi_line))
    header = reader.csv(path).columns
    missing = [h for h in SALES_HEADER if h not in header]
    if missing:
        raise ValueError(f"sales export lacks columns {missing}")
    # Spark hands on the text of each row whose number of fields differs from the header's.
    schema = StructType([StructField(c, StringType()) for c in [*header, UNEVEN]])
    scan = reader.schema(schema).option("columnNameOfCorruptRecord", UNEVEN).csv(path)
    refused = F.raise_error(F.concat(F.lit("more fields than the header has: "), UNEVEN)).cast("string")
    first = F.when(field_count(F.col(UNEVEN)) > len(header), refused).otherwise(F.col("`Customer ID`"))
    numbered = number_lines(scan.withColumn("Customer ID", first), list(SALES_HEADER), first=1, per_file=False)
    cols = [F.col("line_no").alias("row_no")]
    for header, name in SALES_HEADER.items():
        col = F.col(f"`{header}`")
        if missing_values:
            col = F.when(~col.isin(*missing_values), col)
        cols.append((col.try_cast(SALES_TYPES[name]) if name in SALES_TYPES else col).alias(name))
    return numbered.select(*cols)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Per text file: file_name, modified_at and lines = its count of line feeds.

    The file is read as lines split on line feeds, without holding any file whole.
    Each line but perhaps the last ends with one; whether the last does shows in
    the file's size, which exceeds the bytes of lines and line feeds by the three of
    a byte order mark or by none.  Compressed files, whose size says nothing about
    their text, stop the job.  Spark's file scans skip zero-byte files, so an empty
    file (0 line feeds) has no row.
    """
    scan = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size"),
        F.octet_length("value").alias("bytes"))
    files = scan.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at"), F.count(F.lit(1)).alias("n"),
        (F.max("size") - F.sum("bytes") - F.count(F.lit(1))).alias("beyond"))
    lines = (F.when(F.col("file_name").rlike(COMPRESSED), F.raise_error(
                 F.concat(F.lit("cannot count lines of a compressed file: "), "file_name")).cast("bigint"))
             .when(F.col("beyond").isin(-1, 2), F.col("n") - 1).otherwise(F.col("n")))
    return files.select("file_name", "modified_at", lines.alias("lines"))
