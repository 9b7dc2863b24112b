"""Laws the reports must obey, checked on the test tables and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import logs, periods, sales, text
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    return folder


def test_funnel_never_exceeds_valid_visits(spark, tables):
    assert logs.purchase_funnel(spark, tables).count() <= logs.parse_visit_log(spark, tables).count()


def test_line_counts_add_up(spark, tables):
    total = text.line_count(spark, tables).first().lines
    per_file = text.line_count_per_file(spark, tables).agg(F.sum("lines")).first()[0]
    assert total == per_file


def test_requested_days_add_up(spark, tables):
    days = periods.requested_days_by_month(spark, tables).agg(F.sum("days")).first()[0]
    assert days == periods.expand_date_ranges(spark, tables).count()


def test_report_totals_agree_without_null_keys(spark, tables):
    done = sales.completed(sales.load_sales(spark, tables)).where(
        F.col("shipping_type").isNotNull() & F.col("product_type").isNotNull()
        & F.col("month").isNotNull())
    report = sales.revenue_report(done)
    totals = {r.report: r.total for r in report.groupBy("report").agg(
        F.sum("revenue").alias("total")).collect()}
    assert totals["shipping"] == pytest.approx(totals["product"])
    assert totals["month"] == pytest.approx(totals["quarter"])


def test_payment_shares_sum_to_one(spark, tables):
    share = sales.revenue_by_payment_method(spark, tables).agg(F.sum("share")).first()[0]
    assert share == pytest.approx(1.0)


def test_line_quality_outcomes_cover_every_line(spark, tables):
    quality = logs.log_line_quality(spark, tables)
    counted = {r.log_name: r.lines for r in quality.groupBy("log_name").agg(
        F.sum("lines").alias("lines")).collect()}
    for log in ("visit", "purchase"):
        raw = spark.read.parquet(os.path.join(tables, f"{log}_log.parquet"))
        assert counted[log] == raw.select("file_name", "line_no").distinct().count()
