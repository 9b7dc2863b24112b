"""Small hand-made cases: cohorts, plate repair and faults, amounts, late log files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.dates import with_issue_date
from shoplens.functions.json_lines import with_purchase_record
from shoplens.functions.money import money, money_double
from shoplens.plans import sales


def test_cohorts(spark, scratch):
    rows = [(1, 10, "Completed", "5.5", "2024-01-03"), (2, 10, "Completed", "1", "2024-03-03"),
            (3, 11, "Completed", "NA", "2024-01-09"), (4, 10, "Pending", "9", "2024-02-01"),
            (5, None, "Completed", "9", "2024-02-01"), (6, 12, "Completed", "2", "2023-12-31")]
    table = spark.createDataFrame(rows, "row_no long, customer_id long, order_status string, total_price string, purchase_date string")
    for name in ("payment_method", "shipping_type", "product_type", "addon_total"):
        table = table.selectExpr("*", f"cast(null as string) {name}")
    table.write.parquet(f"{scratch}/shop_orders.parquet")
    got = {tuple(r) for r in sales.customer_cohort_retention(spark, scratch).collect()}
    assert got == {("2024-01", 0, 2, 1.0, 5.5), ("2024-01", 2, 1, 0.5, 1.0), ("2023-12", 0, 1, 1.0, 2.0)}


def test_long_amounts_are_kept_or_stop_the_job(spark):
    long = spark.createDataFrame([("123456789012345678901.5",), ("0.123456789",)], "t string")
    assert [str(r[0]).rstrip("0") for r in long.select(money(long["t"])).collect()] == ["123456789012345678901.5", "0.123456789"]
    assert [r[0] for r in long.select(money_double(long["t"])).collect()] == [123456789012345678901.5, 0.123456789]
    with pytest.raises(Exception, match="amount does not fit"):
        spark.createDataFrame([("1" * 40,)], "t string").select(money(F.col("t"))).collect()


def test_repeated_keys_and_no_break_space(spark):
    lines = spark.createDataFrame([('{"user_id": "u", "category": "a", "category": "b", "x": {"k": 1, "k": 2}}',)], "text string")
    row = with_purchase_record(lines).first()
    assert (row["reason"], row["category"]) == (None, "b")
    dated = spark.createDataFrame([("Daily Meridian", "Thursday,\u00a018 August 1977")], "publisher string, raw_date string")
    assert str(with_issue_date(dated).first()["issued_at"]) == "1977-08-18 00:00:00"
