"""Sales reports on a small made-up export, including ties, nulls and dirty text."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.plans import sales

COLS = ["row_no", "customer_id", "order_status", "payment_method", "total_price", "addon_total",
        "shipping_type", "product_type", "purchase_date"]
# Made-up export rows.
EXPORT = [
    (1, 1, "Completed", "PayPal", "100.00", "10.00", "Express", "Laptop", "2023-09-30"),
    (2, 1, "Completed", "Cash", "50.00", "0", "Standard", "Tablet", "2023-10-01"),
    (3, 1, "Cancelled", "Cash", "999.00", "99.00", "Express", "Laptop", "2023-10-02"),
    (4, 2, "Completed", "Card", "20.00", "", "Standard", "Tablet", "2024-09-15"),
    (5, 3, "completed", "Cash", "70.00", "7.00", "Express", "Laptop", "2024-01-01"),
    (6, None, "Completed", "Cash", "5.00", "1.00", None, "Tablet", "2023-10-31"),
    (7, 4, "Completed", None, "NA", "NaN", "express", "Tablet", "2023/10/31"),
    (8, 4, "Completed ", "Cash", "1.00", "1.00", "Express", "Tablet", "2023-10-31"),
    (9, 5, "Completed", "Cash", "3.5", "0.5", "Express", None, "2023-11-31"),
    (10, 5, "Completed", "Card", "3.5", "0.5", "Express", None, "2023-11-30 10:00:00"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    from tests.tables import write_tables
    full = []
    for r in EXPORT:
        d = dict(zip(COLS, r))
        full.append((d["row_no"], d["customer_id"], 30, "Female", "No", d["product_type"], "SKU-1",
                     4, d["order_status"], d["payment_method"], "1.00", 1, d["total_price"],
                     d["purchase_date"], d["shipping_type"], None, d["addon_total"]))
    return write_tables(spark, str(tmp_path_factory.mktemp("sales")), shop_orders=full)


def as_dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


def test_customer_profile(spark, tables):
    got = as_dict(sales.customer_profile(spark, tables), "customer_id", "total_spend",
                  "addon_spend", "preferred_payment")
    assert got == {1: (150.0, 10.0, "PayPal"), 2: (20.0, 0.0, "Card"), 4: (0.0, 0.0, None),
                   5: (7.0, 1.0, "Cash")}


def test_report(spark, tables):
    got = {(r.report, r.group_key): r.revenue for r in sales.sales_report(spark, tables).collect()}
    assert got == {
        ("shipping", "Express"): 107.0, ("shipping", "Standard"): 70.0, ("shipping", "express"): 0.0,
        ("product", "Laptop"): 100.0, ("product", "Tablet"): 75.0,
        ("month", "2023-09"): 10.0, ("month", "2023-10"): 1.0, ("month", "2024-09"): 0.0,
        ("month", "2023-11"): 0.5,
        ("quarter", "2023Q3"): 10.0, ("quarter", "2023Q4"): 1.5, ("quarter", "2024Q3"): 0.0,
    }


def test_report_tables_are_key_ordered(spark, tables):
    report = sales.sales_report(spark, tables)
    keys = [r.group_key for r in sales.report_table(report, "month").collect()]
    assert keys == sorted(keys)


def test_rejects_and_rows(spark, tables):
    got = as_dict(sales.sales_row_rejects(spark, tables), "row_no", "problems")
    assert got == {4: (["addon_total"],), 7: (["total_price", "addon_total", "purchase_date"],),
                   9: (["purchase_date"],)}
    typed = as_dict(sales.parse_sales_rows(spark, tables), "row_no", "purchase_day", "quarter")
    assert typed[10] == (dt.date(2023, 11, 30), "2023Q4")


def test_heads_and_top(spark, tables):
    assert [r.row_no for r in sales.sales_head(spark, tables, 3).collect()] == [1, 2, 3]
    top = [(r.position, r.customer_id) for r in
           sales.top_customers_by_spend(spark, tables, 3).orderBy("position").collect()]
    assert top == [(1, 1), (2, 2), (3, 5)]
    head = [r.customer_id for r in sales.customer_profile_head(spark, tables, 2).collect()]
    assert head == [1, 2]


def test_rates(spark, tables):
    cancel = as_dict(sales.cancellation_rate_by_product(spark, tables), "product_type",
                     "completed", "cancelled", "cancel_rate")
    assert cancel == {"Laptop": (1, 1, 0.5), "Tablet": (4, 0, 0.0)}
    share = as_dict(sales.revenue_by_payment_method(spark, tables), "payment_method", "share")
    assert sum(v[0] for v in share.values()) == pytest.approx(1.0)


def test_duplicates(spark, tables):
    assert sales.duplicate_sales_rows(spark, tables).count() == 0
