"""File readers: exact line numbers across many splits, the CSV export, line feeds."""

from __future__ import annotations

import gzip
import os

import pytest

from shoplens.plans import logs, text
from shoplens.sources.files import SALES_HEADER, read_log_files, read_sales_csv, read_text_files


@pytest.fixture()
def tiny_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_log_files_are_numbered_exactly(spark, tmp_path, tiny_splits):
    folder = tmp_path / "logs"
    folder.mkdir()
    a = "".join(f"line {i}\r\n" if i % 3 == 0 else f"line {i}\n" for i in range(1, 200))
    (folder / "a.txt").write_text(a, newline="")
    (folder / "b.txt").write_text("head\nx\n\ny", newline="")
    rows = read_log_files(spark, str(folder)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.file_name), []).append((r.line_no, r.line))
    assert sorted(by_file["a.txt"]) == [
        (i, f"line {i}\r" if i % 3 == 0 else f"line {i}") for i in range(1, 200)]
    assert sorted(by_file["b.txt"]) == [(1, "head"), (2, "x"), (3, ""), (4, "y")]


def test_lines_are_numbered_without_moving_them(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\ny\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = read_log_files(spark, str(tmp_path))
        assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "x"), (2, "y")]
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_funnel_from_log_files(spark, tmp_path, tiny_splits):
    # made-up logs written as files
    (tmp_path / "p").mkdir()
    (tmp_path / "v").mkdir()
    (tmp_path / "p" / "0001.txt").write_text(
        '{"user_id": "user_id", "category": "category"}\n'
        '{"user_id": "a", "category": "Books"}\n{"user_id": "a", "category": "Toys"}\r\n'
        '{"user_id": "b", "category": ""}\n', newline="")
    (tmp_path / "v" / "0001.csv").write_text("user_id,source\na,email\nb,ads\na,\"x, y\"\n",
                                             newline="")
    purchases = read_log_files(spark, str(tmp_path / "p"))
    visits = read_log_files(spark, str(tmp_path / "v"))
    funnel = logs.funnel_from(logs.visits_from(visits), logs.lookup_from(
        logs.purchases_from(purchases)))
    got = sorted((r.user_id, r.source, r.category) for r in funnel.collect())
    assert got == [("a", "email", "Toys"), ("a", "x, y", "Toys")]


def test_sales_csv(spark, tmp_path):
    header = ",".join(SALES_HEADER)
    rows = ["1,30,Female,No, Tablet,SKU-1,4,Completed,Cash,1.00,2,2.00,2024-01-05,Express,,0",
            "2,31,Male,Yes,Laptop,SKU-2,x,Cancelled,PayPal,1.00,1,NA,2024-01-06,Standard,"
            "\"Case, Cable\",5.5"]
    (tmp_path / "export.csv").write_text(header + "\n" + "\n".join(rows) + "\n")
    got = read_sales_csv(spark, str(tmp_path / "export.csv")).orderBy("row_no").collect()
    assert [r.row_no for r in got] == [1, 2]
    assert got[0].product_type == " Tablet" and got[0].addons_purchased is None
    assert got[1].rating is None and got[1].total_price == "NA"
    assert got[1].addons_purchased == "Case, Cable"


def test_text_file_line_feeds(spark, tmp_path, tiny_splits):
    contents = {"f": "g\ng\ng\n", "g": "a\rb\n", "h": "g\ng\ng", "i": "\n\n",
                "j": "x\n" * 100 + "tail", "e": ""}
    for name, body in contents.items():
        (tmp_path / f"{name}.txt").write_text(body, newline="")
    got = {os.path.basename(r.file_name)[0]: r.lines
           for r in read_text_files(spark, str(tmp_path)).collect()}
    want = {k: v.count("\n") for k, v in contents.items() if v}
    assert got == want
    total = text.line_count_of_files(spark, str(tmp_path)).collect()[0].lines
    assert total == sum(v.count("\n") for v in contents.values())


def test_sales_rows_numbered_across_files(spark, tmp_path, tiny_splits):
    header = ",".join(SALES_HEADER)
    row = "1,30,F,No,Tablet,S,4,Completed,Cash,1.00,2,2.00,2024-01-05,Express,,0"
    (tmp_path / "a.csv").write_text(header + "\n" + "\n".join([row] * 7) + "\n")
    (tmp_path / "b.csv").write_text(header + "\n" + "\n".join([row] * 5) + "\n")
    got = read_sales_csv(spark, str(tmp_path)).select("row_no").collect()
    assert sorted(r.row_no for r in got) == list(range(1, 13))


def test_line_feeds_below_a_byte_order_mark(spark, tmp_path, tiny_splits):
    for name, body in {"a": "x\ny\n", "b": "x\ny", "c": "x\n" * 90}.items():
        (tmp_path / f"{name}.txt").write_bytes(b"\xef\xbb\xbf" + body.encode())
    got = {os.path.basename(r.file_name)[0]: r.lines for r in read_text_files(spark, str(tmp_path)).collect()}
    assert got == {"a": 2, "b": 1, "c": 90}


def test_compressed_text_is_refused(spark, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"x\n" * 1000))
    with pytest.raises(Exception, match="compressed file"):
        read_text_files(spark, str(tmp_path)).collect()


def test_sales_csv_with_line_breaks_missing_values_and_broken_rows(spark, tmp_path):
    row = '1,30,F,No,"Tab\nlet",S,4,Completed,NA,1.00,2,2.00,2024-01-05,Express,,0\n'
    path = tmp_path / "export.csv"
    path.write_text(",".join(SALES_HEADER) + "\n" + row * 2)
    got = read_sales_csv(spark, str(path), multi_line=True, missing_values=["NA", "NaN"]).orderBy("row_no").collect()
    assert [(r.row_no, r.product_type, r.payment_method) for r in got] == [(1, "Tab\nlet", None), (2, "Tab\nlet", None)]
    for multi_line in (True, False):
        path.write_text(",".join(SALES_HEADER) + "\n1,2,F\n")
        short = read_sales_csv(spark, str(path), multi_line=multi_line).first()
        assert (short.customer_id, short.age, short.gender, short.loyalty_member, short.addon_total) == (1, 2, "F", None, None)
        path.write_text(",".join(SALES_HEADER) + "\n" + row.replace("\nlet", "").strip() + ",more\n")
        with pytest.raises(Exception, match="more fields than the header"):
            read_sales_csv(spark, str(path), multi_line=multi_line).collect()
