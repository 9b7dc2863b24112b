"""Literal cases for the column parsers, including odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.csv_fields import with_visit_record
from shoplens.functions.dates import iso_bound, with_issue_date
from shoplens.functions.json_lines import is_blank, with_purchase_record
from shoplens.functions.money import money
from shoplens.plans.sales import purchase_day
from shoplens.plans.text import line_feeds


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def classified(spark, values, with_fn):
    """Rows of ``with_fn`` over one text column, in input order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
    return with_fn(df, "text").orderBy("i").collect()


# Made-up purchase lines, valid and deliberately broken.
JSON_CASES = [
    ('{"user_id": "a1", "category": "Books"}', (None, "a1", "Books")),
    ('{"category": "Toys", "user_id": "a2"}', (None, "a2", "Toys")),
    ('{"user_id": "a3", "category": null}', (None, "a3", None)),
    ('{"user_id": "a4", "category": ""}', (None, "a4", "")),
    ('{"user_id": "a5", "category": "  "}', (None, "a5", "  ")),
    ('{"user_id": "a6", "category": "\\u0421\\u0430", "amount": 1.5}', (None, "a6", "Са")),
    ('  {"user_id": "a7", "category": "x"}\t', (None, "a7", "x")),
    ('{"user_id": "a", "category": "b"} x', ("not_json", None, None)),
    ('{"user_id": "a", "category": "b"}{}', ("not_json", None, None)),
    ('{"user_id": "a", "category": "b"}]', ("not_json", None, None)),
    ('{"user_id": "a", "category": "}{"}', (None, "a", "}{")),
    ('{"user_id": "a", "category": {"k": [1, {"z": 2}]}}', ("bad_category", None, None)),
    ('{"user_id": "0e4dcbaa46', ("not_json", None, None)),
    ('[1, 2]', ("not_object", None, None)),
    ('"text"', ("not_object", None, None)),
    ('"text" x', ("not_json", None, None)),
    ('12 13', ("not_json", None, None)),
    ('{"category": "Books"}', ("missing_user_id", None, None)),
    ('{"user_id": 166, "category": "Books"}', ("bad_user_id", None, None)),
    ('{"user_id": null, "category": "Books"}', ("bad_user_id", None, None)),
    ('{"user_id": "a8"}', ("missing_category", None, None)),
    ('{"user_id": "a9", "category": 5}', ("bad_category", None, None)),
    ('{"user_id": "a9", "category": true}', ("bad_category", None, None)),
]


def test_purchase_record(spark):
    got = classified(spark, [c for c, _ in JSON_CASES], with_purchase_record)
    for (line, want), row in zip(JSON_CASES, got):
        assert (row.reason, row.user_id, row.category) == want, line


def test_blank_lines(spark):
    assert one_column(spark, ["", "   ", "\t", "x", " x "], is_blank) == [True, True, True, False, False]


# Made-up visit lines, valid and deliberately broken.
CSV_CASES = [
    ("u1,email", (None, "u1", "email")),
    ('"u2",social', (None, "u2", "social")),
    ('u3,"a, b"', (None, "u3", "a, b")),
    ('u4,"say ""hi"""', (None, "u4", 'say "hi"')),
    ("u5,", (None, "u5", "")),
    (" u6,Email ", (None, " u6", "Email ")),
    ("user_id,source", (None, "user_id", "source")),
    ("u7,контекст", (None, "u7", "контекст")),
    ("u8", ("fields_1", None, None)),
    ("u9,email,mobile", ("fields_3", None, None)),
    (",,", ("fields_3", None, None)),
    ('"u10,email', ("bad_quotes", None, None)),
    ('"u11"x,email', ("bad_quotes", None, None)),
    ('u"12,email', ("bad_quotes", None, None)),
    ('"a,b",c,"d"', ("fields_3", None, None)),
]


def test_visit_record(spark):
    got = classified(spark, [c for c, _ in CSV_CASES], with_visit_record)
    for (line, want), row in zip(CSV_CASES, got):
        assert (row.reason, row.user_id, row.source) == want, line


def test_long_quoted_field_does_not_overflow(spark):
    long_line = 'u1,"' + "x," * 5000 + '"'
    row = classified(spark, [long_line], with_visit_record)[0]
    assert row.reason is None and row.source == "x," * 5000


# Made-up printed issue dates, including malformed ones.
ISSUE_CASES = [
    ("Volga Evening Post", "Wednesday, October 2, 2002", dt.datetime(2002, 10, 2), None),
    ("Harbour Chronicle", "Friday, 11.10.13", dt.datetime(2013, 10, 11), None),
    ("Daily Meridian", "Thursday, 18 August 1977", dt.datetime(1977, 8, 18), None),
    ("Harbour Chronicle", "Monday, 11.10.13", dt.datetime(2013, 10, 11), None),
    ("Harbour Chronicle", "Sunday, 01.01.68", dt.datetime(2068, 1, 1), None),
    ("Harbour Chronicle", "Wednesday, 01.01.69", dt.datetime(1969, 1, 1), None),
    ("Harbour Chronicle", "thursday,  3.9.15", dt.datetime(2015, 9, 3), None),
    ("Volga Evening Post", "SATURDAY,  march 3,   1956", dt.datetime(1956, 3, 3), None),
    ("Daily Meridian", "18 August 1977", None, "bad_format"),
    ("Daily Meridian", "Thu, 18 August 1977", None, "bad_format"),
    ("Daily Meridian", " Thursday, 18 August 1977", None, "bad_format"),
    ("Daily Meridian", "Thursday, 18 August 1977 ", None, "bad_format"),
    ("Daily Meridian", "Thursday, 31 April 1977", None, "no_such_day"),
    ("Harbour Chronicle", "Friday, 29.02.23", None, "no_such_day"),
    ("Harbour Chronicle", "Friday, 29.02.24", dt.datetime(2024, 2, 29), None),
    ("Harbour Chronicle", "Friday, 11.13.13", None, "no_such_day"),
    ("Harbour Chronicle", "Friday, 00.10.13", None, "no_such_day"),
    ("Daily Meridian", "Friday, 1 January 0000", None, "no_such_day"),
    ("Daily Meridian", "Friday, 1 January 0001", dt.datetime(1, 1, 1), None),
    ("Volga Evening Post", "Friday, Octember 2, 2002", None, "bad_format"),
    ("Harbour Chronicle", "n/a", None, "bad_format"),
    ("Harbour Chronicle", None, None, "no_date"),
    ("Harbour Chronicle ", "Friday, 11.10.13", None, "unknown_publisher"),
    ("harbour chronicle", "Friday, 11.10.13", None, "unknown_publisher"),
    ("Coastal Gazette", "Friday, 11.10.13", None, "unknown_publisher"),
    (None, None, None, "unknown_publisher"),
]


def test_issue_dates(spark):
    df = spark.createDataFrame([(i, p, r) for i, (p, r, _, _) in enumerate(ISSUE_CASES)],
                               "i int, publisher string, raw_date string")
    got = with_issue_date(df).orderBy("i").collect()
    for (pub, raw, want, reason), row in zip(ISSUE_CASES, got):
        assert (row.issued_at, row.reason) == (want, reason), (pub, raw)


@pytest.mark.parametrize("text,want", [
    ("2022-01-01", dt.date(2022, 1, 1)), ("2022-1-1", dt.date(2022, 1, 1)),
    ("2024-02-29", dt.date(2024, 2, 29)), ("2022-02-30", None), ("2022/01/01", None),
    (" 2022-01-01", None), ("0000-01-01", None), ("+12022-01-01", None),
    ("2022-001-01", None), ("01.02.2022", None), (None, None), ("9999-12-31", dt.date(9999, 12, 31)),
])
def test_iso_bound(spark, text, want):
    assert one_column(spark, [text], iso_bound) == [want]


# Made-up plate texts, including look-alike letters and cut plates.
PLATES = [
    ("А222ВС96", True, "А222ВС", "96"),
    ("АБ22ВВ193", False, None, None),
    ("А222BС96", False, None, None),        # Latin B
    ("А222ВС196", True, "А222ВС", "196"),
    ("А000АА00", True, "А000АА", "00"),
    ("а222вс96", False, None, None),
    ("А222ВС96\n", False, None, None),
    ("А222ВС9６", True, "А222ВС", "9６"),   # full-width digit
    ("А222ВС1966", False, None, None),
    ("А 222ВС96", False, None, None),
    (None, False, None, None),
]


def test_money(spark):
    got = one_column(spark, ["12.50", "-3", "7", "NA", "N/A", "NaN", "", " 1", "1.", ".5", None,
                             "1e3"], money)
    assert [None if g is None else float(g) for g in got] == [
        12.5, -3.0, 7.0, None, None, None, None, None, None, None, None, None]


def test_purchase_day(spark):
    got = one_column(spark, ["2024-05-04", "2024-05-04 14:28:00", "2024/07/02", "2023-02-30",
                             "NA", "", None, "2024-05-04 25:00:00", "2024-5-4",
                             "2024-05-04T14:28:00"], purchase_day)
    assert got == [dt.date(2024, 5, 4), dt.date(2024, 5, 4), None, None, None, None, None, None,
                   None, None]


def test_line_feeds(spark):
    got = one_column(spark, ["g\ng\ng\n", "a\rb\n", "g\ng\ng", "", "\n\n", "x\r\ny\r\n"],
                     line_feeds)
    assert got == [3, 1, 2, 0, 2, 2]
