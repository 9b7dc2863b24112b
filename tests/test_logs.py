"""Purchase lookup, funnel and log analytics on small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.plans import logs
from tests.tables import log_rows, write_tables

# Made-up purchase log: header, two users with Cyrillic categories, then users
# whose last category is empty or null, a re-sent copy and malformed lines.
PURCHASES = [
    '{"user_id": "user_id", "category": "category"}',
    '{"user_id": "1840e0b9d4", "category": "Продукты"}',
    '{"user_id": "4e4f90fcfb", "category": "Электроника"}',
    '{"user_id": "u3", "category": "Books"}',
    '{"user_id": "u4", "category": "Books"}',
    '{"user_id": "u5", "category": "Books"}',
    '{"user_id": "u3", "category": "Toys"}\r',
    '{"user_id": "u4", "category": ""}',
    '{"user_id": "u5", "category": null}',
    '',
    '{"user_id": 7, "category": "Books"}',
    '{"user_id": "u6", "category": "Books"',
    '{"user_id": "U3", "category": "Garden"}',
]
VISITS = [
    "user_id,source",
    "1840e0b9d4,email",
    "1840e0b9d4,email",
    "u3,context",
    "u4,other",
    "u5,other",
    "u9,other",
    "user_id,other",
    "u3",
    "u3,a,b",
    '"u3","ads, paid"\r',
    "",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("logs"))
    purchase = log_rows("p/0001.txt", PURCHASES)
    visit = log_rows("v/0001.csv", VISITS)
    # a re-sent copy of visit line 4 and of purchase line 7, delivered late
    visit.append(visit[3])
    purchase.append(purchase[6])
    return write_tables(spark, folder, purchase_log=purchase, visit_log=visit)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_lookup_last_write_wins(spark, tables):
    got = dict(rows(logs.purchase_lookup(spark, tables), "user_id", "category"))
    assert got == {"1840e0b9d4": "Продукты", "4e4f90fcfb": "Электроника", "u3": "Toys",
                   "u4": "", "u5": None, "U3": "Garden"}


def test_preview_follows_first_appearance(spark, tables):
    got = [(r.position, r.user_id, r.category)
           for r in logs.purchase_lookup_preview(spark, tables, 5).orderBy("position").collect()]
    assert got == [(1, "1840e0b9d4", "Продукты"), (2, "4e4f90fcfb", "Электроника"),
                   (3, "u3", "Toys"), (4, "u4", ""), (5, "u5", None)]


def test_funnel(spark, tables):
    got = rows(logs.purchase_funnel(spark, tables), "user_id", "source", "category")
    assert got == sorted([("1840e0b9d4", "email", "Продукты")] * 2
                         + [("u3", "context", "Toys"), ("u3", "ads, paid", "Toys")])


def test_rejects(spark, tables):
    p = rows(logs.purchase_log_rejects(spark, tables), "line_no", "reason")
    assert p == [(11, "bad_user_id"), (12, "not_json")]
    v = rows(logs.visit_log_rejects(spark, tables), "line_no", "reason")
    assert v == [(9, "fields_1"), (10, "fields_3")]


def test_parsed_logs_count_copies_once(spark, tables):
    visits = logs.parse_visit_log(spark, tables)
    assert visits.count() == 8
    assert visits.select("file_name", "line_no").distinct().count() == 8
    purchases = logs.parse_purchase_log(spark, tables)
    assert purchases.count() == 9


def test_analytics(spark, tables):
    conv = {r.source: (r.visits, r.buyer_visits)
            for r in logs.source_conversion(spark, tables).collect()}
    assert conv == {"email": (2, 2), "context": (1, 1), "other": (4, 0), "ads, paid": (1, 1)}
    reach = rows(logs.category_reach(spark, tables), "category", "buyers", "visiting_buyers")
    assert reach == [("Garden", 1, 0), ("Toys", 1, 1), ("Продукты", 1, 1), ("Электроника", 1, 0)]
    nb = rows(logs.non_buyer_visits_by_source(spark, tables), "source", "visits", "visitors")
    assert nb == [("other", 2, 2)]
    assert rows(logs.buyers_without_visits(spark, tables), "user_id") == [
        ("4e4f90fcfb",), ("U3",)]
    top = [(r.position, r.user_id, r.visits) for r in
           logs.top_visitors(spark, tables, 2).orderBy("position").collect()]
    assert top == [(1, "1840e0b9d4", 2), (2, "u3", 2)]


def test_redelivered_lines(spark, tables):
    got = rows(logs.redelivered_lines(spark, tables), "log_name", "file_name", "lines_repeated",
               "extra_rows")
    assert got == [("purchase", "p/0001.txt", 1, 1), ("visit", "v/0001.csv", 1, 1)]


def test_late_lines_match_brute_force(spark, tmp_path):
    # Made-up file: arrival times jump back for some lines.
    start = dt.datetime(2024, 1, 1)
    offsets = [0, 10, 20, -100, 30, 40, -30, 50, 200, 60, 61, 210, 130]
    raw = [("f", i + 1, start + dt.timedelta(minutes=m), "x") for i, m in enumerate(offsets)]
    folder = write_tables(spark, str(tmp_path), visit_log=raw)
    from shoplens.operators.ordering import prefix_max_before
    got_df = logs.late_visit_lines(spark, folder)
    got = rows(got_df, "line_no", "lag_seconds")
    want = []
    for i, (_, n, t, _) in enumerate(raw):
        prior = max((r[2] for r in raw[:i]), default=None)
        if prior is not None and (prior - t).total_seconds() > 3600:
            want.append((n, (prior - t).total_seconds()))
    assert got == sorted(want)
    # blocks of 3 lines give the same answer as one block
    df = spark.createDataFrame([(r[0], r[1], offsets[i]) for i, r in enumerate(raw)],
                               "g string, o long, v long")
    small = {r.o: r.prior for r in prefix_max_before(df, "g", "o", "v", "prior", 3).collect()}
    big = {r.o: r.prior for r in prefix_max_before(df, "g", "o", "v", "prior", 1000).collect()}
    assert small == big


def test_prefix_maximum_deals_rows_to_more_tasks_as_they_grow(spark, monkeypatch):
    from shoplens.operators import ordering
    from shoplens.session import tasks_for
    assert tasks_for(spark, 1) == 8 and tasks_for(spark, 20_000_001) == 81
    monkeypatch.setattr(ordering, "tasks_for", lambda spark, rows: 10 + rows)
    df = spark.createDataFrame([("f", k, k) for k in range(3)], "g string, o long, v long")
    plan = ordering.prefix_max_before(df, "g", "o", "v")._jdf.queryExecution().executedPlan().toString()
    assert ", 13), REPARTITION_BY_NUM" in plan
