"""Changes of the funnel by delivery against a funnel that is built anew after each one."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens.plans import change_feed
from shoplens.plans.logs import purchases_from, visits_from
from shoplens.sources.tables import SCHEMAS, read_table
from tests.conftest import data_root

START = dt.datetime(2024, 3, 4)
DELIVERIES = SCHEMAS["visit_deliveries"]


def line(file: str, number: int, hour: int, text: str) -> tuple:
    return file, number, START + dt.timedelta(hours=hour), START, text


def bought(user: str, category: str | None) -> str:
    return f'{{"user_id": "{user}", "category": {"null" if category is None else chr(34) + category + chr(34)}}}'


# Made-up deliveries: a purchase before its visit, a late file that changes nothing,
# a category taken away and given back, re-sent lines, and both logs in one delivery.
PURCHASES = [line("p2", 2, 1, bought("a", "Toys")), line("p1", 2, 2, bought("a", "Books")), line("p2", 3, 3, bought("b", "Books")),
             line("p3", 2, 4, bought("a", "")), line("p3", 3, 5, bought("a", "Toys")), line("p3", 4, 6, bought("b", "Games")),
             line("p2", 2, 6, bought("a", "Toys")), line("p4", 2, 7, bought("b", None))]
VISITS = [line("v1", 2, 2, "a,mail"), line("v1", 3, 0, "b,ads"), line("v1", 4, 3, "b,ads"), line("v1", 2, 5, "a,mail"),
          line("v1", 5, 4, "a,late"), line("v1", 6, 7, "b,none"), line("v1", 7, 1, "c,none"), line("v1", 1, 1, "user_id,source")]


def rebuilt(spark, visit_lines, purchase_lines) -> set[tuple]:
    """The changes from one funnel to the next, each built from all that was delivered."""
    columns = ["file_name", "line_no", "delivered_at", "user_id"]
    visits = [tuple(r) for r in visits_from(visit_lines, False, [*columns, "source"]).collect()]
    purchases = [tuple(r) for r in purchases_from(purchase_lines, False, [*columns, "category"]).collect()]
    found, before = set(), {}
    for now in sorted({r.delivered_at for t in (visit_lines, purchase_lines) for r in t.select("delivered_at").distinct().collect()}):
        lookup = {}
        for _, _, _, user, category in sorted((p for p in purchases if p[2] <= now), key=lambda p: p[:2]):
            lookup[user] = category
        funnel = {v[:2]: (v[3], v[4], lookup[v[3]]) for v in visits if v[2] <= now and lookup.get(v[3])}
        for key in before.keys() | funnel.keys():
            old, new = before.get(key), funnel.get(key)
            if old != new:
                change = "added" if not old else "retagged" if new else "removed"
                found.add((now, *key, change, *(new or (*old[:2], None))))
        before = funnel
    return found


def check(spark, visits, purchases, root: str) -> None:
    want = rebuilt(spark, visits, purchases)
    change_feed.update_funnel(spark, visits, purchases, root)
    rows = change_feed.read_changes(spark, root).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_made_up_deliveries(spark, tmp_path):
    visits, purchases = (spark.createDataFrame(rows, DELIVERIES) for rows in (VISITS, PURCHASES))
    check(spark, visits, purchases, str(tmp_path / "once"))
    root = str(tmp_path / "often")
    for hour in (0, 3, 3, 5, 7):
        arrived = f"delivered_at <= timestamp'2024-03-04 0{hour}:00:00'"
        change_feed.update_funnel(spark, visits.where(arrived), purchases.where(arrived), root)
    assert {tuple(r) for r in change_feed.read_changes(spark, root).collect()} == rebuilt(spark, visits, purchases)
    assert {(r.line_no, r.category) for r in change_feed.current_funnel(spark, root).collect()} == {(2, "Toys"), (5, "Toys")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_logs(spark, tmp_path, folder):
    tables = os.path.join(data_root(), folder)
    check(spark, read_table(spark, tables, "visit_deliveries"), read_table(spark, tables, "purchase_deliveries"), str(tmp_path / "t"))
