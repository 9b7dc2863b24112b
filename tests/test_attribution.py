"""Latest visit before a purchase: ties, late lines, re-sent lines and a hot visitor."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shoplens.plans.attribution import attribute

START = dt.datetime(2024, 3, 4)
SCHEMA = "file_name string, line_no bigint, logged_at timestamp, user_id string, "


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_ties_late_and_resent_lines(spark):
    visits = [("v1", 2, at(10), "a", "mail"), ("v1", 3, at(20), "a", "ads"), ("v2", 2, at(20), "a", ""),
              ("v1", 9, at(20), "a", "shop"), ("v1", 9, at(20), "a", "shop"), ("v3", 2, at(5), "a", "late"),
              ("v1", 4, at(1), "A", "other")]
    purchases = [("p", 2, at(20), "a", "x"), ("p", 3, at(19.9), "a", "x"), ("p", 4, at(7), "a", "x"),
                 ("p", 5, at(4), "a", "x"), ("p", 6, at(99), "b", "y")]
    got = attribute(spark.createDataFrame(purchases, SCHEMA + "category string"),
                    spark.createDataFrame(visits, SCHEMA + "source string"))
    assert sorted((r.line_no, r.source, r.visited_at) for r in got.collect()) == [
        (2, "", at(20)), (3, "mail", at(10)), (4, "late", at(5)), (5, None, None), (6, None, None)]


@pytest.mark.parametrize("split_rows", [10, 10_000])
def test_hot_visitor(spark, split_rows):
    """Half of the visits are one user's; the answer is the same whether or not they are cut into spans."""
    draw = random.Random(1)
    user = lambda: "hot" if draw.random() < 0.5 else f"u{draw.randrange(40)}"
    moment = lambda: at(draw.randrange(0, 3000) * 7)
    visits = [("v", i, moment(), user(), f"s{i}") for i in range(800)]
    purchases = [("p", i, moment(), user(), "c") for i in range(300)]
    want = []
    for _, line, when, who, _ in purchases:
        before = max(((t, n, s) for _, n, t, u, s in visits if u == who and t <= when), default=(None, None, None))
        want.append((line, before[2], before[0]))
    got = attribute(spark.createDataFrame(purchases, SCHEMA + "category string"),
                    spark.createDataFrame(visits, SCHEMA + "source string"), split_rows)
    assert sorted((r.line_no, r.source, r.visited_at) for r in got.collect()) == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and "__span" in plan
