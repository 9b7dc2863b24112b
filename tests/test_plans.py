"""Plan shape: no Python UDF anywhere, no shuffle in per-row jobs, filters reach the scan."""

from __future__ import annotations

import importlib
import inspect

import pytest

PLAN_MODULES = ["shoplens.plans.sales", "shoplens.plans.logs", "shoplens.plans.issues",
                "shoplens.plans.periods", "shoplens.plans.plates", "shoplens.plans.text",
                "shoplens.plans.attribution", "shoplens.plans.trips"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_functions():
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod_name and params[:2] == ["spark", "tables_dir"]:
                yield name, fn


@pytest.mark.parametrize("name,fn", list(query_functions()), ids=lambda v: v if isinstance(v, str) else "")
def test_no_python_in_plan(spark, sf0001, name, fn):
    text = plan_text(fn(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("mod,name", [
    ("shoplens.plans.issues", "normalize_issue_dates"),
    ("shoplens.plans.periods", "expand_date_ranges"),
    ("shoplens.plans.periods", "date_range_arrays"),
    ("shoplens.plans.sales", "parse_sales_rows"),
    ("shoplens.plans.text", "line_count_per_file"),
])
def test_per_row_jobs_do_not_shuffle(spark, sf0001, mod, name):
    df = getattr(importlib.import_module(mod), name)(spark, sf0001)
    assert "Exchange" not in plan_text(df)


def test_completed_filter_and_pruning_reach_the_scan(spark, sf0001):
    from shoplens.plans import sales
    text = plan_text(sales.revenue_by_month(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,Completed)]" in text
    assert "ReadSchema: struct<order_status:string,total_price:string,purchase_date:string," \
           "addon_total:string>" in text
