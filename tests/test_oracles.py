"""Every query that has reference SQL returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.compare import diff, duckdb_rows, oracle_names, oracle_sql

PLAN_MODULES = ["shoplens.plans.sales", "shoplens.plans.logs", "shoplens.plans.issues",
                "shoplens.plans.periods", "shoplens.plans.plates", "shoplens.plans.text",
               "shoplens.plans.upsert", "shoplens.plans.attribution",
                "shoplens.plans.trips"]


def batch_query(name: str):
    for mod in PLAN_MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if fn is not None:
            return fn
    return None


BATCH = [n for n in oracle_names() if batch_query(n) is not None]


@pytest.mark.parametrize("name", BATCH)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"{tables_dir} is absent")
    got = batch_query(name)(spark, tables_dir).collect()
    want = duckdb_rows(tables_dir, oracle_sql(name))
    problem = diff(got, want)
    assert not problem, f"{name} on {folder}: {problem}"
