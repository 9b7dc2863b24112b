"""Runs, trips and misread plates on made-up rows, against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import groupby

import pytest
from shoplens.plans import logs, trips

START = dt.datetime(2024, 3, 4)


@pytest.mark.parametrize("split_rows", [50, 10_000])
def test_history_of_a_hot_user(spark, monkeypatch, split_rows):
    """Half of the lines are one user's, some of its categories fill several blocks; null and empty differ."""
    draw = random.Random(3)
    lines, category = [], "x"
    for i in range(600):
        category = category if draw.random() < 0.97 else draw.choice(["x", "y", "", None])
        user = "hot" if i % 2 else f"u{draw.randrange(20)}"
        lines.append((f"f{i // 300}", (i % 300) * 1000, user, category if user == "hot" else draw.choice(["x", None])))
    want = set()
    for user in {line[2] for line in lines}:
        own = [list(g) for _, g in groupby([line for line in lines if line[2] == user], key=lambda line: line[3])]
        for run, after in zip(own, [*own[1:], [(None, None)]], strict=True):
            want.add((user, *run[0][:2], *after[0][:2], run[0][3], len(run)))
    table = spark.createDataFrame(lines, "file_name string, line_no bigint, user_id string, category string").repartition(3)
    got = logs.lookup_history(table, split_rows).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def one_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
