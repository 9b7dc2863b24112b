"""Date-range jobs against a brute-force Python computation on made-up requests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shoplens.plans import periods
from tests.tables import write_tables

SUBMITTED = dt.datetime(2024, 1, 1)


def parse(text):
    try:
        y, m, d = text.split("-")
        if len(y) != 4 or not y.isdigit() or y == "0000" or not (1 <= len(m) <= 2) or \
                not (1 <= len(d) <= 2) or not (m.isdigit() and d.isdigit()):
            return None
        if not (m.isascii() and d.isascii()):
            return None
        return dt.date(int(y), int(m), int(d))
    except (ValueError, AttributeError):
        return None


@pytest.fixture(scope="module")
def requests(spark, tmp_path_factory):
    rnd = random.Random(7)
    rows = [(1, "2022-01-01", "2022-01-03"), (2, "2022-1-1", "2022-1-1"),
            (3, "2024-02-28", "2024-03-01"), (4, "2022-01-03", "2022-01-01"),
            (5, "2022-02-30", "2022-03-01"), (6, "2022/01/01", "2022-01-03"),
            (7, None, "2022-01-03"), (8, " 2022-01-01", "2022-01-02"), (9, "0000-01-01", "0001-01-01"),
            (10, "2022-01-04", "2022-01-06")]
    for i in range(11, 200):
        a = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))
        b = a + dt.timedelta(days=rnd.randint(-3, 40))
        rows.append((i, a.isoformat(), b.isoformat()))
    folder = write_tables(spark, str(tmp_path_factory.mktemp("periods")),
                          period_requests=[(i, s, e, SUBMITTED) for i, s, e in rows])
    return folder, rows


def brute_days(rows):
    out = []
    for i, s, e in rows:
        a, b = parse(s), parse(e)
        if a and b and a <= b:
            out += [(i, a + dt.timedelta(days=k)) for k in range((b - a).days + 1)]
    return out


def test_expand(spark, requests):
    folder, rows = requests
    got = sorted((r.request_id, r.day) for r in periods.expand_date_ranges(spark, folder).collect())
    assert got == sorted(brute_days(rows))
    arrays = {r.request_id: r.dates for r in periods.date_range_arrays(spark, folder).collect()}
    assert arrays[1] == ["2022-01-01", "2022-01-02", "2022-01-03"]
    assert arrays[2] == ["2022-01-01"]
    assert arrays[3] == ["2024-02-28", "2024-02-29", "2024-03-01"]
    assert all(arrays[i] == [] for i in (4, 5, 6, 7, 8, 9))


@pytest.mark.parametrize("block_days", [periods.SWEEP_BLOCK_DAYS, 7, 1])
def test_coverage_and_months(spark, requests, block_days):
    folder, rows = requests
    days = brute_days(rows)
    cov = {r.day: r.requests
           for r in periods.daily_request_coverage(spark, folder, block_days).collect()}
    want = {}
    for _, d in days:
        want[d] = want.get(d, 0) + 1
    assert cov == want
    months = {r.month: (r.days, r.requests) for r in
              periods.requested_days_by_month(spark, folder).collect()}
    want_m = {}
    for i, d in days:
        m = d.strftime("%Y-%m")
        n, ids = want_m.get(m, (0, set()))
        want_m[m] = (n + 1, ids | {i})
    assert months == {m: (n, len(ids)) for m, (n, ids) in want_m.items()}


@pytest.mark.parametrize("block_days", [periods.SWEEP_BLOCK_DAYS, 7, 1])
def test_merge_runs(spark, requests, block_days):
    folder, rows = requests
    covered = sorted({d for _, d in brute_days(rows)})
    runs, start = [], None
    for k, d in enumerate(covered):
        if start is None:
            start = d
        if k + 1 == len(covered) or covered[k + 1] != d + dt.timedelta(days=1):
            runs.append((start, d))
            start = None
    ranges = [(parse(s), parse(e)) for _, s, e in rows
              if parse(s) and parse(e) and parse(s) <= parse(e)]
    want = sorted((a, b, sum(1 for s, e in ranges if a <= s and e <= b)) for a, b in runs)
    got = sorted((r.run_start, r.run_end, r.requests)
                 for r in periods.merge_overlapping_periods(spark, folder, block_days).collect())
    assert got == want
