"""Approximate queries stay inside their stated error bounds (exact answers from DuckDB)."""

from __future__ import annotations

import math

from shoplens.plans import logs, sales
from tests.compare import oracle_sql


def test_order_value_quantiles_rank_error(spark, sf001):
    got = {r.product_type: (r.orders, r.p50, r.p90)
           for r in sales.approx_order_value_quantiles(spark, sf001).collect()}
    typed = sales.parse_sales_rows(spark, sf001).where(
        "order_status = 'Completed' AND product_type IS NOT NULL AND total_price IS NOT NULL")
    values = {}
    for r in typed.select("product_type", "total_price").collect():
        values.setdefault(r.product_type, []).append(r.total_price)
    assert set(got) == set(values)
    for product, vals in values.items():
        vals.sort()
        n, p50, p90 = got[product]
        assert n == len(vals)
        for q, v in ((0.5, p50), (0.9, p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (product, q)
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n, (product, q)


def test_heavy_hitters_bounds(spark, sf001):
    counts = {r.user_id: r.visits for r in
              logs.visits_per_user(logs.load_visits(spark, sf001)).collect()}
    total = sum(counts.values())
    got = {r.user_id: r.share_estimate for r in logs.heavy_hitter_visitors(spark, sf001).collect()}
    for user, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert user in got and abs(got[user] - share) <= 0.1 * share
        if share < 0.005:
            assert user not in got
