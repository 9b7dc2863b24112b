"""Clustering against a brute-force loop, and the model on data with a planted signal."""

from __future__ import annotations

import random

import numpy as np

from shoplens.operators.clustering import lloyd
from shoplens.plans import models
from tests.tables import write_tables


def brute_lloyd(points: np.ndarray, k: int):
    centres, prev = points[:k].copy(), None
    while True:
        dist = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        assign = dist.argmin(1)
        for j in range(k):
            if (assign == j).any():
                centres[j] = points[assign == j].mean(0)
        if prev is not None and (assign == prev).all():
            return assign, centres
        prev = assign


def test_lloyd_matches_brute_force(spark):
    rnd = random.Random(3)
    pts = [(i, round(rnd.uniform(0, 1000) * (1 + i % 3), 2), round(rnd.uniform(0, 50), 2))
           for i in range(1, 301)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    got = {r.id: (r.cluster, r.center_x, r.center_y) for r in lloyd(df, "id", "x", "y").collect()}
    assign, centres = brute_lloyd(np.array([[x, y] for _, x, y in pts]), 4)
    for (i, _, _), a in zip(pts, assign):
        cluster, cx, cy = got[i]
        assert cluster == a
        assert abs(cx - centres[a][0]) < 1e-6 and abs(cy - centres[a][1]) < 1e-6


def test_ties_go_to_lower_centre_and_few_points(spark):
    # two identical starting points: every tie goes to centre 0, centre 1 stays empty
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 10.0, 0.0), (4, 20.0, 0.0),
                                (5, 11.0, 0.0)], "id long, x double, y double")
    got = {r.id: (r.cluster, r.center_x) for r in lloyd(df, "id", "x", "y").collect()}
    assert got == {1: (0, 0.0), 2: (0, 0.0), 3: (2, 10.5), 4: (3, 20.0), 5: (2, 10.5)}
    few = spark.createDataFrame([(7, 1.0, 2.0), (9, 3.0, 4.0)], "id long, x double, y double")
    got = sorted((r.id, r.cluster, r.center_x) for r in lloyd(few, "id", "x", "y").collect())
    assert got == [(7, 0, 1.0), (9, 1, 3.0)]


def test_cancellation_model_learns_a_planted_signal(spark, tmp_path):
    # Made-up orders: cash payments are mostly cancelled, card payments rarely.
    rnd = random.Random(11)
    rows = []
    for i in range(1, 3001):
        method = rnd.choice(["Cash", "Credit Card"])
        p_cancel = 0.85 if method == "Cash" else 0.1
        status = "Cancelled" if rnd.random() < p_cancel else "Completed"
        rows.append((i, i % 97, 30, "Male", "No", rnd.choice(["Laptop", "Tablet"]), f"SKU-{i}", 3,
                     status, method, "1.00", rnd.randint(1, 10), "1.00", "2024-01-01",
                     rnd.choice(["Standard", "Express"]), None, "0"))
    folder = write_tables(spark, str(tmp_path), shop_orders=rows)
    orders = models.labelled_orders(spark.read.parquet(f"{folder}/shop_orders.parquet"))
    model = models.fit_cancellation_model(orders)
    assert models.held_out_auc(model, orders) > 0.8
    scored = models.cancellation_model(spark, folder)
    test = scored.where("split = 'test'").collect()
    accuracy = sum(r.cancelled == r.predicted_cancelled for r in test) / len(test)
    assert 400 < len(test) < 800 and accuracy > 0.8
