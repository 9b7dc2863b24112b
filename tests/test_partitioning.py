"""Results do not depend on partitioning, and the skew-join path gives the same funnel."""

from __future__ import annotations

import pytest

from shoplens.plans import logs, periods, sales
from tests.compare import canon

QUERIES = [logs.purchase_funnel, logs.purchase_lookup, logs.source_conversion,
           logs.late_visit_lines, sales.customer_profile, sales.sales_report,
           periods.merge_overlapping_periods]


@pytest.fixture()
def settings(spark):
    changed = {}

    def set_conf(**conf):
        for key, value in conf.items():
            changed.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)
    yield set_conf
    for key, value in changed.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_for_any_partition_count(spark, sf001, settings, query):
    settings(**{"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.files.maxPartitionBytes": "1048576"})
    one = canon(query(spark, sf001).collect())
    settings(**{"spark.sql.shuffle.partitions": "37", "spark.sql.files.maxPartitionBytes": "65536"})
    many = canon(query(spark, sf001).collect())
    assert one == many


def test_funnel_through_shuffle_join_with_skew_settings(spark, sf001, settings):
    # The sf0.01 visit file is one row group, so AQE has a single map output to work
    # with and cannot split it; this pins the shuffle-join path, not the split itself.
    want = canon(logs.purchase_funnel(spark, sf001).collect())
    settings(**{"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.enabled": "true",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.files.maxPartitionBytes": "65536",
                "spark.sql.shuffle.partitions": "16"})
    df = logs.purchase_funnel(spark, sf001)
    got = canon(df.collect())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert got == want
