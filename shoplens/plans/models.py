"""Models over the sales export: customer spend segments and a cancellation model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.clustering import lloyd
from shoplens.plans.sales import CANCELLED, COMPLETED, customer_profile
from shoplens.sources.tables import SALES_COLUMNS, read_table


def customer_spend_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Four spend groups of customers by (total_spend, addon_spend), unscaled.

    The profile (one small row per customer) is persisted because every
    clustering iteration reads it again; its lineage is two aggregations, so a
    lost block is simply recomputed.
    """
    profile = customer_profile(spark, tables_dir).select(
        "customer_id", "total_spend", "addon_spend").persist(StorageLevel.MEMORY_AND_DISK)
    clusters = lloyd(profile, "customer_id", "total_spend", "addon_spend", k=k)
    return clusters.select("customer_id", "cluster", F.col("center_x").alias("center_spend"),
                           F.col("center_y").alias("center_addon"))


CATEGORICAL = ["product_type", "payment_method", "shipping_type"]
HOLDOUT_BUCKETS = 5  # one bucket in five is held out for evaluation


def labelled_orders(raw: DataFrame) -> DataFrame:
    """Completed or cancelled orders with the label and a deterministic split.

    The split hashes the row's content, not its row number, so a re-exported copy
    always lands on the same side as its original and cannot leak into the test
    set.  Missing categories become their own level; missing quantity becomes 0.
    """
    content = [c for c in SALES_COLUMNS if c != "row_no"]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in content]), F.lit(HOLDOUT_BUCKETS))
    return (raw.where(F.col("order_status").isin(COMPLETED, CANCELLED))
            .select("row_no",
                    *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
                    F.coalesce(F.col("quantity"), F.lit(0)).cast("double").alias("quantity"),
                    (F.col("order_status") == CANCELLED).cast("double").alias("label"),
                    F.when(bucket == 0, F.lit("test")).otherwise(F.lit("train")).alias("split")))


def cancellation_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + ["quantity"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ])


def fit_cancellation_model(orders: DataFrame) -> PipelineModel:
    return cancellation_pipeline().fit(orders.where(F.col("split") == "train"))


def held_out_auc(model: PipelineModel, orders: DataFrame) -> float:
    """Area under the ROC curve on the held-out orders."""
    scored = model.transform(orders.where(F.col("split") == "test"))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)


def cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on four fifths of the labelled orders and score every labelled order.

    Columns: row_no, split ('train' or 'test'), cancelled (the true label),
    cancel_probability and predicted_cancelled.  Quality is measured on the
    'test' rows, which the model never saw.
    """
    orders = labelled_orders(read_table(spark, tables_dir, "shop_orders")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_cancellation_model(orders)
    scored = model.transform(orders)
    return scored.select(
        "row_no", "split", (F.col("label") == 1.0).alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
        (F.col("prediction") == 1.0).alias("predicted_cancelled"))
