"""A learned fault detector: store-day features from the detail and summary, a decision tree
trained on the logged fault types, and a score for every store-day.

Features are two partial aggregates (per key, then per store-day), so they scale with the data;
training and scoring are Spark ML stages. The train/hold-out split is a keyed hash of the
store-day, so it is the same under any partitioning, and the held-out accuracy is reported.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keyed_random import uniform
from tillroll.operators.current import current_summary
from tillroll.sources.tables import read_table

DETAIL_KEY = ["date_key", "store_id", "department_id"]
STORE_DAY = ["date_key", "store_id"]
NO_FAULT = "none"
FEATURES = ["rows", "keys", "repeat_rows", "missing_keys", "max_net_gap", "min_margin_pct",
            "max_margin_pct", "net_gap_to_summary", "tx_gap_to_summary"]


def store_day_features(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Per store-day: row and key counts, repeats, departments missing against the store's
    usual set, the largest net identity gap, the margin range and the gaps to the summary."""
    per_key = detail.groupBy(*DETAIL_KEY).agg(
        F.count("*").alias("_rows"),
        F.max(F.abs(F.col("net_sales") - (F.col("gross_sales") - F.col("discount_amount"))))
        .cast("double").alias("_gap"),
        F.min(F.col("gross_margin_pct").cast("double")).alias("_min_m"),
        F.max(F.col("gross_margin_pct").cast("double")).alias("_max_m"),
        F.sum("net_sales").alias("_net"), F.sum("transactions").alias("_tx"))
    usual = per_key.select("store_id", "department_id").distinct() \
        .groupBy("store_id").agg(F.count("*").alias("_usual"))
    per_day = per_key.groupBy(*STORE_DAY).agg(
        F.sum("_rows").cast("double").alias("rows"), F.count("*").cast("double").alias("keys"),
        F.max("_gap").alias("max_net_gap"), F.min("_min_m").alias("min_margin_pct"),
        F.max("_max_m").alias("max_margin_pct"), F.sum("_net").alias("_net"),
        F.sum("_tx").alias("_tx"))
    summ = current_summary(summary).select(*STORE_DAY, "net_sales_total", "transactions_total")
    out = per_day.join(usual, "store_id", "left").join(summ, STORE_DAY, "left")
    return out.select(
        *STORE_DAY, "rows", "keys", (F.col("rows") - F.col("keys")).alias("repeat_rows"),
        (F.col("_usual") - F.col("keys")).cast("double").alias("missing_keys"),
        F.coalesce("max_net_gap", F.lit(0.0)).alias("max_net_gap"),
        F.coalesce("min_margin_pct", F.lit(0.0)).alias("min_margin_pct"),
        F.coalesce("max_margin_pct", F.lit(0.0)).alias("max_margin_pct"),
        F.coalesce(F.abs(F.col("_net") - F.col("net_sales_total")).cast("double"), F.lit(0.0))
        .alias("net_gap_to_summary"),
        F.coalesce(F.abs(F.col("_tx") - F.col("transactions_total")).cast("double"), F.lit(0.0))
        .alias("tx_gap_to_summary"))


def labelled(features: DataFrame, log: DataFrame) -> DataFrame:
    """Features with the logged fault type of each store-day (``none`` when unlogged)."""
    labels = log.groupBy(*STORE_DAY).agg(F.min("anomaly_type").alias("actual_type"))
    return features.join(labels, STORE_DAY, "left") \
        .withColumn("actual_type", F.coalesce("actual_type", F.lit(NO_FAULT)))


def learned_fault_detector(detail: DataFrame, summary: DataFrame, log: DataFrame,
                           seed: int = 42, holdout: float = 0.2,
                           max_depth: int = 6) -> tuple[DataFrame, float]:
    """Train on the kept store-days, score all of them; returns (scores, held-out accuracy)."""
    data = labelled(store_day_features(detail, summary), log) \
        .withColumn("is_holdout", uniform(seed, "detector:split", STORE_DAY) < F.lit(holdout))
    label = StringIndexer(inputCol="actual_type", outputCol="_label", handleInvalid="keep")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    tree = DecisionTreeClassifier(labelCol="_label", featuresCol="_features",
                                  maxDepth=max_depth, seed=seed)
    label_model = label.fit(data)
    back = IndexToString(inputCol="prediction", outputCol="predicted_type",
                         labels=label_model.labels)
    model = Pipeline(stages=[label_model, vector, tree, back]).fit(data.where(~F.col("is_holdout")))
    scored = model.transform(data).select(
        *STORE_DAY, "actual_type", "predicted_type",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        "is_holdout")
    held = scored.where("is_holdout").agg(
        F.avg((F.col("actual_type") == F.col("predicted_type")).cast("double"))).first()[0]
    return scored, float(held or 0.0)


def run_learned_fault_detector(spark: SparkSession, root: str) -> DataFrame:
    """Fault-type predictions for every stored store-day, trained on the logged faults."""
    scores, _ = learned_fault_detector(read_table(spark, root, "department_sales"),
                                       read_table(spark, root, "store_summary"),
                                       read_table(spark, root, "anomaly_log"))
    return scores
