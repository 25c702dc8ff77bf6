"""The learned fault detector beats always answering "no fault" on held-out store-days."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.detector import NO_FAULT, learned_fault_detector
from tillroll.sources.tables import read_table


def test_held_out_accuracy_beats_the_majority_answer(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores, accuracy = learned_fault_detector(read_table(spark, root, "department_sales"),
                                              read_table(spark, root, "store_summary"),
                                              read_table(spark, root, "anomaly_log"))
    held = scores.where("is_holdout")
    majority = held.agg(F.avg((F.col("actual_type") == NO_FAULT).cast("double"))).first()[0]
    assert accuracy > majority
    caught = held.where((F.col("actual_type") != NO_FAULT)
                        & (F.col("predicted_type") == F.col("actual_type"))).count()
    assert caught > 0
    assert scores.count() == scores.select("date_key", "store_id").distinct().count()
