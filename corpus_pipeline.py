"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept, and the folder of the stored tables (labels and
benchmark items). Its result is written before the next stage reads it, so a failure costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontaminate, jaccard_join, packing, pseudonyms, toxicity
from tillroll.session import new_work_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.fit_on_labels(spark, docs, root))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return jaccard_join.drop_near_duplicates(docs)


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pseudonyms.pseudonymize_documents(docs, pseudonyms.session_key(spark))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", reject_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents that pass, in their sequences."""
    result = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, result, root).write.parquet(path)
        result = spark.read.parquet(path)
    return result
