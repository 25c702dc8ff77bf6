"""Finding benchmark items inside training documents.

An item is contained in a document when the document holds at least a given share of the item's distinct
five-word shingles. Items are partitioned by size, and each keeps the minima of its shingle hashes: the
larger its partition, the more. A document is a candidate when it holds enough of an item's minima. How
many that must be follows from the share, so that an item contained in a document is missed with a
probability below ``MISS_PROBABILITY``, whatever the sizes of both. Candidates are then verified with all
shingles.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.operators.joins import checked_broadcast

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-6
#: Minima that an item keeps, by the most shingles that its partition allows.
PARTITIONS = ((32, 12), (128, 16), (512, 24), (None, 32))

_WHITE_SPACE = " \t\n\x0b\f\r"


def minima_needed(kept: int, containment: float = CONTAINMENT, miss: float = MISS_PROBABILITY) -> int:
    """Minima of ``kept`` that a containing document has but for the given probability; at least one."""
    below, found = 0.0, 0
    while True:
        below += comb(kept, found) * containment ** found * (1 - containment) ** (kept - found)
        if below > miss:
            return max(1, found)
        found += 1


def shingle_rows(texts: DataFrame, *keep: str) -> DataFrame:
    """The columns in ``keep`` and the ``shingle`` hash of every run of five words of ``text``.

    Words are compared in lower case. The position is exploded and not the shingles, so hashing runs in
    generated code and no list of shingles is ever held.
    """
    words = F.split(F.lower(F.btrim("text", F.lit(_WHITE_SPACE))), r"[ \t\n\x0B\f\r]+")
    split = texts.select(*keep, words.alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    placed = split.select(*keep, "words", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("at"))
    return placed.select(*keep, F.xxhash64(*[F.col("words")[F.col("at") + k] for k in range(SHINGLE_WORDS)])
                         .alias("shingle"))


def _by_partition(size: Column, value) -> Column:
    """``value(minima)`` for the partition that an item of this size belongs to."""
    chosen = F.lit(value(PARTITIONS[-1][1]))
    for most, minima in reversed(PARTITIONS[:-1]):
        chosen = F.when(size <= most, F.lit(value(minima))).otherwise(chosen)
    return chosen


def index_items(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Each item's distinct shingles: item_id, shingle, n_shingles, minimum (is it kept?), needed."""
    shingles = shingle_rows(items, "item_id").distinct()
    ranked = shingles.select(
        "item_id", "shingle", F.count("*").over(Window.partitionBy("item_id")).alias("n_shingles"),
        F.row_number().over(Window.partitionBy("item_id").orderBy("shingle")).alias("rank"))
    kept = _by_partition(F.col("n_shingles"), lambda minima: minima)
    needed = _by_partition(F.col("n_shingles"), lambda minima: minima_needed(minima, containment))
    # An item with fewer shingles than minima keeps them all, and the share itself says how many are needed.
    few = F.greatest(F.lit(1), F.ceil(F.col("n_shingles") * F.lit(containment) - 1e-9)).cast("int")
    return ranked.select("item_id", "shingle", "n_shingles", (F.col("rank") <= kept).alias("minimum"),
                         F.when(F.col("n_shingles") <= kept, few).otherwise(needed).alias("needed"))


def find_contained_items(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and item that it contains: doc_id, item_id, n_shared, n_shingles, containment.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Texts that are null or shorter than five words hold no shingle: such items are found nowhere
    and such documents contain nothing. Repeated rows count once. Documents that share an id but not their
    text are compared one by one, and each that contains an item has its own row. Rows with a null id take
    part. If an item id occurs with several texts, their shingles make one item.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    index = index_items(items.select("item_id", "text"), containment)
    minima = checked_broadcast(index.where("minimum").select("item_id", "shingle", "needed"))
    candidates = (shingle_rows(texts, "doc_id", "text_hash").join(minima, "shingle").distinct()
                  .groupBy("doc_id", "text_hash", "item_id", "needed").agg(F.count("*").alias("found"))
                  .where(F.col("found") >= F.col("needed"))
                  .select("doc_id", "text_hash", "item_id"))
    same_document = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    held = candidates.select("doc_id", "text_hash").distinct()
    full_texts = texts.join(held, same_document(texts, held), "left_semi")
    found = shingle_rows(full_texts, "doc_id", "text_hash").distinct()
    wanted = candidates.alias("c").join(index.alias("i"), F.col("c.item_id").eqNullSafe(F.col("i.item_id"))).select(
        F.col("c.doc_id").alias("doc"), F.col("c.text_hash").alias("hash"), "c.item_id", "i.shingle", "n_shingles")
    shared = found.join(wanted, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("text_hash") == F.col("hash"))
                        & (found["shingle"] == wanted["shingle"]))
    return (shared.groupBy("doc_id", "text_hash", "item_id", "n_shingles").agg(F.count("*").alias("n_shared"))
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("n_shared") >= F.col("n_shingles") * F.lit(containment) - 1e-9)
            .select("doc_id", "item_id", "n_shared", "n_shingles", "containment"))


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents``, with all their columns, without those that contain an item.

    Of documents that share an id, all go if one of them contains an item. Documents with a null id stay,
    unless a document without an id contains an item.
    """
    leaked = find_contained_items(documents, items).select(F.col("doc_id").alias("leaked_doc_id")).distinct()
    return documents.join(leaked, documents["doc_id"].eqNullSafe(leaked["leaked_doc_id"]), "left_anti")


def run_find_contained_items(spark: SparkSession, root: str) -> DataFrame:
    """Search all ``documents`` for the items of ``benchmark``."""
    return find_contained_items(spark.read.parquet(f"{root}/documents.parquet"),
                                spark.read.parquet(f"{root}/benchmark.parquet"))
