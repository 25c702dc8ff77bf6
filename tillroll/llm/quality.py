"""Quality rules for documents: plain counts, and likeness to trusted texts.

A text is first judged by what can be counted in it. What passes is judged by its word n-grams: hashed into buckets,
they have one distribution in trusted texts and another in the whole corpus. The logarithm of the ratio of the two,
averaged over a text's n-grams, says whether it reads more like the trusted texts or more like the rest. A fixed
threshold decides, so the same text always gets the same verdict.

All of it is column expressions. Only bucket counts are shuffled, a few thousand rows whatever the corpus holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets that n-grams of one and two tokens are hashed into.
BUCKETS = 10_000
#: N-grams that the trusted texts are taken to hold besides their own, dealt like those of the whole corpus. So an n-gram
#: new to them is unlikely there, not impossible.
ADDED = 100
#: Trusted texts learned from, at most. Everything else covers all documents.
TRUSTED_TEXTS = 100_000
#: Mean log-ratio per n-gram that a text needs. Ordinary texts lie near 0: they make up most of both sides.
LEAST_RATIO = -0.15
LEAST_WORDS = 10
#: Percentage of words in repeated five-word windows above which a text fails.
MOST_REPEATED = 20
WINDOW_WORDS = 5

_SPACE = r"[ \t-\r]"
_WORDS = r"[^ \t-\r]+"
_SYMBOLS = "#*$%&|<>"
#: Runs of letters and digits, and runs of other visible characters.
_TOKENS = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s]+"


def _from(column: str, first: int, fewer: int) -> Column:
    """The entries of an array from ``first`` on, ``fewer`` than it has.

    Neighbours meet by zipping such slices. A function that looked them up in the array by their place would be slow if
    the optimizer put the whole expression for the array where its column stands.
    """
    return F.slice(column, first, F.greatest(F.size(column) - fewer, F.lit(0)))


def _buckets(documents: DataFrame) -> DataFrame:
    """The documents with ``buckets``: one entry for each token and each two neighbouring tokens of ``text``."""
    into = lambda value: F.pmod(value, F.lit(BUCKETS)).cast("int")
    hashed = documents.withColumn("_tokens", F.transform(F.regexp_extract_all("text", F.lit(_TOKENS), F.lit(0)), lambda t: F.xxhash64(F.lower(t))))
    pairs = F.zip_with(_from("_tokens", 1, 1), _from("_tokens", 2, 1), lambda one, other: into(F.xxhash64(one, other)))
    return hashed.withColumn("buckets", F.concat(F.transform("_tokens", into), pairs)).drop("_tokens")


def fit_ratios(documents: DataFrame, trusted: Column) -> list[float]:
    """For each bucket the log of its probability in rows where ``trusted`` is true, over that in all rows.

    ``documents`` has ``text``. Without any trusted text all ratios are 0, and likeness rejects nothing.
    """
    rows = _buckets(documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce(trusted, F.lit(False)).cast("long").alias("trusted")))
    counts = (rows.select("trusted", F.explode_outer("buckets").alias("bucket")).where("bucket is not null").groupBy("bucket")
              .agg(F.sum("trusted").alias("trusted"), F.count("*").alias("all")).collect())  # At most BUCKETS rows.
    every, target = (sum(row[side] for row in counts) for side in ("all", "trusted"))
    ratios = [0.0] * BUCKETS
    for row in counts:
        share = row["all"] / every
        ratios[row["bucket"]] = math.log((row["trusted"] + ADDED * share) / (target + ADDED) / share)
    return ratios


def _repeated_words(documents: DataFrame) -> DataFrame:
    """The documents with ``n_repeat_words``; ``_words`` holds the hashes of their words."""
    joined = lambda one, other: F.zip_with(one, other, lambda x, y: F.xxhash64(x, y))
    windows = documents.withColumn("_two", joined(_from("_words", 1, 1), _from("_words", 2, 1)))
    windows = windows.withColumn("_four", joined(_from("_two", 1, 2), _from("_two", 3, 2))).drop("_two")
    windows = windows.withColumn("_windows", joined(_from("_four", 1, 1), _from("_words", WINDOW_WORDS, WINDOW_WORDS - 1))).drop("_four")
    # Most texts repeat nothing. In the others, sorting brings equal windows together.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    windows = windows.withColumn("_placed", F.when(repeats, placed))
    equal = F.filter(F.zip_with(_from("_placed", 1, 1), _from("_placed", 2, 1), lambda one, other: F.when(
        one["window"] == other["window"], F.array(one["at"], other["at"]))), lambda places: places.isNotNull())
    windows = windows.withColumn("_twice", F.sort_array(F.array_distinct(F.flatten(equal))))
    # Each of these windows adds its words up to the start of the next one.
    added = F.zip_with("_twice", _from("_twice", 2, 1), lambda at, following: F.least(F.coalesce(following - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return windows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_windows", "_placed", "_twice")


def judge_quality(documents: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """One row per document: doc_id, its counts, ``base_failed``, ``ratio`` and ``kept``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``n_words`` counts runs of characters other
    than ASCII white space, ``word_chars`` their characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    lines with a word that repeat an earlier line, ``n_repeat_words`` the words in windows of five that occur twice or
    more. A text of under ten words, or with over 20 % repeated words, fails. The others are kept if their mean
    ``ratio`` (see :func:`fit_ratios`) is ``least_ratio`` or more. A null text counts as an empty one, which fails.
    Repeated rows and rows without an id each get their own verdict.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORDS))
    rows = rows.withColumns({"_words": F.transform(F.regexp_extract_all("text", F.lit(_WORDS), F.lit(0)), lambda word: F.xxhash64(word)), "_lines": lines})
    rows = _buckets(rows.select(
        "doc_id", "text", "_words", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))).drop("text")
    weights = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    total = F.aggregate("buckets", F.lit(0.0), lambda total, bucket: total + F.get(weights, bucket))
    rows = rows.withColumn("ratio", total / F.greatest(F.size("buckets"), F.lit(1))).drop("buckets")
    counted = _repeated_words(rows).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least_ratio))


def run_judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge all ``documents``; those that ``labels`` calls good are the trusted ones.

    Of these, the ``TRUSTED_TEXTS`` with the smallest hashes of their ids are learned from.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_TEXTS).select("doc_id", F.lit(True).alias("trusted"))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    return judge_quality(documents, fit_ratios(texts, F.col("trusted")))
