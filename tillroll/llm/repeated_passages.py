"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the last 16 bytes of a text. The text is cut at the least hash of every 48 in a row, so equal
passages are cut alike wherever they stand, and an insertion moves no cut but those next to it. A chunk that, with
the 16 bytes before it, also occurs in a document with a smaller id is a repeat. Neighbouring repeats make a passage.

The first cut of a passage that its surroundings cannot move lies in its first 64 bytes, the last one in its last 48.
What lies between is always found, so no repeat of 212 bytes or more is missed, unless it repeats itself inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import TextBlock, hash_spans, mix, signed, text_blocks

WINDOW_BYTES = 16
#: Of so many hashes in a row, the least one makes a cut; chunks are no longer than this, and half as long on average.
CUT_WINDOW = 48
#: Chunks of a text that repeats itself at shorter distances are joined up to this length.
LEAST_CHUNK_BYTES = 16
#: Shorter repeats, such as a common line, are left alone. A passage loses up to 112 bytes at its ends.
LEAST_PASSAGE_BYTES = 100

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def cut_chunks(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all chunks of a block; together they cover every text."""
    rolled = _GEAR[block.data]
    width = 1
    while width < WINDOW_BYTES:  # The hash of 2w bytes is that of the last w, plus the shifted one of those before.
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(2 * width))
        width *= 2
    low = np.uint64(0xFFFFFFFF)
    least = (rolled.astype(np.uint64) << np.uint64(32)) | (low - np.arange(len(rolled), dtype=np.uint64))  # Of equal hashes the last one counts.
    width = 1
    while width < CUT_WINDOW:
        step = min(width, CUT_WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    lengths, at = np.diff(block.offsets), np.arange(len(least))
    begins, ends = (np.repeat(x, lengths)[:len(least)] for x in (block.offsets[:-1], block.offsets[1:]))
    least = least[(at - begins >= WINDOW_BYTES - 1) & (at + CUT_WINDOW <= ends)]  # Others hold another text's bytes.
    cuts = (low - (least & low)).astype(np.int64) + 1
    cuts = cuts[np.diff(cuts, prepend=-1) > 0]
    gaps, hashes = np.diff(cuts, prepend=-LEAST_CHUNK_BYTES), rolled[cuts - 1]
    again = np.zeros(len(cuts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (gaps[1:] < LEAST_CHUNK_BYTES)
    place = np.arange(len(cuts))
    place -= np.maximum.accumulate(np.where(again, 0, place))
    cuts = cuts[place % -(-LEAST_CHUNK_BYTES // gaps) * again == 0]
    edges = np.union1d(cuts, block.offsets)
    return edges[:-1], edges[1:]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(2)):
            starts, ends = cut_chunks(block)
            row = np.searchsorted(block.offsets, starts, "right") - 1
            before = np.maximum(starts - WINDOW_BYTES, block.offsets[row])  # Else chunks of a few bytes would meet by chance.
            ids, versions = (batch.column(c).slice(block.first_row, block.rows).take(pa.array(row)) for c in (0, 1))
            yield pa.record_batch(
                [ids, versions, signed(hash_spans(block.data, before, ends)), pa.array((starts - block.offsets[row]).astype(np.int32)),
                 pa.array((ends - starts).astype(np.int32))], ["doc_id", "version", "digest", "start", "length"])


def chunk_documents(documents: DataFrame) -> DataFrame:
    """One row per chunk: doc_id, version (a checksum of the text), digest (with the bytes before), start and length in bytes."""
    rows = documents.where("doc_id is not null and text <> ''").select(
        F.col("doc_id").cast("long"), F.crc32("text").alias("version"), "text")
    return rows.mapInArrow(_chunks, "doc_id long, version long, digest long, start int, length int")


def find_repeated_passages(documents: DataFrame, least_bytes: int = LEAST_PASSAGE_BYTES) -> DataFrame:
    """One row per passage that repeats one in another document: doc_id, version, start, length, kept_doc_id.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Positions count UTF-8 bytes. The
    document with the smallest id keeps a passage and has no row for it; ``kept_doc_id`` names it. If parts of a
    passage are kept by several documents, the smallest id is named. Null and empty texts and rows without an id
    take no part. Repeated rows count once. Texts that share an id are searched one by one, but what they have
    in common with each other is no repeat.
    """
    chunks = chunk_documents(documents)
    kept = (chunks.groupBy("digest").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last"))
            .where(F.col("last") > F.col("kept_doc_id")).drop("last"))
    repeats = chunks.join(kept, "digest").where(F.col("doc_id") > F.col("kept_doc_id"))
    text = Window.partitionBy("doc_id", "version").orderBy("start")
    end = F.col("start") + F.col("length")
    joined = F.lag(end).over(text) == F.col("start")
    runs = (repeats.select("doc_id", "version", "start", "length", "kept_doc_id").distinct()
            .withColumn("new", F.when(joined, 0).otherwise(1)).withColumn("run", F.sum("new").over(text)))
    return (runs.groupBy("doc_id", "version", "run")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"), F.min("kept_doc_id").alias("kept_doc_id"))
            .where(F.col("length") >= least_bytes).drop("run"))


def cut_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents``, with all their columns and rows, without the passages found in them."""
    spans = passages.groupBy(F.col("doc_id").alias("cut_doc_id"), F.col("version").alias("cut_version")).agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("cut_spans"))

    @F.udf("string", useArrow=True)
    def without(text: str | None, cuts: list | None) -> str | None:
        if not cuts:
            return text
        data, at, parts = text.encode(), 0, []
        for start, length in cuts:
            parts.append(data[at:start])
            at = start + length
        return (b"".join(parts) + data[at:]).decode(errors="ignore")

    met = documents.join(spans, (documents["doc_id"] == spans["cut_doc_id"]) & (F.crc32(documents["text"]) == spans["cut_version"]), "left")
    return met.withColumn("text", without("text", "cut_spans")).select(*documents.columns)


def run_find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Search all ``documents`` for passages that an earlier document has, too."""
    return find_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
