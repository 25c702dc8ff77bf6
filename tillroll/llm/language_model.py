"""Scoring texts by a smoothed trigram model, as a weighted automaton with failure arcs.

The automaton has a state for each word and each two neighbouring words of the training texts, and a root without
context. An arc leads from a state to the longest known state that the next word completes, and carries that word's
log-probability. Where a state has no arc for a word, its failure arc forgets the oldest word of the context, at a
cost. One walk from left to right carries the state along and adds up what it passes.

An n-gram with count c after a context with count n has probability (c + k * p) / (n + k), where p is its probability
without the oldest word. So a failure arc costs k / (n + k), and counts of n-grams are all that the model consists of.

N-grams grow with the corpus, so no task gets them all. Documents are dealt into blocks of bounded size; each block is
sent the counts of its own n-grams, and builds just the part of the automaton that its texts can reach. Between blocks,
counts travel as packed arrays, dealt into parts by hash. The way back needs no names of n-grams: totals
return in the order in which the block sorts its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import TextBlock, hash_spans, mix, text_blocks
from tillroll.session import new_work_dir

ADDED = 0.1
#: Weight of the shorter context, in occurrences, after one word and after two.
PRIOR = (64.0, 8.0)
#: Bytes of text after which a block of documents is closed; a longer text ends its block.
DEALT_BYTES = 1 << 22
#: A long text is walked in stretches of so many words at once.
STRETCH = 256

_END = mix(np.array([977], np.uint64))[0]
_KEY_BITS = 52
_TEXTS = "to long, part long, texts binary"
_COUNTS = "to long, block long, keys binary, counts binary"
_TOTALS = "to long, part long, totals binary, train_tokens long, vocabulary long"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def held_out(doc_id: Column) -> Column:
    """A tenth of all documents, by id, that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def tokens_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word, in lower case, and of one end after each text."""
    starts, ends, row = block.words()
    rows = np.arange(block.rows)
    at = np.searchsorted(row, rows, "right")
    return np.insert(hash_spans(block.lowered, starts, ends), at, _END), np.insert(row, at, rows)


def _table_tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts, done = [], 0
    for chunk in texts["text"].chunks:
        for block in text_blocks(chunk):
            tokens, row = tokens_of(block)
            parts.append((tokens, (row + done).astype(np.int32)))
            done += block.rows
    tokens, row = zip(*parts)
    return np.concatenate(tokens), np.concatenate(row)


def _ngrams(tokens: np.ndarray, row: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one, two and three words: a key for each run of so many, and the place of its last word.

    All keys are different numbers of ``_KEY_BITS`` bits, but for rare chance; those of single words are odd.
    """
    runs, hashes = [], tokens
    for words in range(3):
        last = np.flatnonzero(row[words:] == row[:len(row) - words]) + words
        if words:
            hashes = np.append(np.zeros(1, np.uint64), mix(hashes[:-1] * np.uint64(3) + tokens[1:]))
        keys = hashes[last] >> np.uint64(64 - _KEY_BITS)
        runs.append((keys | np.uint64(1) if words == 0 else keys & ~np.uint64(1), last))
    return runs


def _pressed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all highest bytes first, so that unused ones take no room."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T[::-1]), 1)


def _unpressed(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)[::-1].T).view("<u8").ravel()


def _deal(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row for each block: its number, which no other task gives, and its compressed rows."""
    number, room, held = TaskContext.get().partitionId() << 32, most_bytes, []

    def closed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for rows in held:
                out.write_batch(rows)
        return pa.record_batch([pa.array([number]), pa.array([-1]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["to", "part", "texts"])

    for batch in batches:
        start = 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), 1):
            room -= length + 1  # Empty texts have an end to count, too.
            if room <= 0:
                held.append(batch.slice(start, i - start))
                yield closed()
                number, room, held, start = number + 1, most_bytes, [], i
        if start < len(batch):
            held.append(batch.slice(start))
    if held:
        yield closed()


def _count(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Training occurrences of each n-gram in each block, sorted; those seen in held-out texts only count 0."""
    for batch in batches:
        for number, data in zip(batch["to"].to_pylist(), batch["texts"]):
            texts = pa.ipc.open_stream(data.as_buffer()).read_all()
            tokens, row = _table_tokens(texts)
            training = texts["training"].to_numpy().astype(np.uint64)
            marked = np.concatenate([keys << np.uint64(1) | training[row[last]] for keys, last in _ngrams(tokens, row)])
            marked.sort()
            keys = marked >> np.uint64(1)
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            counts, keys = np.add.reduceat(marked & np.uint64(1), first), keys[first]
            part = (keys >> np.uint64(_KEY_BITS - 32)) * np.uint64(parts) >> np.uint64(32)
            edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
            rows = [(int(part[a]), number, _pressed(np.diff(keys[a:b], prepend=np.uint64(0))), _pressed(counts[a:b])) for a, b in zip(edges, edges[1:])]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                  ["to", "block", "keys", "counts"])


def _total(cells: pa.Table) -> pa.Table:
    """To each block the totals of its n-grams, in its own order; one row without a block sums up the words."""
    keys = [np.cumsum(_unpressed(data.as_py()), dtype=np.uint64) for data in cells["keys"]]
    edges = np.cumsum([0, *map(len, keys)])
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpressed(data.as_py()) for data in cells["counts"]])
    totals = np.bincount(place, counts, len(found)).astype(np.uint64)
    words = totals[found % np.uint64(2) == 1]
    part, blocks = cells["to"][0].as_py(), cells["block"].to_pylist()
    return pa.table({"to": pa.array([*blocks, None], pa.int64()), "part": pa.array([part] * (len(blocks) + 1), pa.int64()),
                     "totals": pa.array([*(_pressed(totals[place[a:b]]) for a, b in zip(edges, edges[1:])), None], pa.binary()),
                     "train_tokens": pa.array([*[None] * len(blocks), int(words.sum())], pa.int64()),
                     "vocabulary": pa.array([*[None] * len(blocks), int((words > 0).sum())], pa.int64())})


class Automaton:
    """The states and arcs that the texts of one block can reach.

    N-grams are numbered. The same number names the arc that reads an n-gram's last word, and the state in which the
    n-gram is the context. ``reads[n]`` names, for each place in the texts, the run of n + 1 words that ends there.
    """

    def __init__(self, tokens: np.ndarray, row: np.ndarray, totals: np.ndarray, scale: float) -> None:
        runs = _ngrams(tokens, row)
        keys = np.concatenate([keys for keys, _ in runs])
        order = np.argsort(keys)
        new = np.append(True, np.diff(keys[order]) != 0)
        name = np.empty(len(keys), np.int32)
        name[order] = np.cumsum(new, dtype=np.int32) - 1
        del keys, order, new
        self.reads = np.zeros((3, len(tokens)), np.int32)
        self.count = totals
        chance = np.zeros(len(totals))
        self.forget, self.forget_cost = np.full(len(totals), -1, np.int32), np.zeros(len(totals))
        start = 0
        for words, (_, last) in enumerate(runs):
            own = name[start:(start := start + len(last))]
            self.reads[words, last] = own
            if words == 0:
                chance[own] = (totals[own] + ADDED) / scale
            else:
                shorter, context = self.reads[words - 1, last], self.reads[words - 1, last - 1]
                prior = PRIOR[words - 1]
                chance[own] = (totals[own] + prior * chance[shorter]) / (totals[context] + prior)
                self.forget[own] = shorter
            if words < 2:
                self.forget_cost[own] = np.log10(PRIOR[words] / (totals[own] + PRIOR[words]))
        self.arc = np.log10(chance)

    def walk(self, row: np.ndarray, texts: int) -> np.ndarray:
        """The log10-probability of each text.

        All texts are read side by side, one word at a time. After two words the state no longer depends on
        what came before, so a stretch of a long text starts two words early and leaves these out of its sum.
        """
        edges = np.searchsorted(row, np.arange(texts + 1))
        text = np.repeat(np.arange(texts), -(-np.diff(edges) // STRETCH))
        begin = edges[text] + STRETCH * (np.arange(len(text)) - np.searchsorted(text, text))
        end = np.minimum(begin + STRETCH, edges[text + 1])
        place = np.maximum(begin - 2, edges[text])
        longest = np.argsort(place - end, kind="stable")
        text, begin, end, place = text[longest], begin[longest], end[longest], place[longest]
        state, context = np.full(len(text), -1, np.int32), np.zeros(len(text), np.int8)
        total = np.zeros(len(text))
        while len(going := np.flatnonzero(place < end)):
            place, begin, end = place[:len(going)], begin[:len(going)], end[:len(going)]
            now, known = state[:len(going)], context[:len(going)]
            passed = np.zeros(len(going))
            for words in (2, 1):  # Failure arcs, until an arc reads the word or the root is reached.
                fails = np.flatnonzero((known == words) & (self.count[self.reads[words, place]] == 0))
                passed[fails] += self.forget_cost[now[fails]]
                now[fails] = self.forget[now[fails]]
                known[fails] -= 1
            arc = self.reads[known, place]
            passed += self.arc[arc]
            total[:len(going)] += np.where(place >= begin, passed, 0)
            now[:] = np.where(known == 2, self.forget[arc], arc)
            known[:] = np.where(self.count[arc] > 0, np.minimum(known + 1, 2), 0)
            place = place + 1
        return np.bincount(text, total, texts)


def _score_block(rows: pa.Table, train_tokens: int, vocabulary: int) -> pa.Table:
    rows = rows.sort_by("part")  # The texts come first.
    texts = pa.ipc.open_stream(rows["texts"][0].as_buffer()).read_all()
    totals = np.concatenate([_unpressed(data.as_py()) for data in rows["totals"][1:]]).astype(float)
    tokens, row = _table_tokens(texts)
    automaton = Automaton(tokens, row, totals, train_tokens + ADDED * (vocabulary + 1))
    word, size = automaton.reads[0], len(texts)
    return pa.table({"doc_id": texts["doc_id"], "held_out": pc.invert(texts["training"]), "n_tokens": np.bincount(row, minlength=size),
                     "n_known": np.bincount(row, totals[word] > 0, size).astype(np.int64), "train_tokens": np.full(size, train_tokens),
                     "base_score": np.bincount(row, automaton.arc[word], size), "score": automaton.walk(row, size)})


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").option("parquet.block.size", DEALT_BYTES).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score for every row of ``documents``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. The model learns from rows for which
    ``training`` is true. Tokens are runs of bytes other than ASCII white space, A-Z in lower case, and one end,
    so a null or empty text has one token. ``n_known`` counts tokens that the training texts hold.
    ``base_score`` is the log10-probability of the text without context, ``score`` that of the whole model.
    Repeated rows are learned from and scored each. Without any training text every token scores alike.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    most_bytes = DEALT_BYTES
    blocks = _stored(rows.mapInArrow(lambda batches: _deal(batches, most_bytes), _TEXTS), "dealt-texts")
    dealt = max(1, blocks.count())
    parts = -(-dealt // 2)  # Their number grows with the corpus, not their size.

    counts = blocks.select("to", "texts").mapInArrow(partial(_count, parts=parts), _COUNTS)
    totals = _stored(counts.repartition(parts, "to").groupBy("to").applyInArrow(lambda cells: _total(cells), _TOTALS), "totals")
    size = totals.where("to is null").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("train_tokens", "vocabulary")]).first()

    score = partial(_score_block, train_tokens=size.train_tokens, vocabulary=size.vocabulary)
    reached = blocks.withColumn("totals", F.lit(None).cast("binary")).unionByName(totals.where("to is not null").select("to", "part", "totals"), True)
    return reached.repartition(dealt, "to").groupBy("to").applyInArrow(lambda rows: score(rows), _SCORES)


def run_score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents`` by a model of nine tenths of them."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"), ~held_out(F.col("doc_id")))
