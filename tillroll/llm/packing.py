"""Packing documents into training sequences of bounded length and balanced cost.

A document is tokenized by a byte-level BPE vocabulary and followed by an end token. Attention makes a
piece of n tokens cost ``n + n * n / QUADRATIC_TOKENS``: pieces in one sequence do not attend to each
other, so many short pieces are cheaper than one long one. Pieces are placed in descending order, each in
the sequence that has cost the least so far and still has room. A piece that fits nowhere is cut.

Every task packs the rows it reads, a block of bounded size at a time, so no text or token is shuffled.
"""

from __future__ import annotations

import heapq
import json
import os
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Piece length at which the quadratic part of the attention cost equals the linear part.
QUADRATIC_TOKENS = 1024
#: Tokens that a task gathers before it packs them.
BLOCK_TOKENS = 1 << 20
#: Word forms whose tokens a task remembers.
REMEMBERED_WORDS = 400_000

#: How byte-level BPE vocabularies split text before merging (the published pattern).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")

# Texts with one of these are split by the pattern as a whole: two white spaces in a row, white space other
# than blanks and line breaks, and the mark that encode() puts between pieces.
UNSPLITTABLE = ("  ", "\n\n", " \n", "\n ", "\0", *map(chr, (
    9, 11, 12, 13, 28, 29, 30, 31, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
    0x3000)))


class ByteLevelTokenizer(dict):
    """Token ids of whole texts as little-endian 32-bit integers, remembered word by word.

    Control tokens of the vocabulary that occur in a text are ordinary text. White space between words
    splits tokens wherever it stands alone, so such texts are cut there and looked up piece by piece.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"] for token in spec["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.token_bytes = {i: token for token, i in ranks.items()}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[piece] = self._as_bytes(piece)
        return ids

    def ids(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    def _as_bytes(self, text: str) -> bytes:
        ids = array("I", self.ids(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in UNSPLITTABLE):
            return self._as_bytes(text)
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.__getitem__, pieces))


def cost(tokens: int) -> float:
    return tokens + tokens * tokens / QUADRATIC_TOKENS


def pack_block(lengths: list[int], capacity: int, last: bool) -> list[tuple[int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence) in sequence order.

    All sequences are filled to capacity. What is left over makes one more, shorter sequence, numbered
    after the others; it is final only if this block is the last one.
    """
    full = sum(lengths) // capacity
    placed, waiting = [], []
    for document, length in enumerate(lengths):
        whole = length // capacity
        placed += [(document, k * capacity, capacity, k) for k in range(whole)]
        if length % capacity:
            waiting.append((-(length % capacity), document, whole * capacity))
    placed = [(d, start, n, number) for number, (d, start, n, _) in enumerate(placed)]
    first = len(placed)
    room = {number: capacity for number in range(first, full)}
    # Pieces come in falling size, so a sequence with room for one has room for the next, too, until it gets a piece.
    fitting, tight = [(0.0, number) for number in room], []
    heapq.heapify(waiting)
    while waiting:
        size, document, start = heapq.heappop(waiting)
        size = -size
        while tight and -tight[0][0] >= size:
            heapq.heappush(fitting, heapq.heappop(tight)[1:])
        if fitting:
            spent, number = heapq.heappop(fitting)
        elif tight:
            _, spent, number = heapq.heappop(tight)
        else:
            placed.append((document, start, size, full))
            continue
        taken = min(size, room[number])
        placed.append((document, start, taken, number))
        room[number] -= taken
        if room[number]:
            heapq.heappush(tight, (-room[number], spent + cost(taken), number))
        if taken < size:
            heapq.heappush(waiting, (taken - size, document, start + taken))
    return sorted(placed, key=lambda piece: piece[3])


def _pack_partition(batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int,
                    end_token: int) -> Iterator[pa.RecordBatch]:
    tokenizer = ByteLevelTokenizer(tokenizer_path)
    end = end_token.to_bytes(4, "little")
    next_sequence = TaskContext.get().partitionId() << 32
    # doc_id, token bytes still to place, tokens placed before them, tokens of the whole document
    block: list[tuple[int | None, bytes, int, int]] = []
    gathered = 0

    def flush(last: bool) -> pa.RecordBatch:
        nonlocal next_sequence, block, gathered
        pieces = pack_block([len(ids) // 4 for _, ids, _, _ in block], capacity, last)
        full = gathered // capacity
        rows, rest, offset, current = [], [], 0, None
        for document, start, length, number in pieces:
            doc_id, ids, before, total = block[document]
            part = ids[4 * start:4 * (start + length)]
            if number == full and not last:
                rest.append((doc_id, part, before + start, total))
                continue
            offset = 0 if number != current else offset
            current = number
            rows.append((doc_id, before + start, length, zlib.crc32(part), total, next_sequence + number, offset))
            offset += length
        next_sequence += full + 1
        block, gathered = rest, sum(len(ids) // 4 for _, ids, _, _ in rest)
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = tokenizer.encode(text.as_py() or "") + end
            block.append((doc_id, ids, 0, len(ids) // 4))
            gathered += len(ids) // 4
            if gathered >= BLOCK_TOKENS:
                yield flush(last=False)
    if block:
        yield flush(last=True)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its place in a sequence.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Sequences are full, but for the
    last one of each input partition. A null or empty text is its end token alone. Repeated rows and null
    ids are packed like any others. ``ids_crc32`` is the checksum of the piece's ids as little-endian
    32-bit integers, so a consumer can verify that it cut the same tokens.

    The result depends on how the input is split into partitions, so read it from a stored table: a task
    that runs again then sees the same rows and gives the same sequences.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_pack_partition, tokenizer_path=tokenizer_path, capacity=capacity, end_token=end_token),
        PIECE_SCHEMA)


def run_pack_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all ``documents``; the vocabulary file defaults to the 50k byte-level one in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), path)
