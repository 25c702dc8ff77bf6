"""Aligning two tokenizers: which tokens of one vocabulary end where tokens of the other do, and how often.

Both token sequences of a text cover the same bytes. Where a token of each ends at the same byte, the sequences are cut
into groups, and the two tokens are linked. One of two linked tokens is always the end of the other, so there can be no
more different pairs than the vocabularies have characters, however large the corpus is.

The first pass finds each task's pairs. A minimal perfect hash then gives every different pair a place of its own in a
dense vector of counts, and these vectors are summed in a tree. The second pass aligns the texts again and looks the
counts up; the pair stored at a place proves that it is the right one.

Neither tokenizer joins anything across a single blank or line break, so most texts are encoded word by word, and
frequent words are encoded once.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.packing import UNSPLITTABLE, ByteLevelTokenizer
from tillroll.llm.text_bytes import mix
from tillroll.session import new_work_dir

#: Words whose tokens a task remembers, and the length up to which it does.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 100
#: Characters of text that a task works on at a time.
BLOCK_CHARACTERS = 1 << 18
#: Count vectors that one task of the tree sums up.
SUMMED_AT_ONCE = 32

_BLANK = "▁"  # How the second vocabulary writes a blank.
OUTPUT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


@dataclass(frozen=True)
class Aligned:
    """Pieces of text in both vocabularies: for each its numbers of tokens and of links and its groups as text, which is
    None if the tokens don't spell the piece; and the linked pairs of all pieces in a row."""

    n_a: np.ndarray
    n_b: np.ndarray
    links: np.ndarray
    groups: list[str | None]
    pairs: np.ndarray


class Aligner:
    """Encodes many pieces at once and finds where tokens of both vocabularies end together."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self._a = ByteLevelTokenizer(byte_level_path)
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_a = [self._a.token_bytes.get(i, b"") for i in range(1 + max(self._a.token_bytes))]
        self._bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(_BLANK, " ").encode() for i, piece in enumerate(pieces)]
        self._lengths_a, self._lengths_b = (np.array([*map(len, spelled)]) for spelled in (self._bytes_a, self._bytes_b))
        # Each token's id with the mark behind it: within a side, at the end of it, and at the end of a piece.
        self._written = [f"{i}{mark}" for i in range(len(self._bytes_a)) for mark in ",|"] + [f"{i}{mark}" for i in range(len(pieces)) for mark in ",;\n"]

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The text behind a blank, cut before each blank and line break where that changes no token."""
        text = " " + text
        if text.endswith(" ") or any(mark in text for mark in UNSPLITTABLE):
            return [text]
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]

    def align(self, pieces: list[str]) -> Aligned:
        # Single words stay apart in one long text, too. A whole text may end in white space, which joins what follows.
        words = not any(" " in piece[1:] or piece[-1].isspace() for piece in pieces)
        a = [self._a.ids("".join(pieces))] if words else [*map(self._a.ids, pieces)]
        # The second tokenizer puts a blank before whatever it gets. Behind a line break there is none, so it goes again.
        b = self._b.encode([piece[1:] if piece[0] == " " else piece for piece in pieces], num_threads=1)
        b = [ids if piece[0] == " " else ids[1:] for piece, ids in zip(pieces, b)]
        n_a, n_b = np.array([*map(len, a)], np.int64), np.array([*map(len, b)], np.int64)
        if words:
            n_a = np.diff(np.searchsorted(np.cumsum(self._lengths_a[a[0]]), np.cumsum([len(piece.encode()) for piece in pieces]), "right"), prepend=0)
        a, b = [*chain.from_iterable(a)], [*chain.from_iterable(b)]
        whole = "".join(pieces).encode()
        if any(b"".join(map(spelled.__getitem__, ids)) != whole for spelled, ids in ((self._bytes_a, a), (self._bytes_b, b))):
            if len(pieces) == 1:
                none = np.zeros(1, np.int64)
                return Aligned(none, none, none, [None], np.zeros(0, np.uint64))
            one, other = self.align(pieces[:len(pieces) // 2]), self.align(pieces[len(pieces) // 2:])
            return Aligned(*(x + y if isinstance(x, list) else np.append(x, y) for x, y in zip(vars(one).values(), vars(other).values())))
        return self._linked(np.array(a, np.int64), np.array(b, np.int64), n_a, n_b)

    def _linked(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> Aligned:
        """The pieces lie in a row, so places in all of their bytes say which tokens end together."""
        ends_a, ends_b = np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b])
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        pairs = (a[last_a] << 32 | b[last_b]).view(np.uint64)
        links_up_to = np.append(0, np.cumsum(last_a))[np.append(0, np.cumsum(n_a))]
        mark_b = last_b.astype(np.int64)
        mark_b[np.cumsum(n_b)[n_b > 0] - 1] = 2
        written = np.concatenate([2 * a + last_a, 2 * len(self._bytes_a) + 3 * b + mark_b])
        group = np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1])
        text = "".join(map(self._written.__getitem__, written[np.argsort(group, kind="stable")].tolist()))
        return Aligned(n_a, n_b, np.diff(links_up_to), text.split("\n")[:-1], pairs)


class PairIndex:
    """A minimal perfect hash: each of the given different keys has its own place from 0 on, without gaps.

    Keys that meet no other in a table of twice their number have found their place. The rest try again in the next.
    """

    def __init__(self, keys: np.ndarray):
        self._places: list[np.ndarray] = []
        self.keys = np.zeros(len(keys), np.uint64)
        done = 0
        while len(keys):
            at = self._hash(keys, len(self._places), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            places = np.where(alone, done + np.cumsum(alone) - 1, -1).astype(np.int32)
            placed = alone[at]
            self.keys[places[at[placed]]] = keys[placed]
            self._places.append(places)
            done += int(alone.sum())
            keys = keys[~placed]

    @staticmethod
    def _hash(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1 for keys that aren't in the index."""
        found = np.full(len(keys), -1, np.int64)
        for level, places in enumerate(self._places):
            open_ = found < 0
            found[open_] = places[self._hash(keys[open_], level, len(places))]
        known = found >= 0
        found[known] = np.where(self.keys[found[known]] == keys[known], found[known], -1)
        return found


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, characters = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        characters += len(block[-1])
        if characters >= BLOCK_CHARACTERS:
            yield block
            block, characters = [], 0
    if block:
        yield block


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(found), np.int64)
    np.add.at(totals, place, counts)
    return found, totals


def _pairs(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """One row for each task: its different pairs and their counts."""
    aligner, words = Aligner(*paths), Counter()
    spelled: dict[str, bool] = {}
    learned: list[Aligned] = []
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add_up() -> None:
        nonlocal keys, counts
        times = np.repeat([words[word] for word in spelled], np.concatenate([one.links for one in learned]))
        keys, counts = _totals(np.concatenate([keys, *(one.pairs for one in learned)]), np.append(counts, times))
        for full in (words, spelled, learned):
            full.clear()

    for batch in batches:
        for block in _blocks(batch.column(0)):
            split = [aligner.pieces(text) for text in block if text]
            if new := list(set().union(*split) - spelled.keys()):
                learned.append(aligner.align(new))
                spelled.update(zip(new, [groups is not None for groups in learned[-1].groups]))
            for pieces in split:
                if all(map(spelled.__getitem__, pieces)):
                    words.update(pieces)
            if len(spelled) >= REMEMBERED_WORDS or sum(map(len, new)) > BLOCK_CHARACTERS:
                add_up()
    if learned:
        add_up()
    yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([keys.tobytes()]), pa.array([counts.tobytes()])], ["part", "keys", "counts"])


def _dense(batches: Iterator[pa.RecordBatch], index: PairIndex) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
            vector = np.zeros(len(index.keys), np.int64)
            vector[index.places(np.frombuffer(keys, np.uint64))] = np.frombuffer(counts, np.int64)
            yield pa.record_batch([pa.array([part]), pa.array([vector.tobytes()])], ["part", "counts"])


def _summed(vectors: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(row.as_buffer(), np.int64) for row in vectors["counts"])
    return pa.table({"part": [vectors["part"][0].as_py() // SUMMED_AT_ONCE], "counts": [total.tobytes()]})


def count_pairs(documents: DataFrame, paths: tuple[str, str]) -> tuple[PairIndex, np.ndarray]:
    """The index of all linked pairs, and how many links hold each of them."""
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "token-pairs")
    documents.select("text").mapInArrow(partial(_pairs, paths=paths), "part long, keys binary, counts binary").write.parquet(path)
    parts = spark.read.schema("part long, keys binary, counts binary").parquet(path)
    different = parts.select("keys").mapInArrow(_different, "pair long").distinct().toPandas()["pair"]  # Bounded by the vocabularies.
    index = PairIndex(np.sort(different.to_numpy(np.int64)).view(np.uint64))
    vectors = parts.mapInArrow(partial(_dense, index=index), "part long, counts binary")
    left = (parts.agg(F.max("part")).first()[0] or 0) + 1
    while left > 1:
        vectors = vectors.groupBy(F.expr(f"part div {SUMMED_AT_ONCE}")).applyInArrow(_summed, "part long, counts binary")
        left = -(-left // SUMMED_AT_ONCE)
    total = vectors.first()
    return index, np.frombuffer(bytes(total["counts"]), np.int64) if total else np.zeros(0, np.int64)


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys in batch.column(0):
            yield pa.record_batch([pa.array(np.frombuffer(keys.as_buffer(), np.int64))], ["pair"])


def _looked_up(batches: Iterator[pa.RecordBatch], paths: tuple[str, str], index: PairIndex, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(*paths)
    # With one more entry for pairs that no other text has, at the place -1.
    counts, target = np.append(counts, 0), np.append(index.keys, 0).astype(np.uint64) & np.uint64(0xFFFFFFFF)
    highest = np.zeros(int(target.max()) + 1, np.int64)
    np.maximum.at(highest, target.astype(np.int64), counts)
    best = counts == highest[target.astype(np.int64)]
    known: dict[str, tuple | None] = {}

    def learn(words: list[str]) -> None:
        one = aligner.align(words)
        places, ends = index.places(one.pairs), np.append(0, np.cumsum(one.links))
        sums = [np.diff(np.append(0, np.cumsum(values[places]))[ends]).tolist() for values in (best.astype(np.int64), counts)]
        known.update(zip(words, (None if groups is None else (*numbers, groups) for *numbers, groups in zip(
            one.n_a.tolist(), one.n_b.tolist(), one.links.tolist(), *sums, one.groups))))

    for batch in batches:
        rows = []
        for block in _blocks(batch.column(1)):
            split = [aligner.pieces(text) if text else [] for text in block]
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            new = list(set().union(*split) - known.keys())
            long = [word for word in new if len(word) > REMEMBERED_LENGTH]
            if new:
                learn(new)
            for pieces in split:
                found = list(map(known.__getitem__, pieces))
                if not found or None in found:
                    rows.append((0, 0, 0, 0, 0, ""))
                    continue
                *numbers, groups = zip(*found)
                rows.append((*map(sum, numbers), hashlib.sha256(";".join(groups).encode()).hexdigest()))
            for word in long:
                del known[word]
        n_a, n_b, links, best_links, total, digest = zip(*rows) if rows else [()] * 6
        yield pa.record_batch([batch.column(0), *(pa.array(x, pa.int64()) for x in (n_a, n_b, links, links, best_links, total)), pa.array(digest, pa.string())],
                              [field.split()[0] for field in OUTPUT.split(", ")])


def align_tokenizers(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """One row per document: its tokens in both vocabularies, their groups and links, and how frequent the links are.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Vocabulary a is a byte-level one and encodes
    the text behind a blank, b is one of pieces that adds this blank itself. ``n_best`` counts links to the a token that
    the b token is linked with most often in all documents, ties included; ``count_sum`` adds up how often each linked
    pair occurs in all documents. ``groups_sha256`` is the digest of the groups' ids, as in ``1,2|3;4|5,6``. A null or
    empty text, and one that the tokens of either vocabulary don't spell exactly, has zeros and an empty digest.
    Repeated rows and rows without an id count like any others.
    """
    paths = (byte_level_path, piece_path)
    index, counts = count_pairs(documents, paths)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_looked_up, paths=paths, index=index, counts=counts), OUTPUT)


def run_align_tokenizers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Align all ``documents`` in the 50k byte-level and the 32k piece vocabulary of ``folder``, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
