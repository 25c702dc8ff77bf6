"""Token alignment against the tokenizers' own output and brute-force counts."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm.token_alignment import PairIndex, align_tokenizers, run_align_tokenizers


def tokens(folder: str, texts: list[str | None]) -> list[tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]] | None]:
    """Ids and bytes of both vocabularies for each text that they spell."""
    level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    level.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found = []
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in level.id_to_token(i))) for i in level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode()) for i in piece.encode(text or "")]
        spelled = all(b"".join(t for _, t in side) == (" " + (text or "")).encode() for side in (a, b))
        found.append((a, b) if text and spelled else None)
    return found


def groups(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> list[tuple[list[int], list[int]]]:
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, _ in side[bisect(at, before):bisect(at, cut)]] for side, at in zip((a, b), ends)) for before, cut in zip([0, *cuts], cuts)]


def expected(folder: str, texts: list[str | None]) -> list[tuple]:
    aligned = [groups(*both) if both else None for both in tokens(folder, texts)]
    counts = Counter((a[-1], b[-1]) for one in aligned if one for a, b in one)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = []
    for one in aligned:
        if one is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        links = [(a[-1], b[-1]) for a, b in one]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in one)
        rows.append((sum(len(a) for a, _ in one), sum(len(b) for _, b in one), len(one), len(links), sum(counts[x] == highest[x[1]] for x in links),
                     sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest()))
    return rows


def test_equals_brute_force(spark):
    chosen = random.Random(8)
    parts = ["the", "window", "don't", "1234", "Üä", "ñandú", "x" * 30, "\U0001f600", "<s>", "<|endoftext|>", "##", ",", "東京", "é", "▁", " "]
    texts = [None, "", " ", "\n", "a", " a", "a ", "a\n", "\na", "a  b", "a\n\nb", "a\tb", "a \n b", "a\0b", "word\nNext one", "x\r\ny"]
    texts += ["".join(chosen.choice(parts[:-2]) + chosen.choice([" ", " ", "\n", "", "  "][:chosen.choice([3, 4, 5])]) for _ in range(chosen.randrange(40))) for _ in range(150)]
    texts += [" ".join(chosen.choices(parts, k=12)) for _ in range(20)] + [" ".join(chosen.choices(parts[:-2], k=9_000))] + ["the same text again"] * 3
    rows = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, n_a int").repartition(5)
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(rows, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    plain = expected(folder, texts)
    for row in found.collect():
        assert tuple(row)[1:] == plain[row.doc_id], repr(texts[row.doc_id])[:200]


def test_stored_documents(spark, small):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small}/documents.parquet").collect()}
    plain = dict(zip(texts, expected(os.environ["TOKENIZER_DIR"], list(texts.values()))))
    assert {row.doc_id: tuple(row)[1:] for row in run_align_tokenizers(spark, small).collect()} == plain


def test_no_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
    assert tuple(align_tokenizers(spark.createDataFrame([(None, None)], "doc_id long, text string"), *paths).first()) == (None, 0, 0, 0, 0, 0, 0, "")


def test_each_key_has_its_own_place():
    keys = np.unique(np.random.default_rng(6).integers(0, 1 << 62, 50_000, dtype=np.uint64))
    index = PairIndex(keys)
    assert sorted(index.places(keys).tolist()) == list(range(len(keys)))
    assert (index.places(keys + np.uint64(1 << 62)) == -1).all()
    assert PairIndex(keys[:0]).places(keys[:3]).tolist() == [-1] * 3
