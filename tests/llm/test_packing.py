"""Packing: every token is placed once, sequences are gapless and full, ids are the vocabulary's own."""

import os
import random
import zlib
from bisect import insort
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import packing

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoders(vocabulary):
    reference = tokenizers.Tokenizer.from_file(vocabulary)
    reference.encode_special_tokens = True
    return packing.ByteLevelTokenizer(vocabulary), reference


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(list("ab é1'.s\n\t \u0085\x00\x1f  中")), max_size=30))
def test_ids_equal_the_reference_tokenizer(encoders, text):
    own, reference = encoders
    assert np.frombuffer(own.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_control_strings_are_ordinary_text(encoders):
    own, reference = encoders
    assert 50256 not in np.frombuffer(own.encode("a <|endoftext|> b"), "<u4")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=40))
def test_a_block_fills_all_sequences_but_the_last(lengths):
    pieces = packing.pack_block(lengths, 16, True)
    held, spans = defaultdict(int), defaultdict(list)
    for document, start, length, sequence in pieces:
        held[sequence] += length
        spans[document].append((start, length))
    assert sorted(held.values(), reverse=True) == [16] * (sum(lengths) // 16) + [sum(lengths) % 16] * bool(sum(lengths) % 16)
    for document, length in enumerate(lengths):
        at = 0
        for start, n in sorted(spans[document]):
            assert start == at
            at += n
        assert at == length


def test_long_pieces_are_spread_over_sequences():
    pieces = packing.pack_block([9] * 4 + [1] * 28, 16, True)
    assert {s: [n for _, _, n, t in pieces if t == s] for s in range(4)} == {s: [9] + [1] * 7 for s in range(4)}


def test_each_piece_goes_to_the_cheapest_sequence_with_room():
    """By plain search through all sequences; only a piece that fits nowhere is cut, into the one with most room."""
    r = random.Random(5)
    lengths = [r.choice((r.randint(1, 60), r.randint(300, 700), r.randint(900, 1100))) for _ in range(3000)]
    full = sum(lengths) // 2048
    room, spent, expected = [2048] * full, [0.0] * full, []
    waiting = sorted((-length, document, 0) for document, length in enumerate(lengths))
    while waiting:
        size, document, start = waiting.pop(0)
        open_ones = [k for k in range(full) if room[k]]
        fitting = [k for k in open_ones if room[k] >= -size]
        if not open_ones:
            expected.append((document, start, -size, full))
            continue
        k = min(fitting, key=lambda k: (spent[k], k)) if fitting else min(open_ones, key=lambda k: (-room[k], spent[k], k))
        taken = min(-size, room[k])
        expected.append((document, start, taken, k))
        room[k], spent[k] = room[k] - taken, spent[k] + packing.cost(taken)
        if taken < -size:
            insort(waiting, (size + taken, document, start + taken))
    assert sorted(packing.pack_block(lengths, 2048, last=True)) == sorted(expected)


def test_documents_survive_packing(spark, encoders, vocabulary, monkeypatch):
    _, reference = encoders
    texts = ["the cat sat\non the mat. " * 700, None, "", "a  b", "x" * 5000, "same", "same"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(2)
    pieces = packing.pack_documents(frame, vocabulary).collect()
    ids = {i: [*reference.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    placed, at = defaultdict(list), defaultdict(int)
    for p in pieces:
        part = ids[p.doc_id][p.start:p.start + p.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        placed[p.doc_id] += range(p.start, p.start + p.length)
    for i, tokens in ids.items():
        assert sorted(placed[i]) == list(range(len(tokens)))
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == at[p.sequence_id]
        at[p.sequence_id] += p.length
    assert max(at.values()) <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(frame.limit(0), vocabulary).count() == 0
