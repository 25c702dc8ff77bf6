"""Chunks cover texts and resist shifts; repeated passages are found and cut, everything else stays."""

import random

import numpy as np
import pyarrow as pa

from tillroll.llm.repeated_passages import cut_chunks, cut_passages, find_repeated_passages
from tillroll.llm.text_bytes import hash_spans, text_blocks


def words(r, n):
    return " ".join("".join(r.choices("abcdefghijké", k=r.randint(1, 9))) for _ in range(n))


def digests(text):
    block, = text_blocks(pa.array([text]))
    starts, ends = cut_chunks(block)
    assert starts[0] == 0 and ends[-1] == len(text.encode()) and (starts[1:] == ends[:-1]).all()
    return hash_spans(block.data, starts, ends)


def test_insertions_move_no_other_cut():
    text = words(random.Random(1), 4000)
    changed = text[:9000] + "inserted" + text[9000:]
    assert len(np.setdiff1d(digests(text), digests(changed))) <= 3


def test_chunks_do_not_depend_on_neighbouring_texts():
    r = random.Random(2)
    texts = [words(r, n) for n in (0, 1, 30, 400, 3)] + [None]
    block, = text_blocks(pa.array(texts))
    together = hash_spans(block.data, *cut_chunks(block))
    assert sorted(together) == sorted(np.concatenate([digests(t) for t in texts if t]))


def test_repeats_are_found_and_cut(spark):
    r = random.Random(3)
    passage, line = words(r, 55), "licensed under some terms"
    rows = [(i, words(r, 80) + f" {line} " + words(r, 50)) for i in range(60)]
    rows += [(100 + i, words(r, 50) + f" {passage} " + words(r, 50)) for i in range(30)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (201, rows[3][1]), (202, None), (203, ""), (None, rows[4][1]), (204, "a" * 100_000)]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, start int, digest string")
    found = find_repeated_passages(frame)
    got = found.collect()
    assert {r.doc_id for r in got} == {*range(101, 130), 200, 201}
    assert {r.kept_doc_id for r in got} == {100, 3} and len(got) == 31
    texts = dict(rows)
    for row in got:
        part = texts[row.doc_id].encode()[row.start:row.start + row.length].decode(errors="ignore")
        assert part in texts[row.kept_doc_id] and (row.doc_id >= 200 or row.length > len(passage.encode()) - 200)
    left = cut_passages(frame, found)
    assert left.columns == frame.columns and left.count() == len(rows)
    after = {r.doc_id: r.text for r in left.collect()}
    assert after[200] == after[201] == after[203] == "" and after[202] is None
    assert all(after[i] == texts[i] for i in (*range(60), 100, 204))
    assert find_repeated_passages(frame.limit(0)).count() == 0


def test_no_passage_of_more_than_fifty_words_is_missed(spark):
    r = random.Random(4)
    passages = [words(r, 51 + i % 10) for i in range(600)]
    rows = [(copy * 1000 + i, f"{words(r, 30)} {passage} {words(r, 30)}") for copy in (0, 1) for i, passage in enumerate(passages)]
    found = find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.kept_doc_id) for row in found} == {(1000 + i, i) for i in range(600)}


def test_a_repeated_word_is_cut_into_few_equal_chunks():
    for word in ("a", "ha ", "tra la la "):
        found = digests(word * 5000)
        assert len(found) <= len(word) * 5000 / 16 + 10 and len(set(found)) <= 10
