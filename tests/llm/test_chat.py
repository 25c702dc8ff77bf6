"""Chat formatting: exact round trips and templates that rewrite history. All turns are made up for the test."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.chat import (digest_conversations, escape, format_conversations, instruction_template, locate_turns,
                               read_turn, unescape)

PIECES = ["[INST]", "[/INST]", "</s>", "<s>", "\\", "[", "<", "/", "s>", "INST]", "<ROLE x>", "</ROLE >", " ", "é", "\n", "ok", ">"]
texts = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a>b\\", "x\n> "]), texts), max_size=5))
def test_turns_can_be_read_back(turns):
    output, spans = locate_turns(turns, instruction_template)
    assert output == instruction_template(turns) and "".join(output[a:b] for a, b in spans) == output
    for (role, text), (start, end) in zip(turns, spans):
        found, a, b = read_turn(output[start:end])
        assert (found, unescape(output[start + a:start + b])) == (role, text)
        assert not any(mark in escape(text) for mark in ("[INST]", "[/INST]", "</s>", "<s>", "<ROLE ", "</ROLE "))


def last_answer_only(turns):
    """Drops earlier answers, as templates do that hide reasoning."""
    last = max((i for i, (role, _) in enumerate(turns) if role == "assistant"), default=-1)
    return "".join(text for i, (role, text) in enumerate(turns) if role != "assistant" or i == last)


def test_rewritten_history_is_detected(spark):
    assert locate_turns([("user", "a"), ("assistant", "b"), ("user", "c")], last_answer_only)[1] is not None
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c"), (2, 0, "user", "a")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = format_conversations(frame, last_answer_only, lambda span: ("user", 0, len(span))).collect()
    assert {r.conv_id: (r.formatted, r.rewrites, r.turns is None) for r in rows} == {1: ("ac", True, True), 2: ("a", False, False)}


def test_digests_come_from_the_output(spark):
    rows = [(1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "system", "s" * 100_000), (1, 1, "user", None), (2, 0, "assistant", "é𝄞"),
            (2, 1, "user", ""), (2, 1, "user", ""), (None, None, None, "x"), *[(3, i, "assistant", "t") for i in range(500)]]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, start int")
    got = {r.conv_id: r for r in digest_conversations(format_conversations(frame)).collect()}
    for conv in (1, 2, 3, None):
        turns = sorted(((t or 0), r or "", x or "") for c, t, r, x in rows if c == conv)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        row = got.pop(conv)
        assert row.n_turns == len(turns) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert not got and format_conversations(frame.limit(0)).count() == 0
