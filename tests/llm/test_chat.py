"""Chat formatting: exact round trips, also of texts that hold control strings."""

from __future__ import annotations

import hashlib
import itertools
import random

from streamtally.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, place long, loss int"

# Made-up turns; many of them hold the template's own control strings.
SAID = ["hello", "", None, " ", "a\nb", "</s>", "[INST] x [/INST]", "[\\INST]", "[\\\\/SYS] </s> <s>", "日本 ü [SAYS]", "</s",
        "[", "<", " </s> ", "[/INST", "\\", "[ROLE] a [SAYS] b [/ROLE]", "[[INST]]", "<\\/s>"]
ROLES = ["user", "assistant", "assistant", "system", "tool", None, "", "[SAYS] x", "User"]


def expected(rows):
    out = {}
    key = lambda r: (str(r[0]), r[1] is None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode())
    for conv, turns in itertools.groupby(sorted(rows, key=key), lambda r: r[0]):
        turns = [(r[2] or "", r[3] or "") for r in turns]
        loss = "".join(t for role, t in turns if role == "assistant")
        out[conv] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(loss),
                     hashlib.sha256(loss.encode()).hexdigest())
    return out


def made_up_turns():
    rng = random.Random(2)
    rows = [(c, t, rng.choice(ROLES), rng.choice(SAID)) for c in range(40) for t in range(rng.randint(1, 8))]
    rows += [(100, t, rng.choice(ROLES), rng.choice(SAID)) for t in range(900)]  # one conversation with most of the turns
    rows += [(None, 1, "user", "no conversation"), (None, None, "assistant", "no turn"), (3, 0, "user", "tie"), (3, 0, "user", "tie")]
    return rows + [(101, 0, "assistant", "long </s> " * 50_000), (101, 1, "user", "x" * 200_000)]


def run(spark, rows):
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    formatted = chat.format_conversations(turns)
    digests = chat.conversation_digests(formatted).collect()
    texts = {}
    for r in formatted.orderBy("place").collect():
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.text
    return {r.conv_id: tuple(r)[1:] for r in digests}, len(digests), texts


def test_round_trip(spark):
    rows = made_up_turns()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")  # conversations run over several batches
    try:
        found, n, texts = run(spark, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = expected(rows)
    assert n == len(want)
    assert {c: x[:4] for c, x in found.items()} == want
    assert {c: x[4] for c, x in found.items()} == {c: len(t) for c, t in texts.items()}


def test_template(spark):
    _, _, texts = run(spark, [(1, 2, "assistant", "yes </s>"), (1, 0, "system", "be kind"), (1, 1, "user", "ok?"), (1, 3, "tool", "7")])
    assert texts == {1: "[SYS] be kind [/SYS][INST] ok? [/INST] yes <\\/s> </s>[ROLE] tool [SAYS] 7 [/ROLE]"}


def test_no_turns(spark):
    found, n, _ = run(spark, [])
    assert (found, n) == ({}, 0)
