r"""Chat formatting by columnar byte assembly.

A conversation becomes one training text: ``[SYS] … [/SYS]``, ``[INST] … [/INST]`` for the user,
`` … </s>`` for the assistant, and ``[ROLE] name [SAYS] … [/ROLE]`` for anyone else.  A control
string inside a text gets a backslash after its first character, one that has backslashes there
gets one more, so formatting can be undone exactly.

Turns are sorted over the whole table and formatted batch by batch.  For a batch the lengths of
all headers, contents and footers give their offsets, and their bytes are scattered into one
Arrow buffer, without a Python object per turn.  Where a batch or the sort cuts a conversation,
it is stored as several pieces, so a conversation of any length keeps no task busy alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import save
from streamtally.llm.wordhash import utf8

# Headers and footers by role.
TEMPLATE = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>")}
OTHER = ("[ROLE] ", " [SAYS] ", " [/ROLE]")
_CONTROL = r"(/?(?:s>|(?:INST|SYS|ROLE|SAYS)\]))"
_PLAIN, _ESCAPED = rf"([<\[])(\\*){_CONTROL}", rf"([<\[])\\(\\*){_CONTROL}"
_TURN = re.compile(r"\[SYS\] (?P<system>.*?) \[/SYS\]|\[INST\] (?P<user>.*?) \[/INST\]|"
                   r"\[ROLE\] (?P<name>.*?) \[SAYS\] (?P<other>.*?) \[/ROLE\]| (?P<assistant>.*?) </s>", re.DOTALL)
_UNESCAPE = re.compile(_ESCAPED)

BATCH_BYTES = 8 << 20
_LONG = 1 << 16
_PIECES = "conv_id long, place long, whole boolean, text string, loss array<int>"


def escape(texts: pa.Array) -> pa.Array:
    """The texts with a backslash more in every control string."""
    return pc.replace_substring_regex(texts, _PLAIN, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def _copy(out: np.ndarray, to: np.ndarray, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
    """Copy ``size[i]`` bytes from ``data[start[i]:]`` to ``out[to[i]:]`` for all i."""
    for i in np.flatnonzero(size >= _LONG):
        out[to[i]: to[i] + size[i]] = data[start[i]: start[i] + size[i]]
    short = (size > 0) & (size < _LONG)
    to, start, size = to[short], start[short], size[short]
    before = np.cumsum(size) - size
    steps = np.arange(size.sum())
    out[steps + np.repeat(to - before, size)] = data[steps + np.repeat(start - before, size)]


def _assemble(turns: pa.RecordBatch) -> pa.RecordBatch:
    """One formatted text per conversation of the sorted turns, and its spans under the loss mask."""
    texts = turns["text"]
    if pc.any(pc.match_substring_regex(texts, _PLAIN)).as_py():
        texts = escape(texts)
    roles = turns["role"].dictionary_encode()
    names = roles.dictionary.to_pylist()
    frames = [TEMPLATE.get(n) or (OTHER[0] + escape(pa.array([n]))[0].as_py() + OTHER[1], OTHER[2]) for n in names]
    heads, tails = zip(*frames, strict=True)
    constants = [x.encode() for x in heads + tails]
    pool = np.frombuffer(b"".join(constants), np.uint8)
    sizes = np.array([len(x) for x in constants])
    starts = np.cumsum(sizes) - sizes
    role = roles.indices.to_numpy()
    data, offsets = utf8(texts)

    length = np.stack([sizes[role], np.diff(offsets), sizes[role + len(names)]], 1)  # header, content, footer
    to = (np.cumsum(length) - length.ravel()).reshape(-1, 3)
    buffer = pa.allocate_buffer(int(length.sum()))
    out = np.frombuffer(buffer, np.uint8)
    _copy(out, to[:, 0], pool, starts[role], length[:, 0])
    _copy(out, to[:, 1], data, offsets[:-1], length[:, 1])
    _copy(out, to[:, 2], pool, starts[role + len(names)], length[:, 2])

    ids = turns["conv_id"]
    same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    null = ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], ~(same | (null[1:] & null[:-1]))]))
    bounds = np.append(to[first, 0], len(out)).astype(np.int32)
    formatted = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds), buffer])

    # The mask counts characters from the start of the conversation's text.
    chars = np.array([len(x) for x in heads + tails])
    content = pc.utf8_length(texts).to_numpy()
    before = np.cumsum(chars[role] + content + chars[role + len(names)])
    begin = np.concatenate([[0], before[:-1]])
    begin = begin - np.repeat(begin[first], np.diff(np.append(first, len(role)))) + chars[role]
    loss = role == (names.index("assistant") if "assistant" in names else -1)
    spans = np.stack([begin, begin + content], 1)[loss].ravel()
    cuts = 2 * np.concatenate([[0], np.cumsum(loss)])[np.append(first, len(role))]
    whole = np.ones(len(first), bool)
    whole[[0, -1]] = False  # may go on in the batches around
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(first)), pa.array(whole), formatted,
         pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(spans, pa.int32()))], ["conv_id", "whole", "text", "loss"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = TaskContext.get().partitionId() << 32  # tasks follow each other in the sort order
    for batch in batches:
        reached = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        i = 0
        while i < batch.num_rows:
            limit = BATCH_BYTES + (reached[i - 1] if i else 0)
            j = max(i + 1, int(np.searchsorted(reached, limit, "right")))
            out = _assemble(batch.slice(i, j - i))
            yield out.add_column(1, "place", pa.array(np.arange(place, place + len(out))))
            place, i = place + len(out), j


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write the turns (conv_id, turn, role, text) as formatted texts and return these as read back.

    Columns: conv_id; place, the order of a conversation's pieces; whole, false where the conversation
    may have more than this piece; text; loss, the starts and ends of assistant texts in it, in
    characters.  The pieces of a conversation, joined in order, are its training text.

    Turns are ordered by ``turn``, null last, equal ones by role and text.  A null text or role is
    empty, a null conv_id is one conversation, repeated rows are turns of their own, and other
    columns are ignored.
    """
    sort = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    sort = sort.orderBy("conv_id", F.asc_nulls_last("turn"), "role", "text").select("conv_id", "role", "text")
    return save(sort.mapInArrow(_format, _PIECES), "chats")


def parse(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    at = 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        kind, found = turn.lastgroup, turn[turn.lastgroup]
        yield (unescape(turn["name"]) if kind == "other" else kind), unescape(found)
        at = turn.end()


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read pieces in order; a conversation's digests grow piece by piece, so nothing is gathered."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    rows, state = [], None

    def close() -> None:
        if state:
            conv, n, turns, chars, loss, size = state
            rows.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), size))

    for batch in batches:
        for conv, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss")), strict=True):
            if state is None or state[0] != conv:
                close()
                state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in parse(text):
                state[1] += 1
                state[2].update(f"{role}\n{said}\n".encode())
            for a, b in zip(spans[::2], spans[1::2], strict=True):
                said = unescape(text[a:b])
                state[3] += len(said)
                state[4].update(said.encode())
            state[5] += len(text)
        if len(rows) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
            rows.clear()
    close()
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation what its formatted text holds, parsed back from it.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each turn), loss_chars and
    loss_sha256 (of the text under the loss mask), formatted_chars.  Only conversations in several
    pieces are shuffled.
    """
    result = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    columns = formatted.select("conv_id", "text", "loss", "whole", "place")
    cut = columns.filter("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return columns.filter("whole").mapInArrow(_digest, result).union(cut.mapInArrow(_digest, result))
