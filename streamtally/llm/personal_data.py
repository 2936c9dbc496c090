"""Personal data in texts: fixed patterns, and a conditional random field for the rest.

Email and IP addresses, card and phone numbers have forms that a pattern and a checksum
decide.  Names, birth dates and document numbers depend on what stands around them.  A
linear-chain conditional random field tags each word as outside, first or further word of
an item, from its shape (``+9``, ``Aa``, ``999-99-9999``) and from cue words and shapes
before it.  It is trained on a small labelled table and decoded by Viterbi, many stretches
of text at once.  Words that are outside whatever their neighbours are end a stretch, so
only a few words are decoded, with the same result as for the whole text.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.wordhash import Words, find_words, hash_words, mix

# An address is the run of LOCAL characters before an @, and a DOMAIN after it.
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")  # a match starts with its run of digits, so long runs are read once
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")
OUTSIDE, FIRST, FURTHER = range(3)
LABELS = Path(__file__).with_name("personal_data_labels.txt")
_TASK_CHARS = 1 << 21


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        x = int(d) * (1 + k % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses from left to right, each @ and the run before it read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of all fixed kinds, by kind, then start."""
    out = [("email", a, b) for a, b in _emails(text)]
    out += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", m.start(), m.end()))
    if "+" in text:
        out += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


# Character classes of word shapes: A, a and 9, letters beyond ASCII as a, others as themselves.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 65, 97, 57, 97


def word_features(texts: pa.Array | pa.ChunkedArray) -> tuple[Words, np.ndarray]:
    """The words, and per word the hashes of its features."""
    words = find_words(texts)
    own = hash_words(words)
    # Runs of letters shrink to one, runs of digits to four.
    classes = _CLASS[words.data]
    digit, keep = classes == 57, np.ones(len(classes), bool)
    keep[1:] = (classes[1:] != classes[:-1]) | digit[1:]
    keep[4:] &= ~(digit[4:] & digit[3:-1] & digit[2:-2] & digit[1:-3] & digit[:-4])
    keep[words.start] = True
    at = np.concatenate([[0], np.cumsum(keep)])
    shape = hash_words(Words(classes[keep], at[words.start], at[words.end], words.rows, words.offsets), fold=False)

    def before(x: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros_like(x)
        out[k:] = x[:-k]
        for i in range(k):
            edge = words.rows[:-1] + i
            out[edge[edge < np.minimum(words.rows[1:], len(x))]] = 0
        return out

    shape_1, own_1, own_2 = before(shape, 1), before(own, 1), before(own, 2)
    tag = lambda x, n: mix(x ^ np.uint64(n * 0x9E3779B97F4A7C15 % 2**64))
    return words, np.stack([tag(shape, 1), tag(own, 2), tag(own_1 + shape * np.uint64(3), 3), tag(own_2 + shape * np.uint64(5), 4),
                            tag(shape_1 + shape * np.uint64(7), 5)])


class Tagger:
    """Weights by feature hash and tag, and between neighbouring tags."""

    def __init__(self, keys: np.ndarray, emit: np.ndarray, step: np.ndarray):
        self.keys, self.emit, self.step = keys, emit, step
        self.bits = np.zeros(1 << 16, bool)
        self.bits[keys & np.uint64(0xFFFF)] = True

    def scores(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((features.shape[1], 3))
        for row in features:
            place = np.flatnonzero(self.bits[row & np.uint64(0xFFFF)])
            key = np.minimum(np.searchsorted(self.keys, row[place]), len(self.keys) - 1)
            real = self.keys[key] == row[place]
            out[place[real]] += self.emit[key[real]]
        out[:, OUTSIDE] += self.emit[-1, OUTSIDE]  # what holds for every word
        return out

    def tags(self, scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The best tags of all texts, by Viterbi over the stretches that are not surely outside."""
        slack = 2 * (self.step.max() - self.step.min())
        open_ = scores[:, 1:].max(1) + slack >= scores[:, OUTSIDE]
        out = np.zeros(len(scores), np.int8)
        head = open_.copy()
        head[1:] &= ~open_[:-1]
        edges = rows[1:-1][rows[1:-1] < len(open_)]
        head[edges] = open_[edges]
        heads = np.flatnonzero(head)
        if not len(heads):
            return out
        closed = np.flatnonzero(~open_)
        following = np.append(heads[1:], len(scores))
        ends = np.minimum(np.append(closed, len(scores))[np.searchsorted(closed, heads)], following)
        order = np.argsort(heads - ends, kind="stable")  # the longest first, so finished ones drop off the end
        heads, size = heads[order], (ends - heads)[order]
        inner = ~np.isin(heads, rows)  # a word before that is outside
        after = ~np.isin(heads + size, rows)
        best = scores[heads] + np.where(inner[:, None], self.step[OUTSIDE], self.step[OUTSIDE])
        back = []
        for t in range(1, int(size[0])):
            n = int(np.searchsorted(-size, -t, "left"))
            through = best[:n, :, None] + self.step
            came = through.argmax(1)
            back.append(came)
            best[:n] = np.take_along_axis(through, came[:, None, :], 1)[:, 0] + scores[heads[:n] + t]
        tag = (best + np.where(after[:, None], self.step[:, OUTSIDE], 0)).argmax(1)
        for t in range(int(size[0]) - 1, -1, -1):
            n = int(np.searchsorted(-size, -t, "left"))
            out[heads[:n] + t] = tag[:n]
            if t:
                tag[:n] = back[t - 1][np.arange(n), tag[:n]]
        return out


def read_labels(path: Path = LABELS) -> list[tuple[str, list[int]]]:
    """Sentences and the tag of each word, from lines with personal data in brackets."""
    out = []
    for line in path.read_text().splitlines():
        if line and line[0] != "#":
            tags, inside = [], False
            for w in line.split():
                tags.append(FIRST if w[0] == "[" else FURTHER if inside else OUTSIDE)
                inside = (inside or w[0] == "[") and "]" not in w
            out.append((line.replace("[", "").replace("]", ""), tags))
    return out


def train(labelled: list[tuple[str, list[int]]], rounds: int = 150, decay: float = 0.02) -> Tagger:
    """Maximise the conditional likelihood of the tags by gradient steps of adaptive size."""
    words, features = word_features(pa.array([t for t, _ in labelled], pa.string()))
    tags = np.concatenate([y for _, y in labelled])
    keys, place = np.unique(features, return_inverse=True)
    place = place.reshape(features.shape)
    keys = np.append(keys, np.uint64(2**64 - 1))
    emit, step = np.zeros((len(keys), 3)), np.zeros((3, 3))
    sums = [np.full_like(emit, 1e-8), np.full_like(step, 1e-8)]
    for _ in range(rounds):
        scores = emit[place].sum(0)
        scores[:, OUTSIDE] += emit[-1, OUTSIDE]
        want, pairs = -decay * emit, -decay * step
        for a, b in zip(words.rows[:-1], words.rows[1:], strict=True):
            s, n = scores[a:b], b - a
            lead, trail = np.zeros((n, 3)), np.zeros((n, 3))
            lead[0] = s[0] + step[OUTSIDE]
            for t in range(1, n):
                lead[t] = s[t] + np.logaddexp.reduce(lead[t - 1][:, None] + step, 0)
            for t in range(n - 2, -1, -1):
                trail[t] = np.logaddexp.reduce(step + s[t + 1] + trail[t + 1], 1)
            total = np.logaddexp.reduce(lead[-1])
            error = np.eye(3)[tags[a:b]] - np.exp(lead + trail - total)
            for row in place[:, a:b]:
                np.add.at(want, row, error)
            want[-1, OUTSIDE] += error[:, OUTSIDE].sum()
            pairs[OUTSIDE] += error[0]
            for t in range(1, n):
                pairs[tags[a + t - 1], tags[a + t]] += 1
                pairs -= np.exp(lead[t - 1][:, None] + step + s[t] + trail[t] - total)
        for x, g, q in ((emit, want, sums[0]), (step, pairs, sums[1])):
            q += g * g
            x += 0.3 * g / np.sqrt(q)
    return Tagger(keys, emit, step)


def find_personal_data(docs: DataFrame, labelled: list[tuple[str, list[int]]] | None = None) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, n_tagged, base_sha256, spans.

    ``spans`` lists ``kind:start:end`` in code points, by kind, then start; ``tagged`` spans
    come from the random field and never overlap the others.  ``base_sha256`` is the SHA-256
    of the list without them.  Null and empty texts have no spans.  Other columns are ignored.
    """
    tagger = train(labelled if labelled is not None else read_labels())

    def tagged_spans(texts: pa.Array) -> dict[int, list[tuple[int, int]]]:
        words, features = word_features(texts)
        tags = tagger.tags(tagger.scores(features), words.rows)
        out: dict[int, list[tuple[int, int]]] = {}
        heads = np.flatnonzero(tags == FIRST)
        for i in heads.tolist():
            row = int(np.searchsorted(words.rows, i, "right")) - 1
            j = i + 1
            while j < words.rows[row + 1] and tags[j] == FURTHER:
                j += 1
            base = words.offsets[row]
            points = lambda x: int(np.count_nonzero((words.data[base:x] & 0xC0) != 0x80))
            out.setdefault(row, []).append((points(words.start[i]), points(words.end[j - 1])))
        return out

    def scan(batches):
        for batch in batches:
            size = np.cumsum([len(x) if x is not None else 0 for x in batch["text"].to_pylist()]) // _TASK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a):
                more, rows = tagged_spans(part["text"]), []
                for i, (doc_id, text) in enumerate(zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True)):
                    base = pattern_spans(text) if text and _MAYBE.search(text) else []
                    extra = [("tagged", a, b) for a, b in more.get(i, ()) if not any(a < y and x < b for _, x, y in base)]
                    named = [f"{k}:{a}:{b}" for k, a, b in base + extra]
                    kinds = [k for k, *_ in base]
                    rows.append((doc_id, *map(kinds.count, KINDS), len(extra),
                                 hashlib.sha256(",".join(named[: len(base)]).encode()).hexdigest(), ",".join(named)))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k < 6 else pa.string()) for k, c in enumerate(columns)],
                                                 ["doc_id", *(f"n_{k}" for k in KINDS), "n_tagged", "base_sha256", "spans"])

    schema = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "n_tagged long", "base_sha256 string", "spans string"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, schema)


# Every fixed kind has an @ or a digit.
_MAYBE = re.compile("[@0-9]")
