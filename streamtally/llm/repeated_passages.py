"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the words of each text: every word adds its own random value and
shifts the older ones out, so the hash depends on the last ``_GEAR_WORDS`` words alone.
Where it is the smallest of some ``_WINDOW`` neighbouring ones, a chunk ends.  Text inserted
somewhere moves the later cuts along with their content, so equal passages get equal chunks
wherever they stand, and no chunk grows past its window.  Chunks are compared by digest
over the whole corpus; a run of neighbouring chunks that all occur in other documents too
is a repeated passage.

Inside a passage of n words, cuts can differ only before the first and after the last cut
that its own words decide.  At least ``n - 2 * (_WINDOW - 1)`` words lie between, so no
passage of ``least_words`` is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.corpus_counts import count_blocks, with_corpus_counts
from streamtally.llm.wordhash import find_words, hash_words, mix

LEAST_WORDS = 50
_GEAR_WORDS = 4
_WINDOW = 8


def gear_hashes(values: np.ndarray) -> np.ndarray:
    """Rolling hash of each word and the three before it."""
    rolled = values.copy()
    rolled[1:] += values[:-1] << np.uint64(16)
    older = rolled[:-2] << np.uint64(32)
    rolled[2:] += older
    return rolled


def cut_points(rolled: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Ends of all chunks of the texts ``rolled[rows[i]:rows[i + 1]]``; each text's end is one."""
    place = np.arange(len(rolled))
    sizes = np.diff(rows)
    before = place - np.repeat(rows[:-1], sizes) - (_GEAR_WORDS - 1)  # earlier hashes cover the text before
    after = np.repeat(rows[1:], sizes) - 1 - place
    left, right = np.zeros(len(rolled), np.int64), np.zeros(len(rolled), np.int64)
    on_left, on_right = np.ones(len(rolled), bool), np.ones(len(rolled), bool)
    for k in range(1, min(_WINDOW, len(rolled))):
        smaller = rolled[k:] < rolled[:-k]
        on_left[:k] = False
        on_left[k:] &= ~(rolled[:-k] < rolled[k:])
        on_right[-k:] = False
        on_right[:-k] &= ~smaller & (rolled[k:] != rolled[:-k])  # of equal hashes the last one counts
        left += on_left
        right += on_right
    lowest = (before >= 0) & (np.minimum(left, before) + np.minimum(right, after) + 1 >= _WINDOW)
    return np.union1d(np.flatnonzero(lowest) + 1, rows[1:][sizes > 0])


def _chunks(texts: pa.Table):
    """Words, and per chunk its first word, its end, its digest and its row.

    A digest also covers the words that decided the cut before the chunk, and the chunk
    starts with them, so short chunks of common words are not taken for repeats.
    """
    words = find_words(texts["text"])
    values = hash_words(words)
    if not len(values):
        none = np.zeros(0, np.int64)
        return words, none, none, np.zeros(0, np.uint64), none
    rolled = gear_hashes(values)
    ends = cut_points(rolled, words.rows)
    starts = np.concatenate([[0], ends[:-1]])
    row = np.searchsorted(words.rows, starts, "right") - 1
    place = (np.arange(len(values)) - np.repeat(starts, ends - starts)).astype(np.uint64)
    sums = np.add.reduceat(mix(values + place), starts)
    inner = starts > words.rows[row]
    sums[inner] += mix(rolled[starts[inner] - 1])
    return words, starts - _GEAR_WORDS * inner, ends, mix(sums + (ends - starts).astype(np.uint64)), row


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, n_passages, n_words, first_doc_id, keeps, spans of each document that shares a passage.

    Words are compared with A-Z in lower case and white space between them is ignored.
    Every passage of ``least_words`` or more is found, and none with fewer than
    ``least_words - 14``, but for texts that say the same few words over and over.  ``spans`` has ``start:end`` of the shared chunks in code points,
    ``n_words`` their words; a passage may reach a few words further on either side.
    ``first_doc_id`` is the smallest id that holds one of their chunks, and ``keeps`` says
    that the document itself is the first to hold all of them, so a deduplicated corpus
    leaves it as it is and cuts the spans of the others.  Documents without such a passage
    have no row: null, empty and short texts never do.  Repeats within one document don't
    count.  Other columns of ``docs`` are ignored.
    """

    def features(texts: pa.Table):
        _, _, _, digests, row = _chunks(texts)
        ids = np.array([-1 if x is None else x for x in texts["doc_id"].to_pylist()], np.int64)[row]
        order = np.lexsort((ids, digests))
        digests, ids = digests[order], ids[order]
        new_doc = np.ones(len(ids), bool)
        new_doc[1:] = (digests[1:] != digests[:-1]) | (ids[1:] != ids[:-1])
        digests, ids = digests[new_doc], ids[new_doc]
        keys, heads, counts = np.unique(digests, return_index=True, return_counts=True)
        return keys, counts, ids[heads]

    def use(texts: pa.Table, keys: np.ndarray, totals: np.ndarray, owners: np.ndarray) -> pa.Table:
        words, starts, ends, digests, row = _chunks(texts)
        at = np.searchsorted(keys, digests)
        shared = totals[at] > 1 if len(at) else np.zeros(0, bool)
        head = shared.copy()
        head[1:] &= ~shared[:-1] | (row[1:] != row[:-1])
        last = shared.copy()
        last[:-1] &= ~shared[1:] | (row[1:] != row[:-1])
        heads, lasts = np.flatnonzero(head), np.flatnonzero(last)
        held, least = ends[lasts] - starts[heads], max(1, least_words - 2 * (_WINDOW - 1))
        points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        found: dict[int, list] = {}
        for a, b, n in zip(heads[held >= least], lasts[held >= least], held[held >= least], strict=True):
            found.setdefault(int(row[a]), []).append((a, b, int(n)))
        ids, out = texts["doc_id"].to_pylist(), []
        for i, runs in found.items():
            own = np.concatenate([owners[at[a: b + 1]] for a, b, _ in runs])
            base = points[words.offsets[i]]
            out.append((ids[i], len(runs), sum(n for *_, n in runs), int(own.min()), bool((own == ids[i]).all()),
                        ",".join(f"{points[words.start[starts[a]]] - base}:{points[words.end[ends[b] - 1]] - base}" for a, b, _ in runs)))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string())
        names = ("doc_id", "n_passages", "n_words", "first_doc_id", "keeps", "spans")
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        return pa.table({k: pa.array(v, kind) for k, v, kind in zip(names, columns, kinds, strict=True)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_passages long, n_words long, first_doc_id long, keeps boolean, spans string"
    return with_corpus_counts(texts, features, use, schema, count_blocks(texts))
