"""Phrase collocations from count streams in prefix and suffix order.

Phrases are mined the way large n-gram models are estimated from disk: by sorting, never by
a table of all n-grams in memory.

1. A first pass counts hashes of phrases.  A phrase whose hash, with all others that share it,
   is too rare can't count, nor can any phrase around it.
2. Every word starts one window of up to four words, cut at the end of its piece of text and
   before it makes a phrase that is rare for certain.  Tasks add up equal windows within a few
   megabytes and emit each once.
3. The windows of the whole corpus are sorted.  All windows that begin with the same words
   now lie together, so a pass over the stream sums every phrase of one to four words: this
   is the count stream.  The sort splits anywhere, also within a hot word or word pair; sums
   that touch the edge of a batch are added up afterwards.
4. The stream in prefix order is merge-joined for the counts of first parts and of extensions
   to the right, the stream in suffix order for those of last parts and of extensions to the left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.components import save
from streamtally.llm.corpus_counts import pack, unpack
from streamtally.llm.wordhash import LOWER, Words, hash_words, mix, utf8

MOST_WORDS = 4
LEAST_COUNT = 30
SEGMENT = 2 << 20  # bytes of text whose windows are added up together
SIEVE_BYTES = 32  # of text for each bit of the sieve, at least

_NOTHING = pa.scalar("", pa.large_string())
BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
BLANK = BREAK.copy()
BLANK[list(b" \t")] = True


def _reach(data: np.ndarray, end: int) -> int:
    """A position after ``end`` by which the word there and three more have ended."""
    step = 1 << 12
    while end + step < len(data):
        blank = BLANK[data[end: end + step]]
        if np.count_nonzero(blank[1:] & ~blank[:-1]) > MOST_WORDS:
            return end + step
        step *= 2
    return len(data)


@dataclass
class _Segment:
    """The words that start in ``data[begin:end]``, ``own`` of them, and those that their windows reach."""

    text: np.ndarray  # words, each followed by one space, so windows with the same first words have the same first bytes
    at: np.ndarray  # where each word begins in it
    piece: np.ndarray
    own: int

    def follows(self, k: int) -> np.ndarray:
        """Which own words have a word k places on in the same piece."""
        out = np.zeros(self.own, bool)
        n = min(self.own, max(0, len(self.piece) - k))
        out[:n] = self.piece[k: k + n] == self.piece[:n]
        return out

    def phrase_hashes(self, lang: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For two words, three and so on: the own words that begin such a phrase, and the phrases' hashes."""
        words = hash_words(Words(self.text, self.at[:-1], self.at[1:] - 1, self.at, self.at), fold=False)
        hashes = words[: self.own] + np.uint64(zlib.crc32(lang.encode()))
        for k in range(1, MOST_WORDS):
            first = np.flatnonzero(self.follows(k))
            hashes[first] = mix(hashes[first] * np.uint64(3) + words[first + k])
            yield first, hashes[first]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Segment]]:
    """The words of each language, a few megabytes at a time."""
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            data, offsets = utf8(batch["text"].filter(pc.equal(batch["lang"], lang)))
            data = np.insert(data, offsets[1:], 10)  # a row ends a piece
            for begin in range(0, len(data), SEGMENT):
                end = min(begin + SEGMENT, len(data))
                part = np.append(LOWER[data[begin: _reach(data, end)]], np.uint8(32))
                inside = ~BLANK[part]
                if begin and not BLANK[data[begin - 1]]:  # a word of the segment before
                    inside[: np.argmin(inside)] = False
                edges = np.diff(inside.astype(np.int8), prepend=0)
                start, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
                own = int(np.searchsorted(start, end - begin))
                if own:
                    piece = np.cumsum(BREAK[part], dtype=np.int32)[start]
                    part[stop] = 32
                    inside[stop] = True
                    yield lang, _Segment(part[inside], np.concatenate([[0], np.cumsum(stop - start + 1)]), piece, own)


def phrase_sieve(texts: DataFrame, least: int) -> np.ndarray:
    """One bit for each range of hashes: whether phrases with such a hash occur ``least`` times or more, all together.

    A phrase whose bit is 0 is rarer than that, for certain.  There is about a bit for each
    ``SIEVE_BYTES`` bytes of text, so the sieve is some hundred times smaller than the corpus.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(int(size // SIEVE_BYTES).bit_length(), 16), 32)
    part_bits = min(bits, 19)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, segment in _segments(batches):
            places = np.sort(np.concatenate([h for _, h in segment.phrase_hashes(lang)]) >> np.uint64(64 - bits))
            first = np.flatnonzero(np.diff(places, prepend=np.uint64(2**63)))
            counts = np.diff(np.append(first, len(places))).astype("<u4")
            places = places[first].astype(np.int64)
            part = places >> part_bits
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)], strict=True)) if len(part) else []
            inner = (places & ((1 << part_bits) - 1)).astype("<u4")
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part[cuts] if len(part) else [], pa.int64()),
                "places": pa.array([pack(inner[a:b]) for a, b in spans], pa.binary()),
                "counts": pa.array([pack(counts[a:b]) for a, b in spans], pa.binary())})

    def add_up(asked: pa.Table) -> pa.Table:
        total = np.zeros(1 << part_bits, np.int64)
        for places, counts in zip(asked["places"].to_pylist(), asked["counts"].to_pylist(), strict=True):
            total[unpack(places, "<u4")] += unpack(counts, "<u4")
        return pa.table({"part": asked["part"][:1], "often": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    sieve = np.zeros((1 << bits - part_bits, 1 << part_bits - 3), np.uint8)
    found = (texts.mapInArrow(ask, "part long, places binary, counts binary")
             .groupBy("part").applyInArrow(add_up, "part long, often binary"))
    for r in found.toLocalIterator():
        sieve[r["part"]] = np.frombuffer(r["often"], np.uint8)
    return sieve.ravel()


def _windows(sieve: np.ndarray):
    """(window, n): windows of each language, written ``<lang>TAB<word> <word> ``, and cut before they make a rare phrase."""
    shift = np.uint64(64 - (8 * len(sieve)).bit_length() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, segment in _segments(batches):
            text, at, own = segment.text, segment.at, segment.own
            size = np.ones(own, np.int64)
            for k, (first, hashes) in enumerate(segment.phrase_hashes(lang), 1):
                place = hashes >> shift
                often = (sieve[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & 128 > 0
                first = first[often]
                size[first[size[first] == k]] = k + 1
            words = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(text)])
            ids = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
            ids = np.append(ids, np.zeros(MOST_WORDS, np.int64))
            word = lambda k: np.where(size > k, ids[k: k + own], 0)
            key = word(0)
            for k in range(1, MOST_WORDS):
                if k > 1:  # small numbers again, so that the next word fits in
                    key = np.unique(key, return_inverse=True)[1]
                key = key * (len(ids) + 1) + word(k)
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            left, right = at[first], at[first + size[first]]
            name = pa.scalar(f"{lang}\t", pa.large_string())
            for i in range(0, len(first), 1 << 17):
                a, b = left[i: i + (1 << 17)], right[i: i + (1 << 17)]
                offsets = np.concatenate([[0], np.cumsum(b - a)])
                taken = text[np.arange(offsets[-1]) + np.repeat(a - offsets[:-1], b - a)]
                windows = pa.Array.from_buffers(pa.large_string(), len(a), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])
                named = pc.binary_join_element_wise(name, windows, _NOTHING)
                yield pa.RecordBatch.from_arrays([named.cast(pa.string()), pa.array(counts[i: i + (1 << 17)], pa.int64())], ["window", "n"])
    return run


def _run_sums(least: int):
    """A pass over sorted windows: (lang, phrase, words, n) of every phrase, from 0 words (the language) on.

    Within a batch the sum of a phrase is whole unless its run touches the first or last row.
    Those are always given, others from ``least`` on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = utf8(batch["window"])
            counts = batch["n"].to_numpy()
            # The words of all rows, the language as one more before them.
            tab = np.flatnonzero(data == 9)
            tab = tab[np.searchsorted(tab, offsets[1:]) - 1]  # the last of each row; words hold none
            stops = np.flatnonzero(data == 32)
            row = np.searchsorted(offsets, stops, "right") - 1
            stops = np.sort(np.concatenate([stops[stops > tab[row]], tab]))
            at = np.concatenate([[0], stops + 1])
            ids = pa.Array.from_buffers(pa.large_binary(), len(stops), [None, pa.py_buffer(at), pa.py_buffer(data)])
            ids = ids.dictionary_encode().indices.to_numpy()
            heads = np.searchsorted(stops, offsets[:-1])
            sizes = np.diff(np.append(heads, len(stops)))
            new = np.zeros(len(counts), bool)
            new[0] = True
            out = []
            for words in range(MOST_WORDS + 1):
                level = np.where(sizes > words, ids[np.minimum(heads + words, len(ids) - 1)], -1)
                new[1:] |= level[1:] != level[:-1]
                first = np.flatnonzero(new)
                sums = np.add.reduceat(counts, first)
                given = sums >= least
                given[[0, -1]] = True
                for i in np.flatnonzero(given & (level[first] >= 0)):
                    r = first[i]
                    lang = data[offsets[r]: tab[r]].tobytes().decode()
                    phrase = data[tab[r] + 1: stops[heads[r] + words]].tobytes().decode() if words else ""
                    out.append((lang, phrase, words, int(sums[i])))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*out, strict=True), (pa.string(), pa.string(), pa.int32(), pa.int64()), strict=True)],
                ["lang", "phrase", "words", "n"])
    return run


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, words, n): phrases of one to four words that occur ``least`` times or more.

    Occurrences overlap freely but stay within a piece.  A phrase of no words counts all words
    of its language, however few.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    windows = save(texts.mapInArrow(_windows(phrase_sieve(texts, least)), "window string, n long"), "collocations")
    stream = windows.orderBy("window")  # reads its input twice, once to find the ranges
    sums = stream.mapInArrow(_run_sums(least), "lang string, phrase string, words int, n long")
    return sums.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST_COUNT, absorbed: int = 80) -> DataFrame:
    """The ``most`` best phrases per language: lang, rank, phrase, a, l, r, n, score.

    Text is read with A-Z in lower case, cut into pieces at ``.,;:!?`` and line breaks, and
    into words at spaces and tabs.  A phrase of two to four words occurs ``a`` times, at least
    ``least``.  It is cut in two where ``2000000 * a / (l + r)``, rounded down, is lowest, with ``l``
    and ``r`` the occurrences of the parts; of equal cuts the first counts.  ``n`` is the number of
    words of the language.  A phrase is left out if a longer one around it occurs at least
    ``absorbed`` percent as often.  Ties go to the higher ``a``, then to the phrase in byte order.

    A null lang is ``und``; null and empty texts have no words; repeated rows count again; other
    columns are ignored.
    """
    counted = save(phrase_counts(docs, least), "collocations")
    phrases = counted.filter("words > 0")
    words = F.split("phrase", " ")
    span = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = (phrases.filter("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "k", F.col("n").alias("a"), span(F.lit(1), F.col("k")).alias("first_part"),
                    span(F.col("k") + 1, F.col("words") - F.col("k")).alias("last_part")))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)).hint("merge")
    both = cuts.join(part("first_part", "l"), ["lang", "first_part"]).join(part("last_part", "r"), ["lang", "last_part"])
    score = F.expr("(cast(a AS decimal(19,0)) * 2000000BD) div (cast(l AS decimal(19,0)) + r)").alias("score")
    scored = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    # A phrase between two others occurs at least as often as the longer, so one more word is enough to look at.
    longer = phrases.filter("words > 2")
    around = (longer.select("lang", span(F.lit(1), F.col("words") - 1).alias("phrase"), "n")
              .union(longer.select("lang", span(F.lit(2), F.col("words") - 1), "n"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(around.hint("merge"), ["lang", "phrase"], "left")
            .filter(F.expr(f"longer IS NULL OR 100BD * longer < {int(absorbed)}BD * a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counted.filter("words = 0").select("lang", F.col("n").alias("total"))
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    F.col("total").alias("n"), "cut.score"))
