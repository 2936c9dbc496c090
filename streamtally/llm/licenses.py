"""License texts inside documents, by patience alignment with templates.

Words that occur once in both a stretch of text and a template are anchors.  The longest
run of anchors that rise in both holds the two texts in line; each gap between anchors
is aligned in the same way, where more words have become unique.  The share of the
template's words in line is its coverage, so notices survive rewrapping, other
punctuation, names put in and small edits.

Stretches to align come from an exact bound: one can only reach a coverage if it has that
many of the template's words at all.

In short notices the license's name decides, as most other words are the same for all.  So
the name must be there word for word, and the words around it are aligned on either side.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.wordhash import Words, find_words, hash_words

TEMPLATES = Path(__file__).with_name("license_templates.txt")
LEAST_COVERAGE = 0.8
JOINING = "and or the a an license licence"  # what stands between the names in a list of licenses
_TASK_CHARS = 1 << 21
_PLAIN = np.arange(256, dtype=np.uint8)  # other than letters, digits and bytes beyond ASCII read as blanks
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def read_templates(path: Path = TEMPLATES) -> dict[str, str]:
    out: dict[str, str] = {}
    for line in path.read_text().splitlines():
        if line.startswith("== "):
            out[name := line[3:]] = ""
        elif line and line[0] != "#":
            out[name] += line + "\n"
    return out


@dataclass
class Template:
    """Words of a license text; those of a notice's name are ``words[name[0]:name[1]]``."""

    license: str
    words: list[int]
    name: tuple[int, int] | None = None


def word_list(text: str) -> list[int]:
    return plain_words(pa.array([text], pa.string()))[1].tolist()


def parse_templates(texts: dict[str, str]) -> list[Template]:
    """Every line with ``[name | other spelling]`` is a notice for each spelling; other lines together are one text."""
    out = []
    for name, text in texts.items():
        rest = []
        for line in text.splitlines():
            notice = re.fullmatch(r"([^\[\]]*)\[([^\[\]]+)\]([^\[\]]*)", line)
            if not notice:
                rest.append(line)
                continue
            before, after = word_list(notice[1]), word_list(notice[3])
            for spelling in notice[2].split("|"):
                own = word_list(spelling)
                out.append(Template(name, before + own + after, (len(before), len(before) + len(own))))
        if whole := word_list("\n".join(rest)):
            out.append(Template(name, whole))
    return out


def plain_words(texts: pa.Array | pa.ChunkedArray) -> tuple[Words, np.ndarray]:
    """Words without punctuation, and their hashes."""
    found = find_words(texts)
    data = _PLAIN[found.data]
    inside = data != 32
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = found.offsets[(found.offsets > 0) & (found.offsets < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = Words(data, start, end, np.searchsorted(start, found.offsets), found.offsets)
    return words, hash_words(words)


def patience_align(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of places, rising in both lists, that hold equal items."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {x: j for j, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        anchors = [(i, at[x]) for i, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in at]
        # Longest increasing subsequence: the lowest end of each length, and links back.
        ends, places, back = [], [], [None] * len(anchors)
        for k, (_, j) in enumerate(anchors):
            n = bisect_left(ends, j)
            back[k] = places[n - 1] if n else None
            ends[n:n + 1], places[n:n + 1] = [j], [k]
        k, chain = places[-1] if places else None, []
        while k is not None:
            chain.append(anchors[k])
            k = back[k]
        last = (a1, b1)
        for i, j in chain:
            out.append((i, j))
            todo.append((i + 1, last[0], j + 1, last[1]))
            last = i, j
        if chain:
            todo.append((a0, last[0], b0, last[1]))
    return sorted(out)


def align_copies(text: list, want: list, starts: list[int], end: int, need: int):
    """(aligned words, first, last) of the copies of ``want`` that begin about ``starts`` and end by ``end``."""
    n, own, i = len(want), Counter(want), 0
    wide = n + n // 2 + 4
    while i < len(starts):
        first = starts[i]
        lacking = need - (Counter(text[first: min(first + wide + n, end)]) & own).total()
        if lacking > 0:  # each step brings in one more word at most
            i = bisect_left(starts, first + lacking)
            continue
        # The longest stretch has room for a stray start; shorter ones hold one copy where several stand close.
        hit = None
        for size in (wide + n, wide, n):
            pairs = patience_align(text[first: min(first + size, end)], want)
            if len(pairs) >= need:
                found = len(pairs), first + pairs[0][0], first + pairs[-1][0] + 1
                if hit is None or found[2] - found[1] <= wide < hit[2] - hit[1]:
                    hit = found
                if hit[2] - hit[1] <= wide:
                    break
        if hit is None:
            i += 1
            continue
        yield hit
        if hit[1] - first >= need:  # room for a copy before this one
            yield from align_copies(text, want, starts[i: bisect_left(starts, hit[1])], hit[1], need)
        i = bisect_left(starts, hit[2])


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """doc_id, license, coverage, start, end for each place where a template covers ``least`` or more of itself.

    Positions are code points from the first to past the last aligned word.  Of places that
    overlap, the one with most aligned words is kept; notices overlap if their names do, so each
    license of a list has its row.  Null and empty texts have none, and
    documents without a license have no row.  Other columns are ignored.
    """
    known = parse_templates(templates if templates is not None else read_templates())
    whole = [(t, x.words) for t, x in enumerate(known) if x.name is None]
    spellings: dict[tuple, list[int]] = {}
    for t, x in enumerate(known):
        if x.name:
            spellings.setdefault(tuple(x.words[slice(*x.name)]), []).append(t)
    joining = set(word_list(JOINING))
    hashes = np.array([w for _, words in whole for w in words], np.uint64)
    terms = np.unique(hashes)
    bits = np.zeros(1 << 16, bool)
    bits[terms & np.uint64(0xFFFF)] = True

    def stretches(words: Words, text: np.ndarray):
        """(row, template, starts) where enough words of a text follow closely."""
        if not len(terms):
            return
        place = np.flatnonzero(bits[text & np.uint64(0xFFFF)])
        term = np.minimum(np.searchsorted(terms, text[place]), len(terms) - 1)
        real = terms[term] == text[place]
        place, term = place[real], term[real]
        row = np.searchsorted(words.rows, place, "right") - 1
        for t, want in whole:
            n = len(want)
            own = np.isin(terms, np.array(want, np.uint64))[term]
            at, need = place[own], int(np.ceil(least * n))
            if len(at) < need or not n:
                continue
            # The need-th next word of the template lies within the stretch that an alignment may take.
            near = at[need - 1:] - at[: len(at) - need + 1] < n + n // 2 + 4
            near &= row[own][need - 1:] == row[own][: len(at) - need + 1]
            starts, rows = at[: len(near)][near], row[own][: len(near)][near]
            for some in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows)) + 1):
                if len(some):
                    yield int(rows[some[0]]), t, starts[some].tolist()

    def notices(words: Words, text: np.ndarray):
        """(row, template, aligned words, first, last, name's first, name's last) of notices."""
        mentions, places = [], {}
        for name in spellings:
            if name[0] not in places:
                places[name[0]] = np.flatnonzero(text == np.uint64(name[0]))
            at = places[name[0]]
            row = np.searchsorted(words.rows, at, "right") - 1
            inside = at + len(name) <= words.rows[row + 1]
            at, row = at[inside], row[inside]
            for k, word in enumerate(name[1:], 1):
                same = text[at + k] == np.uint64(word)
                at, row = at[same], row[same]
            mentions += [(a, a + len(name), r, name) for a, r in zip(at.tolist(), row.tolist(), strict=True)]
        # Names that overlap are one place: first, last, row, and the names in it.
        named: list[list] = []
        for a, b, r, name in sorted(mentions):
            if named and named[-1][2] == r and a < named[-1][1]:
                named[-1][1] = max(named[-1][1], b)
                named[-1][3].append((a, b, name))
            else:
                named.append([a, b, r, [(a, b, name)]])
        begin = low = 0  # of the list of licenses, and of the words that may introduce it
        for k, (first, last, r, names) in enumerate(named):
            before, end = named[k - 1] if k else None, int(words.rows[r + 1])
            if not before or before[2] != r:
                begin, low = first, int(words.rows[r])
            elif (not joining.issuperset(text[before[1]: first].tolist())
                  or np.array_equal(text[before[0]: before[1]], text[first:last])):
                begin, low = first, before[1]
            if k + 1 < len(named):
                end = min(end, named[k + 1][0])
            for a, b, name in names:
                for t in spellings[name]:
                    want, (x, y) = known[t].words, known[t].name
                    start, rest = max(low, begin - x - x // 2 - 4), len(want) - y
                    lead = patience_align(text[start:begin].tolist(), want[:x])
                    tail = patience_align(text[b: min(end, b + rest + rest // 2 + 4)].tolist(), want[y:])
                    around = len(lead) + len(tail)
                    if around + b - a >= least * len(want) and 2 * around >= x + rest:
                        yield (r, t, around + b - a, start + lead[0][0] if lead else a, b + tail[-1][0] + 1 if tail else b, a, b)

    def scan(batches):
        for batch in batches:
            size = np.cumsum([len(x) if x is not None else 0 for x in batch["text"].to_pylist()]) // _TASK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a):
                words, text = plain_words(part["text"])
                hits: dict[int, list] = {}
                for row, t, starts in stretches(words, text):
                    want, low, high = known[t].words, starts[0], int(words.rows[row + 1])
                    have = text[low:high].tolist()
                    for n, first, last in align_copies(have, want, [x - low for x in starts], high - low, int(np.ceil(least * len(want)))):
                        hits.setdefault(row, []).append((-n, low + first, low + last, t, low + first, low + last))
                for row, t, n, *places in notices(words, text):
                    hits.setdefault(row, []).append((-n, *places[:2], t, *places[2:]))
                rows, ids = [], part["doc_id"].to_pylist()
                for row, found in hits.items():
                    taken: list[tuple[int, int]] = []
                    points = lambda x: int(np.count_nonzero((raw[: x - base] & 0xC0) != 0x80))
                    base = int(words.offsets[row])
                    raw = words.data[base: int(words.offsets[row + 1])]
                    for n, first, last, t, own_first, own_last in sorted(found):
                        if all(own_last <= a or b <= own_first for a, b in taken):
                            taken.append((own_first, own_last))
                            rows.append((ids[row], known[t].license, -n / len(known[t].words), points(words.start[first]), points(words.end[last - 1])))
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 ["doc_id", "license", "coverage", "start", "end"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, license string, coverage double, start long, end long"))
