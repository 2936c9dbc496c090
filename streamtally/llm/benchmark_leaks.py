"""Find benchmark items inside documents, paraphrases included, by latent semantic retrieval.

1. The words of the benchmark are the terms; their document frequencies come from all
   documents.  Passages are TF-IDF vectors over the terms.
2. A randomised SVD finds the main directions of the items and of all documents: tasks
   multiply their texts with a thin matrix, random at first, and only term-by-direction
   sums are added up.
3. Every passage of every document is projected and compared by cosine with the items and,
   as a passage can hold only a part of a long item, with pieces of about its own length.
4. Around each candidate the longest common subsequence of words must cover enough of the
   whole item, and the words that answer it must be there.

The benchmark is the query set.  It is taken in blocks of ``BLOCK_ITEMS`` items and pieces,
so what tasks hold of it is bounded; every document meets every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import save
from streamtally.llm.wordhash import find_words, hash_words

BLOCK_ITEMS = 2000
DIRECTIONS = 64
SEGMENT = 16  # words; passages are two neighbouring segments
LEAST_COSINE = 0.45
LEAST_SHARED = 0.25  # of the weight of an item or piece in one passage
LEAST_COVERAGE = 0.6
_TASK_BYTES = 4 << 20
_TERMS_A_ROW = 64  # of the sums that tasks send on


def _slices(batch: pa.RecordBatch):
    """Parts of a batch of a few megabytes of text each."""
    size = np.cumsum([len(x) if x is not None else 0 for x in batch["text"].to_pylist()]) // _TASK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]


class _Terms:
    """The benchmark's words: sorted hashes, found through a table by their low bits."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.bits = keys, np.zeros(1 << 20, bool)
        self.bits[keys & np.uint64(0xFFFFF)] = True

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a term, and the terms there."""
        place = np.flatnonzero(self.bits[hashes & np.uint64(0xFFFFF)])
        term = np.minimum(np.searchsorted(self.keys, hashes[place]), len(self.keys) - 1)
        real = self.keys[term] == hashes[place]
        return place[real], term[real]


class _Passages:
    """Stretches of SEGMENT words of a column; a passage is one and the next of the same text."""

    def __init__(self, texts: pa.Array, terms: _Terms):
        found = find_words(texts)
        self.hashes, self.rows = hash_words(found), found.rows
        place, self.term = terms.of(self.hashes)
        count = -(-np.diff(self.rows) // SEGMENT)
        self.first = np.concatenate([[0], np.cumsum(count)])
        self.row = np.repeat(np.arange(len(count)), count)
        row = np.searchsorted(self.rows, place, "right") - 1
        self.segment = self.first[row] + (place - self.rows[row]) // SEGMENT
        self.heads = np.flatnonzero(np.diff(self.segment, prepend=-1))

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Per segment the sum of its terms' rows of ``table``: all first terms at once, then all second ones, and so on."""
        out = np.zeros((len(self.row), table.shape[1]), np.float32)
        if len(self.heads):
            size = np.diff(np.append(self.heads, len(self.term)))
            order = np.argsort(-size, kind="stable")
            heads, size = self.heads[order], size[order]
            total = table[self.term[heads]]
            for k in range(1, int(size[0])):
                n = int(np.searchsorted(-size, -k))  # segments of more than k terms
                total[:n] += table[self.term[heads[:n] + k]]
            out[self.segment[heads]] = total
        return out

    def add_products(self, table: np.ndarray, total: np.ndarray) -> None:
        """Add to each term's row of ``total``, for all its places, the sum of ``table`` over the segment there."""
        seen = self.sums(table)
        order = np.argsort(self.term, kind="stable")
        for k in range(0, len(order), 8192):  # small steps stay in the processor's cache
            place = order[k: k + 8192]
            term = self.term[place]
            heads = np.flatnonzero(np.diff(term, prepend=-1))
            total[term[heads]] += np.add.reduceat(seen[self.segment[place]], heads, axis=0)

    def add_frequencies(self, total: np.ndarray) -> None:
        """Add to each term of ``total`` the number of texts that have it."""
        once = np.sort(self.row[self.segment] * len(total) + self.term)
        once = once[np.diff(once, prepend=-1) > 0]
        total += np.bincount(once % len(total), minlength=len(total))

    def shared(self, passage: np.ndarray, part: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """For pairs of passage and row of ``matrix``, the weight of their common terms against the row's own; repeats count."""
        a = np.searchsorted(self.segment, passage)
        b = np.searchsorted(self.segment, np.minimum(passage + 2, self.first[self.row[passage] + 1]))
        size = b - a
        ends = np.cumsum(size)
        flat = np.repeat(a - (ends - size), size) + np.arange(ends[-1])
        weight = matrix[np.repeat(part, size), self.term[flat]]
        sums = np.concatenate([[0.0], np.cumsum(weight, dtype=np.float64)])
        return (sums[ends] - sums[ends - size]) / matrix.sum(1)[part]


def cut_pieces(n_words: int) -> list[tuple[int, int]]:
    """Even pieces of about a passage's length; none if the item is about as short itself."""
    count = (n_words + SEGMENT) // (2 * SEGMENT)
    return [(k * n_words // count, (k + 1) * n_words // count) for k in range(count)] if count > 1 else []


def longest_common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, all of ``a`` at once as bits of an integer."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for x in b:
        hit = free & places.get(x, 0)
        if hit:
            free = ((free + hit) | (free - hit)) & full
    return len(a) - free.bit_count()


def _blocks(items: DataFrame):
    """Lists of items (item_id, text, answer or None) that have up to BLOCK_ITEMS rows to search for, or one item."""
    block, size = [], 0
    for r in items.orderBy("item_id", "text").toLocalIterator():
        rows = 1 + len(cut_pieces(len(r["text"].split())))
        if block and size + rows > BLOCK_ITEMS:
            yield block
            block, size = [], 0
        block.append((r["item_id"], r["text"], r["answer"]))
        size += rows
    if block:
        yield block


def term_sums(docs: DataFrame, terms: _Terms, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per term the number of documents that have it, and its products with ``table`` over the segments of all documents.

    Each task adds up its own texts; the sums of the tasks meet in small groups of terms.
    """
    columns = table.shape[1] + 1

    def add_texts(batches):
        total = np.zeros((len(table), columns))
        for part in (p for batch in batches for p in _slices(batch)):
            found = _Passages(part["text"], terms)
            found.add_frequencies(total[:, 0])
            found.add_products(table, total[:, 1:])
        first = range(0, len(total), _TERMS_A_ROW)
        yield pa.RecordBatch.from_pydict({"first": pa.array(first, pa.int64()),
                                          "sums": pa.array([total[k: k + _TERMS_A_ROW].tobytes() for k in first], pa.binary())})

    def add_tasks(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in rows["sums"])
        return pa.table({"first": rows["first"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "first long, sums binary"
    found = docs.select("text").mapInArrow(add_texts, schema).groupBy("first").applyInArrow(add_tasks, schema).collect()
    total = np.zeros((len(table), columns))
    for r in found:  # one row for each group of terms
        sums = np.frombuffer(r["sums"]).reshape(-1, columns)
        total[r["first"]: r["first"] + len(sums)] = sums
    return total[:, 0], total[:, 1:].astype(np.float32)


def _leaks_of(docs: DataFrame, items: list, n_docs: int) -> DataFrame:
    """Leaks of one block of items (item_id, text, answer or None)."""
    words = find_words(pa.array([x[1] for x in items], pa.string()))
    hashes = hash_words(words)
    terms = _Terms(np.unique(hashes))
    own = [hashes[a:b].tolist() for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]

    start = np.random.Generator(np.random.PCG64(11)).standard_normal((len(terms.keys), min(DIRECTIONS, len(terms.keys))))
    basis = np.linalg.qr(start)[0].astype(np.float32)
    df, among = term_sums(docs, terms, basis)
    idf = np.log((n_docs + 1) / (df + 1)).astype(np.float32) + np.float32(1e-3)
    # Rows to search for: the items, then the pieces of long ones.
    pieces = [(i, int(words.rows[i]) + a, int(words.rows[i]) + b) for i, x in enumerate(own) for a, b in cut_pieces(len(x))]
    item_of = np.array([*range(len(items)), *(i for i, _, _ in pieces)])
    parts = np.zeros((len(item_of), len(idf)), np.float32)
    term_of = np.searchsorted(terms.keys, hashes)
    for k, (a, b) in enumerate([*zip(words.rows[:-1], words.rows[1:], strict=True), *((a, b) for _, a, b in pieces)]):
        np.add.at(parts[k], term_of[a:b], 1)
    parts *= idf
    matrix = parts[: len(items)]

    def with_items(among: np.ndarray) -> np.ndarray:
        """Main directions of the documents' products and the items', which weigh the same."""
        among = among * idf[:, None]
        scale = np.float32(len(items) / max(1.0, float(np.linalg.norm(among))))
        return np.linalg.qr(matrix.T @ (matrix @ basis) + among * scale)[0].astype(np.float32)

    basis = with_items(among)
    basis = with_items(term_sums(docs, terms, idf[:, None] * basis)[1])
    latent = parts @ basis
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-6)
    table = idf[:, None] * basis
    # What answers an item: its answer's words, or else its three rarest.
    answers = []
    for i, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:], strict=True)):
        given = items[i][2]
        rare = sorted(dict.fromkeys(hashes[a:b].tolist()), key=lambda h: -idf[np.searchsorted(terms.keys, np.uint64(h))])[:3]
        answers.append(set(hash_words(find_words(pa.array([given]))).tolist()) if given and given.strip() else set(rare))

    def search(batches):
        for part in (p for batch in batches for p in _slices(batch)):
            found = _Passages(part["text"], terms)
            seen = found.sums(table)
            seen[:-1] += np.where((found.row[1:] == found.row[:-1])[:, None], seen[1:], 0)
            seen /= np.maximum(np.linalg.norm(seen, axis=1, keepdims=True), 1e-6)
            near = [np.stack(np.nonzero(seen[k: k + 8192] @ latent.T >= LEAST_COSINE)) + [[k], [0]]
                    for k in range(0, len(seen), 8192)]
            passage, item = np.concatenate(near, axis=1) if near else np.zeros((2, 0), np.int64)
            if len(item):
                enough = found.shared(passage, item, parts) >= LEAST_SHARED
                passage, item = np.unique(np.stack([passage[enough], item_of[item[enough]]]), axis=1)
            text, row = found.hashes, found.row[passage]
            first = found.rows[row] + (passage - found.first[row]) * SEGMENT
            pairs = zip(row.tolist(), item.tolist(), first.tolist(), (first + 2 * SEGMENT).tolist(), strict=True)
            best: dict[tuple[int, int], tuple] = {}
            before: dict[tuple[int, int], tuple[int, int]] = {}  # end and common words of the last stretch
            for row, item, first, last in sorted(pairs):
                want = own[item]
                if len(want) < 5 or best.get((row, item), (0,))[0] >= 1:
                    continue
                first, last = max(int(found.rows[row]), first - len(want)), min(int(found.rows[row + 1]), last + len(want))
                # A stretch has at most as many more common words as it goes further than the one before.
                end, common = before.get((row, item), (0, len(want)))
                if common + last - end < max(LEAST_COVERAGE, best.get((row, item), (0,))[0]) * len(want):
                    continue
                around = text[first:last].tolist()
                common = longest_common(want, around)
                before[row, item] = last, common
                covered = common / len(want)
                if covered < LEAST_COVERAGE or 2 * len(answers[item].intersection(around)) < len(answers[item]):
                    continue
                if covered > best.get((row, item), (0,))[0]:
                    best[row, item] = covered, first - int(found.rows[row]), last - int(found.rows[row])
            ids = part["doc_id"].to_pylist()
            rows = [(ids[row], items[item][0], *x) for (row, item), x in best.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "item_id", "coverage", "first_word", "last_word"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, coverage double, first_word long, last_word long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, coverage, first_word, last_word for each benchmark item that a document holds.

    ``benchmark``: item_id, text and optionally answer.  ``coverage`` is the share of the
    item's words found in order between the two word positions.  Items of fewer than five
    words can't be told from chance and match nothing, nor do null and empty texts.
    Repeated documents each get their rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = save(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"),
                                  answer.cast("string").alias("answer")).filter("length(trim(text)) > 0"), "benchmark")
    n_items, n_docs = items.count(), docs.count()
    schema = "doc_id long, item_id long, coverage double, first_word long, last_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    if not n_items or not n_docs:
        return found
    for block, rows in enumerate(_blocks(items)):
        found = found.union(_leaks_of(docs, rows, n_docs)) if block else _leaks_of(docs, rows, n_docs)
    return found
