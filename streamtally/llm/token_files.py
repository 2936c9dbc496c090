"""Token ids of whole documents in canonical length-limited Huffman files.

Ids are counted over all documents; their code lengths, at most ``LIMIT`` bits, are the
only thing a reader needs to rebuild the code, since codes are canonical: ordered by
length, then id.  A file row holds a run of documents in id order: the bits, and the bit
offset of every block of ``BLOCK`` ids.  Blocks decode on their own, so a reader can start
at any of them, and here all blocks of a row are decoded at once, one id of each per step,
by table lookup.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.components import save
from streamtally.sources.workspace import new_run_dir

LIMIT = 20
BLOCK = 512
END_ID = 2
ROW_TOKENS = 1 << 19
_FILE = "file int, before long, without_id int, n_tokens long, docs binary, lengths binary, offsets binary, bits binary"
_cache: dict[str, _Pieces] = {}


class _Pieces(dict):
    """Ids of text pieces as bytes, made when first asked for.

    The pre-tokenizer splits letters from other characters and white space from both, but
    for one space before a word.  So a text can be cut into its blank-separated runs, each
    with the space before it, and a run of letters with points or commas after it into the
    two, without a change in the ids.  Where a word follows every space, cutting before the
    spaces alone is quicker; the few pieces with a line break inside are then cut further.
    """

    CUT = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
    NO_WORD = re.compile(r" (?:\s|\Z)")  # a space that no word follows
    MOST = 1_000_000  # some 200 MB

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Texts are split at special tokens, which are ids of their own, before anything else.
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.model = self.tokenizer.model
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.width = np.dtype(self.dtype).itemsize
        # Byte-level vocabularies write printable bytes as they are and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = {x: chr(256 + k) for k, x in enumerate(sorted(set(range(256)) - set(plain)))}

    def __missing__(self, piece: str) -> bytes:
        head = piece.rstrip(".,")
        if head.removeprefix(" ").isalpha():
            if head.isascii():
                word = head.replace(" ", self.letters[32])
            else:
                word = head.encode().decode("latin-1").translate(self.letters)
            ids = b"".join([t.id.to_bytes(self.width, "little") for t in self.model.tokenize(word)])
            if len(head) < len(piece):
                ids += self[piece[len(head):]]
        elif not self.special.fullmatch(piece) and len(parts := self.CUT.findall(piece)) != 1:
            return b"".join(map(self.__getitem__, parts))
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, self.dtype).tobytes()
        self[piece] = ids
        return ids

    def cut(self, text: str) -> list[str]:
        """Pieces of a text whose ids follow one another."""
        if "\0" in text or self.NO_WORD.search(text):
            return self.CUT.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, text: str | None) -> bytes:
        if len(self) > self.MOST:
            self.clear()
        text, out, at = text or "", [], 0
        for special in self.special.finditer(text):
            out += [*map(self.__getitem__, self.cut(text[at: special.start()])), self[special[0]]]
            at = special.end()
        return b"".join([*out, *map(self.__getitem__, self.cut(text[at:] if at else text))])


def _pieces(path: str) -> _Pieces:
    if path not in _cache:
        _cache[path] = _Pieces(path)
    return _cache[path]


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Bits per id for its count, 0 for unused ones: Huffman's lengths, none over ``limit``."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    heap = [(int(counts[i]), k) for k, i in enumerate(used)]
    heapq.heapify(heap)
    parent = np.zeros(2 * len(used) - 1, np.int64)
    for node in range(len(used), 2 * len(used) - 1):
        (a, x), (b, y) = heapq.heappop(heap), heapq.heappop(heap)
        parent[x] = parent[y] = node
        heapq.heappush(heap, (a + b, node))
    depth = np.zeros(len(parent), np.int64)
    for node in range(len(parent) - 2, -1, -1):
        depth[node] = depth[parent[node]] + 1
    depth = np.minimum(depth[: len(used)], limit)
    # Cutting the depth overfills the code; longer codes for the rarest ids make room again.
    over = int((1 << (limit - depth)).sum()) - (1 << limit)
    order = np.argsort(counts[used], kind="stable")
    while over > 0:
        for k in order:
            if over > 0 and depth[k] < limit:
                depth[k] += 1
                over -= 1 << (limit - depth[k])
    for k in order[::-1]:
        while depth[k] > 1 and (1 << (limit - depth[k])) <= -over:
            over += 1 << (limit - depth[k])
            depth[k] -= 1
    out[used] = depth
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.left_shift(1, LIMIT - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (LIMIT - lengths[order].astype(np.int64))
    return codes


def encode_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of all ids in a row, and the bit offset of each block."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    n_words = int(ends[-1] if len(ends) else 0) // 32 + 2
    # A code of up to 32 bits touches two 32-bit words at most; codes don't overlap, so sums are unions.
    value = codes[ids].astype(np.uint64) << (64 - (starts & 31) - size).astype(np.uint64)
    word = starts >> 5
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.add.reduceat(value, heads) if len(heads) else np.zeros(0, np.uint64)
    out = np.zeros(n_words, np.uint64)
    out[word[heads]] += sums >> np.uint64(32)
    out[word[heads] + 1] += sums & np.uint64(2**32 - 1)
    return out.astype(">u4").tobytes(), starts[::BLOCK]


def decode_tables(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every ``LIMIT`` next bits: the id, and its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    span = np.left_shift(1, LIMIT - lengths[order].astype(np.int64))
    ids = np.zeros(1 << LIMIT, np.uint32)
    filled = np.repeat(order, span)
    ids[: len(filled)] = filled
    return ids, lengths


def decode_bits(bits: bytes, offsets: np.ndarray, n_tokens: int, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """All ids of a row; every block starts at its own offset."""
    ids, lengths = tables
    raw = np.frombuffer(bits, ">u4").astype(np.uint64)
    pairs = (raw[:-1] << np.uint64(32)) | raw[1:]
    lengths = lengths.astype(np.int64)
    at, out = offsets.astype(np.int64).copy(), np.zeros((BLOCK, len(offsets)), np.uint32)
    last = n_tokens - (len(offsets) - 1) * BLOCK  # ids in the last block
    for k in range(min(BLOCK, n_tokens)):
        if k == last and len(at):
            at = at[:-1]
        window = (pairs[at >> 5] >> (64 - LIMIT - (at & 31)).astype(np.uint64)) & np.uint64((1 << LIMIT) - 1)
        found = ids[window]
        out[k, : len(at)] = found
        at += lengths[found]
    return out.T.reshape(-1)[:n_tokens]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents of ``docs`` (doc_id, text) in ascending doc_id order.

    ``<path>/codes`` holds the code lengths by id, ``<path>/ids`` the rows, whose files
    follow one another in id order.  Null texts count as empty and have the end id alone.
    Rows that repeat an id are all written.
    """
    def tokenize(batches):
        pieces = _pieces(tokenizer)
        end = np.array([end_id], pieces.dtype).tobytes()
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [pieces.encode(x) + end for x in part["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary())})

    dtype = _pieces(tokenizer).dtype
    ids = save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .mapInArrow(tokenize, "doc_id long, ids binary"), "tokens")

    def count(batches):
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype))
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"id": used, "n": n[used]})

    # One row per id of the vocabulary comes to the driver.
    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    table[counts["id"].to_numpy()] = counts["n"].to_numpy()
    lengths = code_lengths(table)
    codes = canonical_codes(lengths)
    spark = docs.sparkSession
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")

    def pack(batches):
        held, size, before, file = [], 0, 0, TaskContext.get().partitionId()
        for batch in batches:
            for doc, raw in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                held.append((doc, np.frombuffer(raw, dtype)))
                size += len(held[-1][1])
                if size >= ROW_TOKENS:
                    yield row(held, file, before)
                    held, size, before = [], 0, before + size
        if held:
            yield row(held, file, before)

    def row(held, file, before):
        flat = np.concatenate([x for _, x in held])
        bits, offsets = encode_bits(flat, codes, lengths)
        pack1 = lambda x: pa.array([x], pa.binary())
        names = np.array([d or 0 for d, _ in held], "<i8")
        without = sum(d is None for d, _ in held)  # they come first
        return pa.RecordBatch.from_pydict({
            "file": pa.array([file], pa.int32()), "before": pa.array([before]), "without_id": pa.array([without], pa.int32()), "n_tokens": pa.array([len(flat)]), "docs": pack1(names.tobytes()),
            "lengths": pack1(np.array([len(x) for _, x in held], "<u4").tobytes()),
            "offsets": pack1(offsets.astype("<u4").tobytes()), "bits": pack1(bits)})

    ranges = max(1, int(table.sum()) // (8 * ROW_TOKENS))
    (ids.repartitionByRange(ranges, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
     .mapInArrow(pack, _FILE).write.parquet(f"{path}/ids"))


def read_token_files(spark: SparkSession, path: str, summary) -> DataFrame:
    """Decode every document and apply ``summary`` (ids of one document -> number), as doc_id, start, n_tokens, summary."""
    code = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"].to_numpy()] = code["bits"].to_numpy()
    rows = spark.read.schema(_FILE).parquet(f"{path}/ids")
    # A row knows how many ids its file has before it; one number for each file says where the file starts.
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").toPandas()
    begins = dict(zip(sizes["file"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist(), strict=True))

    def decode(batches):
        tables = decode_tables(lengths)
        for batch in batches:
            for r in batch.to_pylist():
                ids = decode_bits(r["bits"], np.frombuffer(r["offsets"], "<u4"), r["n_tokens"], tables)
                n = np.frombuffer(r["lengths"], "<u4").astype(np.int64)
                ends = np.cumsum(n)
                docs = np.frombuffer(r["docs"], "<i8")
                start = begins[r["file"]] + r["before"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs, mask=np.arange(len(docs)) < r["without_id"]), "start": start + ends - n, "n_tokens": n,
                    "summary": pa.array([summary(ids[b - k: b]) for b, k in zip(ends, n, strict=True)], pa.int64())})

    return rows.mapInArrow(decode, "doc_id long, start long, n_tokens long, summary long")


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian 32-bit integers."""
    import zlib

    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenize_corpus(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files to the work folder and return what they hold: doc_id, start, n_tokens, ids_crc32."""
    path = new_run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, path)
    return read_token_files(docs.sparkSession, path, ids_crc32).withColumnRenamed("summary", "ids_crc32")
