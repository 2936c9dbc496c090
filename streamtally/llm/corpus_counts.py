"""Corpus-wide totals of hashed features, brought back to the texts that hold them.

Many operators need to know, for every feature of every text (a word, an n-gram, a
shingle, a chunk), how often it occurs in the whole corpus.  Joining one row per feature
occurrence would move many times the input.  Here the texts are dealt into blocks of a
few megabytes; each block asks once for each distinct feature, with its local count; the
questions meet by hash range, are added up, and the totals return to the block in the
order of the questions.  So

* a feature that a third of all texts share costs one number per block, not per text;
* a block and a hash range have a bounded size, and their number grows with the input;
* what is shuffled is the text once, and some nine bytes per distinct feature and block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 6 << 20
_ASKED = "part int, block int, keys binary, counts binary, owners binary"
_TOLD = "part int, block int, totals binary, owners binary"


def pack(values: np.ndarray) -> bytes:
    """The numbers byte plane by byte plane: the high planes are mostly zeros and compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(raw: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype)[:, 0]


# features: texts -> (sorted distinct uint64 keys, their counts, the smallest owner id or None)
Features = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, "np.ndarray | None"]]
# use: texts, keys, totals, owners -> result rows
Use = Callable[[pa.Table, np.ndarray, np.ndarray, "np.ndarray | None"], pa.Table]


def count_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` of text the rows make."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(total // block_bytes) + 1


def with_corpus_counts(docs: DataFrame, features: Features, use: Use, schema: str, blocks: int) -> DataFrame:
    """Apply ``use`` to blocks of ``docs`` with the corpus totals of their ``features``.

    ``docs`` needs a ``doc_id``; the rows of one id stay in one block.  ``features`` is
    called twice per block and must depend on the set of rows only, not on their order.
    """
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def ask(texts: pa.Table) -> pa.Table:
        keys, counts, owners = features(texts)
        part = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)], strict=True)) if len(keys) else []
        counts = counts.astype("<u4")
        return pa.table({
            "part": pa.array([int(part[a]) for a, _ in spans], pa.int32()),
            "block": pa.array([texts["block"][0].as_py()] * len(spans), pa.int32()),
            "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "counts": pa.array([pack(counts[a:b]) for a, b in spans], pa.binary()),
            "owners": pa.array([None if owners is None else pack(owners[a:b]) for a, b in spans], pa.binary()),
        })

    def add_up(asked: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpack(x, "<u8"), dtype=np.uint64) for x in asked["keys"].to_pylist()]
        cuts = np.cumsum([0, *map(len, lists)])
        keys = np.concatenate(lists)
        order = np.argsort(keys, kind="stable")
        heads = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
        lengths = np.diff(np.append(heads, len(keys)))

        def back(column: str, dtype: str, combine: np.ufunc) -> list[bytes | None]:
            raw = asked[column].to_pylist()
            if raw[0] is None:
                return raw
            values = np.concatenate([unpack(x, dtype) for x in raw]).astype(np.int64)[order]
            out = np.empty(len(keys), np.int64)
            out[order] = np.repeat(combine.reduceat(values, heads), lengths)
            return [pack(out[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

        return pa.table({"part": asked["part"], "block": asked["block"],
                         "totals": pa.array(back("counts", "<u4", np.add), pa.binary()),
                         "owners": pa.array(back("owners", "<i8", np.minimum), pa.binary())})

    def finish(texts: pa.Table, told: pa.Table) -> pa.Table:
        keys, _, owners = features(texts)
        told = told.sort_by("part")
        totals = np.concatenate([np.zeros(0, "<i8"), *(unpack(x, "<i8") for x in told["totals"].to_pylist())])
        if owners is not None:
            owners = np.concatenate([np.zeros(0, "<i8"), *(unpack(x, "<i8") for x in told["owners"].to_pylist())])
        return use(texts, keys, totals, owners)

    totals = (dealt.groupBy("block").applyInArrow(ask, _ASKED)
              .groupBy("part").applyInArrow(add_up, _TOLD))
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(finish, schema)
