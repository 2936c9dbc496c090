"""Near-duplicate documents: an exact Jaccard join of word shingles with several token orders.

Two documents link when ``100 * |A & B| >= threshold * |A | B|`` for their shingle sets.
The join loses no link and makes no list of all pairs:

1. Every shingle's document frequency is counted over the corpus.  Only shingles that two
   documents share can be in an intersection, so a document that shares less than
   ``threshold`` percent of its own shingles has no link and leaves.  Common passages in
   otherwise different documents end here.
2. Linked documents share a token in their *prefix* (the first ``n - ceil(t * n) + 1`` tokens)
   under any global token order.  Three orders are used: two with rare tokens first and
   different ties, and one by hash.  Pairs come from the first order and must also
   share a prefix token in the others before their sets are compared.
3. Equal sets are one class, compared once.
4. Within a prefix token's documents, each is first compared with one pivot, the one with
   fewest unshared shingles.  Only documents left outside the pivot's component are then
   compared with the rest, where sizes and parity sketches of the sets allow a link at
   all.  So a group of copies costs a number of set comparisons in proportion to its size.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components, save
from streamtally.llm.corpus_counts import count_blocks, with_corpus_counts
from streamtally.llm.wordhash import mix, shingle_sets

_SETS = ("doc_id long, n_shingles long, digest binary, shared array<long>, "
         "prefix array<long>, prefix_tied array<int>, prefix_hashed array<int>, parity array<long>")
PARITY_BITS = 1024
# Shingles are counted by their upper 48 bits.  Two that agree there count as shared, which adds
# candidates but loses none; sets are compared by all 64 bits.
_COUNTED = np.uint64(2**64 - 2**16)


def _needed(n: int, threshold: int) -> int:
    """The fewest common shingles that a set of n needs for a link."""
    return -(-n * threshold // 100)


def _parity(own: np.ndarray) -> np.ndarray:
    """Per bin of hashes, whether an odd number of shingles falls there.

    Each bin in which two sets differ holds a shingle of only one of them, so the number
    of such bins is at most the size of their difference.
    """
    odd = np.bincount((own & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _short(tokens: np.ndarray) -> np.ndarray:
    """Half of each token's bits: enough for a filter before the exact comparison."""
    return (tokens >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shingle_table(docs: DataFrame, words: int, threshold: int) -> DataFrame:
    """Per document its set size and, if it can have links, its shared shingles and prefixes."""

    def features(texts: pa.Table):
        sets = shingle_sets(texts["text"], words)
        keys, counts = np.unique(np.concatenate(sets) & _COUNTED, return_counts=True)
        return keys, counts, None

    def use(texts: pa.Table, keys: np.ndarray, totals: np.ndarray, _owners) -> pa.Table:
        rows, seen = [], set()
        for doc_id, own in zip(texts["doc_id"].to_pylist(), shingle_sets(texts["text"], words), strict=True):
            df = totals[np.searchsorted(keys, own & _COUNTED)]
            shared, n = own[df > 1], len(own)
            if not n or len(shared) < _needed(n, threshold):
                rows.append((doc_id, n, *[None] * 6))
                continue
            digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            if (doc_id, digest) in seen:  # a repeated row; all rows of an id are in this block
                rows.append((doc_id, n, digest, *[None] * 5))
                continue
            seen.add((doc_id, digest))
            df, size = df[df > 1], n - _needed(n, threshold) + 1
            rare = size - (n - len(shared))  # unshared shingles come first in the orders by frequency
            by_hash = own[np.argsort(mix(own + np.uint64(2)))[:size]]
            tied = shared[np.lexsort((mix(shared), df))[:rare]]
            rows.append((doc_id, n, digest, shared.view(np.int64), shared[np.lexsort((shared, df))[:rare]].view(np.int64),
                         _short(tied), _short(by_hash[np.isin(by_hash, shared)]), _parity(own)))
        longs, ints, columns = pa.list_(pa.int64()), pa.list_(pa.int32()), list(zip(*rows, strict=True))
        kinds = (pa.int64(), pa.int64(), pa.binary(), longs, longs, ints, ints, longs)
        names = [x.split()[0] for x in _SETS.split(", ")]
        return pa.table({k: pa.array(v, kind) for k, v, kind in zip(names, columns, kinds, strict=True)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return with_corpus_counts(texts, features, use, _SETS, count_blocks(texts))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) that share a prefix token in every order and are similar enough."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.struct(
        "n_shingles", "shared", "prefix_tied", "prefix_hashed").alias(f"s{x}"))
    common = F.size(F.array_intersect("sa.shared", "sb.shared"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(F.arrays_overlap("sa.prefix_tied", "sb.prefix_tied"))
            .filter(F.arrays_overlap("sa.prefix_hashed", "sb.prefix_hashed"))
            .filter(100 * common >= threshold * (F.col("sa.n_shingles") + F.col("sb.n_shingles") - common))
            .select("a", "b"))


def near_duplicate_components(docs: DataFrame, words: int = 5, threshold: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable by links) per document.

    Words are runs of non-blank characters with A-Z in lower case.  A text of fewer than
    ``words`` words is one shingle; a null, empty or blank text has none and links with
    nothing.  Repeated rows each get a result row, and rows that share an id but not their text
    are linked each by its own text.  Further columns of ``docs`` are ignored.
    """
    table = save(shingle_table(docs, words, threshold), "near-duplicates")
    able = table.filter("digest IS NOT NULL")
    # Rows may share an id, so classes go by numbers, in the order of their smallest ids.
    classes = save(able.groupBy("digest").agg(F.min("doc_id").alias("rep")).orderBy(F.asc_nulls_last("rep"), "digest")
                   .withColumn("number", F.monotonically_increasing_id()), "near-duplicates")
    first = (able["digest"] == classes["digest"]) & able["doc_id"].eqNullSafe(classes["rep"])
    sets = able.filter("shared IS NOT NULL").join(classes, first).drop("digest", "doc_id", "rep").withColumnRenamed("number", "doc_id")
    sets = save(sets.withColumn("useful", F.size("shared").cast("long")), "near-duplicates")

    held = sets.select("doc_id", "n_shingles", "useful", F.explode("prefix").alias("token"))
    tokens = (held.groupBy("token")
              .agg(F.min(F.struct((F.col("n_shingles") - F.col("useful")).alias("unshared"), "doc_id")).alias("first"),
                   F.min("n_shingles").alias("shortest"), F.count("*").alias("holders"))
              .filter("holders > 1").select("token", F.col("first.doc_id").alias("pivot"), "shortest"))
    held = held.join(tokens, "token")
    pairs = held.filter("doc_id != pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    links = save(_verified(pairs, sets, threshold), "near-duplicates")
    found = connected_components(links)

    # Documents outside their pivot's component meet the others of the token.
    label = lambda x: found.select(F.col("node").alias(x), F.col("component").alias(f"{x}_label"))
    held = (held.join(label("doc_id"), "doc_id", "left").join(label("pivot"), "pivot", "left")
            .withColumn("label", F.coalesce("doc_id_label", "doc_id"))
            .withColumn("pivot_label", F.coalesce("pivot_label", "pivot")))
    most = lambda n, m, useful: 100 * useful >= threshold * (n + m - useful)  # the best case for a link
    outside = (held.filter("label != pivot_label")
               .filter(most(F.col("n_shingles"), F.greatest("shortest", "useful"), F.col("useful"))))
    others = held.filter("doc_id != pivot").join(outside.select("token").distinct(), "token", "left_semi")
    side = lambda df, x: df.join(sets.select("doc_id", "parity"), "doc_id").select("token", *(F.col(k).alias(f"{k}_{x}") for k in ("doc_id", "label", "n_shingles", "useful", "parity")))
    # Of n + m shingles, linked sets differ in (100 - t) / (100 + t) at most.
    differing = reduce(add, (F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_BITS // 64)))
    close = (100 + threshold) * differing <= (100 - threshold) * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    rest = (side(outside, "a").join(side(others, "b"), "token")
            .filter("label_a != label_b").filter(close)
            .filter(most(F.col("n_shingles_a"), F.col("n_shingles_b"), F.least("useful_a", "useful_b")))
            .select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b")).distinct())
    more = save(_verified(rest, sets, threshold), "near-duplicates")
    if not more.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    smallest = classes.select(F.col("number").alias("component"), F.col("rep").alias("smallest"))
    found = found.join(smallest, "component").select(F.col("node").alias("number"), "smallest")
    named = classes.join(found, "number", "left").select("digest", F.coalesce("smallest", "rep").alias("component_id"))
    # Documents without possible links have no digest to join on.
    alone = table.filter("digest IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return alone.union(table.filter("digest IS NOT NULL").select("doc_id", "n_shingles", "digest").join(named, "digest")
                       .select("doc_id", "n_shingles", "component_id"))
