"""Quality rules: plain text statistics, and a likelihood ratio against trusted documents.

The statistics catch texts that are too short or mostly repeat themselves.  The ratio
compares two bag-of-n-grams models over hashed words and word pairs: one of trusted
documents, one of the whole corpus.  A document's mean log ratio per n-gram says whether
it reads more like the trusted ones; below a fixed threshold it is rejected.  Everything
is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.words import BLANKS, without, word_array

BINS = 1 << 14
LEAST_RATIO = -0.1
SYMBOLS = "#*$%&|<>"


def measured_words(docs: DataFrame, bins: int, carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, ``carried`` columns, text, hashes of the words in order, and bins of all words and neighbouring pairs."""
    hashed = docs.select("doc_id", *carried, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "hashes", F.transform(word_array(F.col("text")), lambda w: F.xxhash64(w)))
    kind = "smallint" if bins <= 1 << 15 else "int"  # bins are moved between tasks, two for each word
    follow = F.slice("hashes", F.lit(2), F.greatest(F.size("hashes") - 1, F.lit(0)))
    pairs = F.transform(follow, lambda x, i: F.pmod(F.xxhash64(F.get("hashes", i), x), F.lit(bins)).cast(kind))
    return hashed.withColumn("bins", F.concat(F.transform("hashes", lambda x: F.pmod(x, F.lit(bins)).cast(kind)), pairs))


def log_ratios(docs: DataFrame, trusted: DataFrame, bins: int = BINS) -> list[float]:
    """Per bin, log(share in trusted documents / share in all documents), each smoothed by one.

    ``trusted`` has the ids of trusted documents; all of them count.  Their number grows with
    the corpus, so ids and bins meet in a shuffle.  Without trusted documents all ratios are 0.
    """
    chosen = trusted.select("doc_id").filter("doc_id IS NOT NULL").distinct().withColumn("trusted", F.lit(1))
    # explode would add a filter on the bins, which is pushed down and computes them anew for each element.
    counts = (measured_words(docs, bins).select("doc_id", "bins").join(chosen.hint("shuffle_hash"), "doc_id", "left")
              .select("trusted", F.explode_outer("bins").alias("bin")).groupBy("bin")
              .agg(F.count("*").alias("n"), F.count("trusted").alias("t")).collect())  # one row per bin
    every, good = [1.0] * bins, [1.0] * bins
    for r in (r for r in counts if r["bin"] is not None):
        every[r["bin"]] += r["n"]
        good[r["bin"]] += r["t"]
    if sum(good) == bins:
        return [0.0] * bins
    shift = math.log(sum(every) / sum(good))
    return [round(math.log(g / e) + shift, 5) for g, e in zip(good, every, strict=True)]


def repeated_words(hashes: str) -> tuple[Column, Column]:
    """Two steps: the sorted 3-word windows, and from them the words in windows that occur twice or more."""
    rest = F.slice(hashes, F.lit(3), F.greatest(F.size(hashes) - 2, F.lit(0)))
    windows = F.array_sort(F.transform(rest, lambda x, i: F.struct(
        F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), x).alias("h"), i.alias("i"))))
    near = lambda x, j: F.coalesce(F.get("windows", j)["h"] == x["h"], F.lit(False))
    again = F.transform("windows", lambda x, k: F.when(near(x, k - 1) | near(x, k + 1), F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return windows, F.size(F.array_distinct(F.flatten(F.filter(again, lambda x: x.isNotNull()))))


def quality_rules(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO, bins: int = BINS,
                  carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with its statistics, base_failed, ratio (mean log ratio) and kept.

    base_failed: fewer than 50 words, or over half of the words in repeated 3-word windows.
    A document without words has ratio 0.  Null texts count as empty; other columns are
    ignored, but for those named in ``carried``, which go along; repeated rows are judged alike.
    """
    # A literal array is one shared object per task, not a copy per row.
    ratios = F.split(F.lit(",".join(map(str, log_ratios(docs, trusted, bins)))), ",").cast("array<double>")
    text, n = F.col("text"), F.size("hashes")
    lines = F.filter(F.split(text, "\n"), lambda x: without(x, BLANKS) != "")
    windows, repeated = repeated_words("hashes")
    rows = measured_words(docs, bins, carried).select(
        "doc_id", *carried, n.cast("long").alias("n_words"), F.length(without(text, BLANKS)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"), lines.alias("lines"),
        windows.alias("windows"), (F.aggregate("bins", F.lit(0.0), lambda s, x: s + F.get(ratios, x))
                                   / F.greatest(F.size("bins"), F.lit(1))).alias("ratio"))
    rows = rows.select("doc_id", *carried, "n_words", "word_chars", "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       repeated.cast("long").alias("n_repeat_words"), "ratio")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rows.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)))
