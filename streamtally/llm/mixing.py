"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  A document should be taken
``target / source size`` times; the whole part is certain, the fraction is a probability.
Independent draws would miss the target by the square root of the source.  Pivotal
rounding instead pairs two documents and moves word mass between their probabilities, at
random but without bias, until one of them is 0 or 1.  Each pair keeps its expected
words, so a source misses its target only by its last, unpaired document.

Pairs are formed along a reduction tree: groups of about ``FAN`` documents fold to one
undecided document each, those form groups again, up to one per source.  The largest
documents are settled first.  Draws come from hashes of the ids, so reruns agree.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.components import save
from streamtally.llm.words import word_count

FAN = 64
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size, target: words per source of ``sizes`` (source, size).

    Sources in code point order, null last, have the weights in turn.  Together they get
    ``share`` times all words in proportion to weight; none gets over ``most`` times its
    own, and what is cut goes to the others by weight.  One row per source is ordered in
    one task.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most)))
    # By rising cap per weight, sources are capped up to some rank; from there all get the same level per weight.
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), F.encode("source", "UTF-8"))
    before = F.coalesce(F.sum("most").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * share
    table = table.withColumn("level", (total - before) / after)
    level = F.min(F.when(F.col("most") > F.col("level") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "level")))
    level = level.over(Window.partitionBy(F.lit(0)))["level"]
    return table.select("source", "source_size", F.coalesce(F.least("most", level * F.col("weight")), "most").alias("target"))


def _fold(held, other):
    """One pivotal step of the undecided document with the next; returns the undecided one and the settled list."""
    a, b = held["open"], other
    # Word mass that can move from b to a, and from a to b.
    up = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])
    down = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
    draw = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], a["size"], b["size"]), F.lit(2**53)) / float(2**53)
    to_a = draw * (up + down) < down
    a_ends = F.when(to_a, (1 - a["p"]) * a["size"] <= b["p"] * b["size"]).otherwise(a["p"] * a["size"] <= (1 - b["p"]) * b["size"])
    moved = F.when(to_a, up).otherwise(-down)
    entry = lambda x, p: F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), p.alias("p"))
    still = F.when(a_ends, entry(b, b["p"] - moved / b["size"])).otherwise(entry(a, a["p"] + moved / a["size"]))
    settled = F.when(a_ends, entry(a, F.when(to_a, 1.0).otherwise(0.0))).otherwise(entry(b, F.when(to_a, 0.0).otherwise(1.0)))
    return F.struct(still.alias("open"), F.concat(held["settled"], F.array(settled)).alias("settled"))


def pivotal_rounding(docs: DataFrame, fan: int = FAN) -> DataFrame:
    """source, doc_id, size, p with every p rounded to 0 or 1; ``docs`` has these columns, size > 0, 0 < p < 1."""
    item = "struct<doc_id:bigint,size:bigint,p:double>"
    most = docs.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    done, level, groups = None, docs, most
    while groups:
        groups = -(-groups // fan) if groups > fan else 1
        fold = F.aggregate(F.slice("items", F.lit(2), F.size("items")), F.struct(
            F.col("items")[0].alias("open"), F.array().cast(f"array<{item}>").alias("settled")), _fold)
        group = F.pmod(F.xxhash64("doc_id", F.lit(groups)), F.lit(groups))
        # The group is sorted from large to small, ties by id, so the result doesn't depend on its arrival.
        folded = save(level.groupBy("source", group.alias("bin")).agg(F.sort_array(F.collect_list(
            F.struct("size", "doc_id", "p")), False).alias("items"))
            .withColumn("items", F.transform("items", lambda x: F.struct(x["doc_id"], x["size"], x["p"])).cast(f"array<{item}>"))
            .select("source", fold.alias("r")).select("source", "r.open", "r.settled"), "mixing")
        settled = folded.select("source", F.explode("settled").alias("x")).select("source", "x.*")
        done = settled if done is None else done.union(settled)
        level = folded.select("source", "open.*")
        if groups == 1:
            break
    chance = F.pmod(F.xxhash64("doc_id", F.lit("last")), F.lit(2**53)) / float(2**53)
    last = level.withColumn("p", F.when(chance < F.col("p"), 1.0).otherwise(0.0))
    return last if done is None else done.union(last)


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """doc_id, source, size, source_size, target, copies, taken (copies * size) for every document.

    A document without words (or with a null text) has size 0 and is not taken.  Null is a
    source of its own.  Rows that repeat an id are decided one by one.  Other columns are
    ignored.
    """
    sizes = save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                             word_count(F.col("text")).alias("size")), "mixing")
    targets = save(source_targets(sizes, weights, share, most), "mixing")
    a, b = sizes.alias("a"), targets.alias("b")
    rated = (a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")))
             .select("a.*", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
             .withColumn("sure", F.floor("rate")).withColumn("p", F.col("rate") - F.col("sure")))
    fractional = F.col("p").between(1e-12, 1 - 1e-12)
    rounded = pivotal_rounding(rated.filter(fractional).select("source", "doc_id", "size", "p"))
    whole = rated.filter(~fractional).select("source", "doc_id", "size", F.round("rate").alias("copies"))
    # All documents of a source have the same certain copies.
    sure = targets.select("source", "source_size", "target", F.floor(F.col("target") / F.col("source_size")).alias("sure")).alias("s")
    out = rounded.withColumn("copies", F.col("p")).drop("p").withColumn("drawn", F.lit(True)).union(whole.withColumn("drawn", F.lit(False)))
    copies = (F.col("o.copies") + F.when(F.col("o.drawn"), F.col("s.sure")).otherwise(0)).cast("long")
    return (out.alias("o").join(sure, F.col("o.source").eqNullSafe(F.col("s.source")))
            .select("o.doc_id", "o.source", "o.size", "s.source_size", "s.target", copies.alias("copies"),
                    (copies * F.col("o.size")).alias("taken")))
