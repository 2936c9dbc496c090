"""Secrets in texts: self-evident ones, and weak parts that only count together.

Self-evident kinds are assignments to a secret-like name, cloud access identifiers and
long hexadecimal runs.  A user name, a bare random string or a server address alone says
little; a credential is leaked when its parts stand together.  So weak parts are joined
by interval: within a scope of ``SCOPE`` characters around it, an identifier needs a
secret, a bare secret needs an identifier, and an endpoint needs both.

Everything is built from Spark's own functions.  Positions count code points.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 200

# kind: (pattern, least length of the group, group), in the order that breaks ties.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 24, 0),
}
WEAK = {
    "identifier": (r"""(?i)\b(user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([\w.@-]+)""", 3, 2),
    "endpoint": (r"\b(?:[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|(?:[a-z0-9-]{1,63}\.){1,8}[a-z]{2,12}:[0-9]{2,5}\b)", 6, 0),
    "opaque": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{20})(?=[A-Za-z+/]{0,40}[0-9])(?=[a-z0-9+/]{0,40}[A-Z])(?=[A-Z0-9+/]{0,40}[a-z])"
               r"[A-Za-z0-9+/]{20,}={0,2}", 20, 0),
}
ORDER = [*BASE, *WEAK]
# Characters of which every match of a kind has one; finding none is much faster than matching.
NEEDS = {"assign": (":", "="), "access": ("AKIA",), "identifier": (":", "="), "endpoint": (":",)}
SECRETS, IDENTIFIERS = ("assign", "hex", "opaque"), ("access", "identifier")


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind in order: the length of the text before it since the last one, its own, and if it holds."""
    pattern, least, group = (BASE | WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    parts = F.transform(F.arrays_zip(gaps.alias("g"), found.alias("m"), value.alias("v")), lambda x: F.struct(
        F.lit(kind).alias("kind"), F.length(x["g"]).alias("gap"), F.length(x["m"]).alias("size"),
        (F.length(x["v"]) >= least).alias("holds")))
    possible = reduce(or_, (F.contains(text, F.lit(x)) for x in NEEDS.get(kind, ("",))))
    return F.when(possible & F.regexp_like(text, F.lit(pattern)), parts)


def find_parts(docs: DataFrame) -> DataFrame:
    """doc_id, version, kind, first, last (exclusive) of every candidate part, weak ones included.

    ``version`` is a hash of the text: rows that repeat an id keep their own parts, and
    exact repeats have them once.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.array(*(
        _matches(text, kind) for kind in ORDER)).alias("kinds"))
    found = (rows.select("doc_id", "version", F.explode("kinds").alias("parts")).filter("parts IS NOT NULL")
             .select("doc_id", "version", F.posexplode("parts").alias("n", "part"))
             .select("doc_id", "version", "n", "part.*").dropDuplicates(["doc_id", "version", "kind", "n"]))
    so_far = Window.partitionBy("doc_id", "version", "kind").orderBy("n")
    return (found.withColumn("last", F.sum(F.col("gap") + F.col("size")).over(so_far))
            .filter("holds").select("doc_id", "version", "kind", (F.col("last") - F.col("size")).alias("first"), "last"))


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """All self-evident parts, and the weak ones whose complements lie within ``scope`` characters.

    Distance is the gap from the end of one part to the start of the next, however long they are.
    Parts that overlap are the same characters read twice, so neither completes the other.
    """
    # Starts and ends of all parts in one order: at a start, the last end before it is the nearest part to the left.
    events = parts.withColumn("starts", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "at", F.when(F.col("starts"), F.col("first")).otherwise(F.col("last")))
    so_far = lambda *order: (Window.partitionBy("doc_id", "version").orderBy(*order)
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def among(kinds: tuple[str, ...]) -> Column:
        own = F.col("kind").isin(*kinds)
        end_before = F.max(F.when(own & ~F.col("starts"), F.col("at"))).over(so_far("at", "starts"))
        start_after = F.min(F.when(own & F.col("starts"), F.col("at"))).over(so_far(F.desc("at"), F.desc("starts")))
        near = F.when(F.col("starts"), F.col("at") - end_before).otherwise(start_after - F.col("at"))
        return F.coalesce(near <= scope, F.lit(False))

    return (events.withColumn("secret", among(SECRETS)).withColumn("id", among(IDENTIFIERS))
            .groupBy("doc_id", "version", "kind", "first", "last").agg(F.bool_or("secret").alias("secret"), F.bool_or("id").alias("id"))
            .filter(F.col("kind").isin(*BASE) | ((F.col("kind") == "identifier") & F.col("secret"))
                    | ((F.col("kind") == "opaque") & F.col("id"))
                    | ((F.col("kind") == "endpoint") & F.col("secret") & F.col("id")))
            .drop("secret", "id"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists ``kind:start:end`` of all parts by start, then kind; ``base_sha256`` is
    the SHA-256 of the list of self-evident parts alone.  A null or empty text has none:
    counts are 0 and the lists empty.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rank = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind"))
    named = F.concat_ws(":", "kind", "first", "last")
    parts = linked_parts(find_parts(docs), scope).select("doc_id", "version", "kind", F.struct(
        F.col("first"), rank.alias("rank"), named.alias("name")).alias("part"))
    joined = lambda kept: F.array_join(F.transform(F.array_sort(F.collect_list(kept)), lambda x: x["name"]), ",")
    base = F.col("kind").isin(*BASE)
    per_doc = parts.groupBy("doc_id", "version").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE),
        joined(F.when(base, F.col("part"))).alias("base"), joined(F.col("part")).alias("spans"))
    keys = docs.select("doc_id", F.xxhash64("text").alias("version")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d.version") == F.col("p.version"))
    return keys.join(per_doc.alias("p"), same, "left").select(
        "d.doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
