"""Turn a folder of raw documents into token files for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with the
columns of ``documents``; the last returns what the token files hold.  Between stages the
documents are written as Parquet, so a lost executor never repeats earlier stages.

Stages that compare documents know them by a key made of id and text.  Rows equal in both are
one document, so copies of a row go on once; rows that share an id, or have none, but differ
in text are documents of their own.  A null or empty text is a document without words: the
quality rules reject it, and the stages after them would keep it, but for the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.benchmark_leaks import benchmark_leaks
from streamtally.llm.mixing import mix_sources
from streamtally.llm.near_duplicates import near_duplicate_components
from streamtally.llm.quality import quality_rules
from streamtally.llm.queries import tokenizer_file, trusted_documents
from streamtally.llm.token_files import tokenize_corpus
from streamtally.sources.tables import read_table
from streamtally.sources.workspace import save


def _document_key():
    """A hash of a row's id and text."""
    return F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents under their keys, as the operators take them."""
    return docs.select(_document_key().alias("doc_id"), "text", "source")


def _apply(docs: DataFrame, decided: DataFrame, how: str) -> DataFrame:
    """One row for each document of ``docs``, joined with the keys in ``decided`` (key, ...).

    Decisions meet the texts in one shuffle, which moves each text once, at any size: a list of
    keys grows with the corpus, so it is never sent to all tasks.
    """
    columns = F.struct(*docs.columns).alias("document")
    joined = docs.select(_document_key().alias("key"), columns).join(decided.hint("shuffle_hash"), "key", how)
    return joined.dropDuplicates(["key"])


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep, each row judged by its own text and passed on in one go."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    judged = quality_rules(rows, trusted_documents(spark, tables_dir), carried=("document",))
    # A filter on the verdict itself would be moved below the rules, and compute them twice.
    stays = F.when(F.col("kept"), F.array(F.struct(F.lit(True).alias("stays"), "document")))
    return judged.select(F.inline_outer(stays)).filter("stays").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and every document that has none."""
    copies = near_duplicate_components(_keyed(docs)).filter("doc_id != component_id").select(F.col("doc_id").alias("key"))
    return _apply(docs, save(copies.distinct(), "pipeline"), "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(_keyed(docs), read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("key"))
    return _apply(docs, save(leaks.distinct(), "pipeline"), "left_anti").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; one without words is never taken."""
    taken = mix_sources(_keyed(docs).dropDuplicates(["doc_id"])).filter("copies > 0").select(F.col("doc_id").alias("key"), "copies")
    return (_apply(docs, save(taken, "pipeline"), "inner")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*"))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents, and a summary read back from them; a document without words has the end id alone."""
    return tokenize_corpus(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
