"""The corpus operators bound to a folder of tables: ``documents``, ``benchmark``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm import (benchmark_leaks, clustering, collocations, language_model, licenses, mixing, near_duplicates,
                             personal_data, quality, repeated_passages, secrets, token_files)
from streamtally.sources.tables import read_table


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files and return what the files hold."""
    return token_files.tokenize_corpus(read_table(spark, tables_dir, "documents"), tokenizer_file())


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets and linked credential parts per document."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents"))


def corpus_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License texts and notices inside documents."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def corpus_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages that other documents have too."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def corpus_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by a checksum of the id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return language_model.score_documents(docs.withColumn("held_out", fold == 2))


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with the target weights takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates.near_duplicate_components(read_table(spark, tables_dir, "documents"))


def corpus_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_leaks.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return read_table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict per document."""
    return quality.quality_rules(read_table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language of ``documents``."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every vector of ``embeddings``, with a checksum of its centroid."""
    assigned, centroids = clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = (assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(centroids, "cluster")
                .select("cluster", "cluster_inertia", digest.alias("centroid_sha256"),
                        F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))).alias("inertia")))
    return (assigned.join(F.broadcast(clusters), "cluster")  # a row per cluster
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
