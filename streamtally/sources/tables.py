"""Plain Parquet tables in a folder, read with fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally import schemas as S

# Fixed schemas of the tables the jobs read; nothing is inferred.
TABLE_SCHEMAS = {
    "access_messages": S.RAW_MESSAGES_SCHEMA,
    "enriched_messages": S.ENRICHED_MESSAGES_SCHEMA,
    "metric_rows": S.METRIC_SCHEMA,
    "log_metric_rows": S.METRIC_SCHEMA,
    "country_centroids": S.COUNTRY_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


DEALT_PARTS = 200  # up to this many, shuffle files are written row by row instead of being sorted in memory


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a topic evenly into tasks of bounded size.

    Splits of a topic dump say little about its rows: a row group is never split, so one task
    may get millions of messages, and parse and sort them alone, while others have none.  The
    rows are dealt one by one; adaptive execution then cuts and merges parts by their size.
    """
    dealt = df.withColumn("_row", F.monotonically_increasing_id()).hint("rebalance", DEALT_PARTS, "_row")
    return dealt.drop("_row")


ROWS_A_TASK = 50_000
LEAST_PARTS = 16  # so that small tables keep several cores busy too


def deal_by_count(df: DataFrame) -> DataFrame:
    """Deal the rows of a stored table into tasks of about ``ROWS_A_TASK`` rows.

    For steps that make many rows of each, as the metrics do: what such a task keeps in memory
    follows from its number of rows, while splits and shuffled parts are only bounded in bytes.
    """
    parts = max(LEAST_PARTS, df.count() // ROWS_A_TASK + 1)
    return df.withColumn("_row", F.monotonically_increasing_id()).repartition(parts, "_row").drop("_row")


def read_topic_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic table, dealt evenly over tasks (see :func:`spread`)."""
    return spread(read_table(spark, tables_dir, name))


def read_output(spark: SparkSession, path: str, schema: T.StructType, base: str | None = None) -> DataFrame:
    """A folder of Parquet output read with a fixed schema; a folder never written is empty.

    A job writes a partition only when it has rows, so a run without rejected messages
    leaves no quarantine folder.  Partition columns named in ``schema`` are filled from
    the folder names; ``base`` is the table's folder where ``path`` is one partition of it.
    """
    try:
        return spark.read.schema(schema).option("basePath", base or path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
