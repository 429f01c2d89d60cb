"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.sources.files import read_table
from rowtide.toolkit.parallel import estimate_size_bytes

# Composite key that distinguishes rows even when their ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_TASK_BYTES = 1 << 18
_SMALL_FILE_BYTES = 1 << 27


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it across cores if it is a single small file."""
    docs = read_table(spark, data_dir, "documents")
    size_bytes = estimate_size_bytes(docs)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    is_single_split = size_bytes < _SMALL_FILE_BYTES and len(docs.inputFiles()) == 1
    return (
        docs.repartition(num_partitions)
        if is_single_split and num_partitions > 1
        else docs
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the `ROW_KEY` columns, a non-null `text` column and any `extra_cols`."""
    doc_id, text_hash = _row_key(docs)
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
        text.alias("text"),
        *extra_cols
    )


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `docs`, with any extra columns, to `results` on `ROW_KEY` using null-safe equality."""
    conditions = [
        key.eqNullSafe(results[name]) for key, name in zip(_row_key(docs), ROW_KEY)
    ]
    return docs.join(results, conditions, how)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid broadcasting corpus-scale results or sorting the texts."""
    return df.hint("shuffle_hash")


def map_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow` to text rows, setting a small batch size if the session has none.

    A task holds several off-heap copies of a batch, which takes too much memory at Spark's default.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES, "4m")
    return df.mapInArrow(func, schema)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `func` references it, even inside lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _row_key(docs: DataFrame) -> tuple[Column, Column]:
    return docs["doc_id"].cast("bigint"), F.xxhash64(
        F.coalesce(docs["text"], F.lit(""))
    )
