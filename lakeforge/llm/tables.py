"""Working tables on shared storage, and running totals over data that never meets in one task."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.workspace import run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Working tables up to this many bytes may be broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 16_000_000
#: Bytes of rows that a Python task gets at once, unless the session sets its own limit.
BATCH_BYTES = 4_000_000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Python tasks get at most ``BATCH_BYTES`` of rows at once, unless the session sets its own limit.

    By itself Spark counts only rows, 10,000 to a batch, so a task's memory would grow with the length of the texts.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    unset = spark.conf.get(key, None) is None
    if unset:
        spark.conf.set(key, BATCH_BYTES)
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(key)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the session's shared checkpoint folder and read back: its lineage ends there, so a lost
    executor costs one task's work and nothing upstream runs twice."""
    path = run_dir(df.sparkSession, job)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Versions:
    """Successive versions of one working table. Saving the next one deletes the folder that this object wrote for the
    last one, so nothing else may still read that."""

    def __init__(self, job: str):
        self._job, self._written = job, None

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written to a new folder and read back, as ``saved`` does."""
        spark, last = df.sparkSession, self._written
        path = run_dir(spark, self._job)
        df.write.mode("error").parquet(path)
        self._written = path
        if last:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(last)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a saved table of fixed-size rows for broadcast if it holds at most ``BROADCAST_BYTES``."""
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table


def running_totals(df: DataFrame, group: str, order: list[str], value: str, total: str, job: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same ``group`` up to and including this one.

    Rows are range-partitioned by group and order, so a group that holds most rows is spread over many tasks. Each
    task sums its own rows; the sums of earlier tasks (one row per task and group) are added afterwards. ``group``
    is never null; ``value`` is a bigint without nulls; rows that tie in ``order`` come in any order.
    """
    schema = T.StructType([*df.schema, T.StructField("__part", T.IntegerType()), T.StructField("__local", T.LongType())])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, carried = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group).dictionary_encode()
            codes = groups.indices.to_numpy()
            sums = np.cumsum(batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64))
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            before = np.where(starts > 0, sums[starts - 1], 0)
            if groups.dictionary[codes[0]].as_py() == last:
                before[0] = -carried
            sums = sums - np.repeat(before, np.diff(starts, append=len(codes)))
            last, carried = groups.dictionary[codes[-1]].as_py(), int(sums[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(codes), part, np.int32)), pa.array(sums)],
                names=[*batch.schema.names, "__part", "__local"],
            )

    keys = [F.col(group), *map(F.col, order)]
    dealt = saved(df.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(local, schema), job)
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        dealt.groupBy(group, "__part")
        .agg(F.sum(value).alias("__sum"))
        .select(group, "__part", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    )
    return (
        dealt.join(parts, [group, "__part"])
        .withColumn(total, F.col("__local") + F.col("__before"))
        .drop("__part", "__local", "__before")
    )
