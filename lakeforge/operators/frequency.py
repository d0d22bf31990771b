"""Counting, ranking and top-k over a column: the register's "which reason is n-th most frequent" question.

Counts are hash aggregations with map-side partial counts, so a hot value (a third of all rows) never reaches
one task as rows, only as partial counts. Ranking happens on the small per-value result: top-k keeps ``k`` rows
per partition (``TakeOrderedAndProject``) and the numbering then runs on those ``k`` rows; numbering every group
uses ``global_row_number``, which stays distributed however many groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.workspace import checkpoint_root


def value_counts(df: DataFrame, col: str, rows: str = "rows", non_null: str = "non_null") -> DataFrame:
    """One row per distinct value of ``col`` (NULL is a group): all rows, and rows where ``col`` is not NULL."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(rows), F.count(F.col(col)).alias(non_null))


def row_count(df: DataFrame) -> int:
    """Number of rows (a partial count per task, then a final sum)."""
    return df.count()


def frequency_order(col: str, non_null: str = "non_null") -> list[Column]:
    """Total order for frequency ranks: non-NULL count descending, value ascending, NULL group last."""
    return [F.col(non_null).desc(), F.col(col).asc_nulls_last()]


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them into one task.

    The frame is range-partitioned, sorted and checkpointed to the session's shared checkpoint folder, so its
    partitions and their order are fixed (and survive a lost executor). Each row's number is its index inside
    its partition plus the number of rows in all earlier partitions, from a table with one row per partition.
    The order must be total for the numbering to be stable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    pid, mid = "__lf_pid", "__lf_mid"
    tagged = fixed.withColumn(pid, F.spark_partition_id()).withColumn(mid, F.monotonically_increasing_id())
    # One offset row per partition: bounded by the partition count, not by the data, so it is broadcast.
    sizes = tagged.groupBy(pid).agg(F.count(F.lit(1)).alias("__lf_n"))
    offsets = sizes.select(
        pid,
        F.coalesce(
            F.sum("__lf_n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__lf_off"),
    )
    # monotonically_increasing_id is (partition index << 33) + index within the partition.
    within = F.col(mid) - F.shiftleft(F.col(pid).cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), pid)
        .withColumn(name, (within + 1 + F.col("__lf_off")).cast("bigint"))
        .drop(pid, mid, "__lf_off")
    )


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Row numbers over the whole frame in ``order`` (1-based, no gaps)."""
    return global_row_number(df, order, name)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = "position") -> DataFrame:
    """The first ``k`` rows in ``order``; with ``position`` they are numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    if position is None:
        return top
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, rows: int, order: Sequence[Column] | None = None, pandas: bool = False):
    """The first ``rows`` rows, in ``order`` when given; ``pandas=True`` returns a pandas-on-Spark frame."""
    out = (df.orderBy(*order) if order else df).limit(rows)
    return out.pandas_api() if pandas else out


def nth_most_frequent(df: DataFrame, col: str, n: int = 2) -> DataFrame:
    """The group at rank ``n`` by frequency: ``Row`` = n, the value, ``total`` = rows in the group.

    Groups rank by their non-NULL count descending, then by value, so the NULL group ranks last. No row comes
    back when there are fewer than ``n`` groups. Only ``n`` groups reach the numbering step.
    """
    order = frequency_order(col)
    top = value_counts(df, col, rows="total").orderBy(*order).limit(n)
    numbered = top.withColumn("Row", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col("Row") == n).select("Row", col, "total")


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


# The business question over the view of cleaned records, step by step: count each reason (NULL is one), number the
# reasons, keep the two with the most rows, return the one numbered 2. So there is no row when NULL is one of the two.
BUSINESS_QUESTION_SQL = """
WITH per_reason AS (
    SELECT motivo_desligamento, count(1) AS total, count(motivo_desligamento) AS known
    FROM vw_df GROUP BY ALL
),
numbered AS (
    SELECT *, rank() OVER (ORDER BY known DESC, motivo_desligamento NULLS LAST) AS place FROM per_reason
),
largest AS (SELECT * FROM numbered ORDER BY total DESC, place LIMIT 2)
SELECT bigint(place) AS Row, motivo_desligamento, total FROM largest WHERE place = 2
"""
