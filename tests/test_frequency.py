"""Frequency ranking on small frames built by the test, including NULL groups and ties."""

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.frequency import (
    BUSINESS_QUESTION_SQL,
    global_row_number,
    nth_most_frequent,
    query_view,
    row_count,
    value_counts,
)


def frame(spark, spec):
    values = [v for v, n in spec for _ in range(n)]
    return spark.createDataFrame([(v,) for v in values], "motivo_desligamento int")


def test_row_count_includes_nulls_and_repeats(spark):
    assert row_count(frame(spark, [(0, 5), (None, 2)])) == 7 and row_count(frame(spark, []).limit(0)) == 0


CASES = [
    ([(0, 5), (11, 3), (12, 2)], (2, 11, 3), (2, 11, 3)),
    ([(0, 5), (11, 3), (None, 1)], (2, 11, 3), (2, 11, 3)),
    ([(0, 5), (None, 4), (11, 3)], (2, 11, 3), None),
    ([(0, 5), (None, 4)], (2, None, 4), (2, None, 4)),
    ([(0, 5), (11, 3), (12, 3)], (2, 11, 3), (2, 11, 3)),
    ([(0, 5)], None, None),
]


@pytest.mark.parametrize("spec,ours,sql", CASES)
def test_second_most_frequent(spark, spec, ours, sql):
    df = frame(spark, spec)
    got = [tuple(r) for r in nth_most_frequent(df, "motivo_desligamento", 2).collect()]
    assert got == ([ours] if ours else [])
    got_sql = [tuple(r) for r in query_view(spark, df, "vw_df", BUSINESS_QUESTION_SQL).collect()]
    assert got_sql == ([sql] if sql else [])


def test_empty_input(spark):
    df = spark.createDataFrame([], "motivo_desligamento int")
    assert nth_most_frequent(df, "motivo_desligamento", 2).collect() == []


def test_value_counts_keeps_null_group(spark):
    df = frame(spark, [(1, 2), (None, 3)])
    got = {tuple(r) for r in value_counts(df, "motivo_desligamento").collect()}
    assert got == {(1, 2, 2), (None, 3, 0)}


def test_global_row_number_matches_a_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    numbered = global_row_number(df, [F.col("k").desc()], "pos").select("k", "pos").collect()
    assert sorted((r.pos, r.k) for r in numbered) == [(i + 1, 4999 - i) for i in range(5000)]
