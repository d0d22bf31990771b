"""Streaming jobs on small inputs the test writes in several arrivals, restarting the stream in between.

All rows are made up for the test; some corrections arrive twice and out of order.
"""

import datetime as dt
import os
from lakeforge.streaming.jobs import (
    compact_merged_corrections,
    merge_corrections_stream,
    read_merged_corrections,
    running_reason_counts,
)
from test_landing import  write

RAW_SCHEMA = "id_vinculo bigint, motivo_desligamento string, source_file string, line_no bigint"
CORRECTION_SCHEMA = (
    "correction_id bigint, record_id bigint, column_name string, new_value string, submitted_at timestamp, "
    "channel string"
)


def test_running_counts_survive_restarts(spark, scratch):
    watched, target, checkpoint = (os.path.join(scratch, d) for d in ("in", "counts", "ck"))
    arrivals = [
        [(1, "0", "f", 2), (2, "11", "f", 3), (3, None, "f", 4)],
        [(4, "11", "g", 2), (5, "abc", "g", 3)],
        [(6, "0", "h", 2)],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, RAW_SCHEMA).write.mode("append").parquet(watched)
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(watched)
        running_reason_counts(stream, checkpoint, target).awaitTermination()
    got = {(r.motivo_desligamento, r.rows, r.non_null) for r in spark.read.parquet(target).collect()}
    assert got == {(0, 2, 2), (11, 2, 2), (None, 2, 0)}


def test_state_has_one_partition_per_core(spark, scratch):
    watched, counts, winners = (os.path.join(scratch, d) for d in ("in", "counts", "winners"))
    spark.createDataFrame([(1, 10, "Motivo Desligamento", "21", dt.datetime(2021, 6, 1), "portal")], CORRECTION_SCHEMA).write.parquet(watched)
    stream = spark.readStream.schema(CORRECTION_SCHEMA).parquet(watched)
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", cores + 5)
    try:
        merge_corrections_stream(stream, ["motivo_desligamento"], winners + "-ck", winners).awaitTermination()
        running_reason_counts(stream.withColumnRenamed("new_value", "motivo_desligamento"), counts + "-ck", counts).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in (winners, counts):
        assert len([d for d in os.listdir(f"{name}-ck/state/0") if d.isdigit()]) == cores


def test_corrections_stream_keeps_the_latest_whatever_the_order(spark, scratch):
    watched, target, checkpoint = (os.path.join(scratch, d) for d in ("in", "winners", "ck"))
    t = dt.datetime(2021, 6, 1)
    late = [(3, 10, "Motivo Desligamento", "21", t + dt.timedelta(days=30), "portal")]
    early = [
        (1, 10, "MOTIVO DESLIGAMENTO ", "11", t, "arquivo"),
        (2, 10, "Motivo Desligamento", None, t + dt.timedelta(days=30), "portal"),
        (4, 11, "Município", "350010", t, "portal"),
        (5, 11, "Not A Column", "x", t, "portal"),
    ]
    for rows in (late, early, late):
        spark.createDataFrame(rows, CORRECTION_SCHEMA).write.mode("append").parquet(watched)
        stream = spark.readStream.schema(CORRECTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(watched)
        merge_corrections_stream(stream, ["motivo_desligamento", "municipio"], checkpoint, target).awaitTermination()
    got = {(r.record_id, r.column): (r.correction_id, r.new_value) for r in read_merged_corrections(spark, target).collect()}
    assert got == {(10, "motivo_desligamento"): (3, "21"), (11, "municipio"): (4, "350010")}
    snapshot = compact_merged_corrections(spark, target, os.path.join(scratch, "snapshot"))
    assert {(r.record_id, r.column): (r.correction_id, r.new_value) for r in snapshot.collect()} == got
