"""Structured Streaming versions of the landing jobs.

Every query keeps its progress (and any aggregation state) in a checkpoint folder, so it can be stopped at any
point and restarted with the same checkpoint without losing or repeating input:

* ``ingest_landing_stream`` watches the landing folder and appends each new file's rows to the bronze table
  through the file sink, whose commit log makes every file count exactly once;
* ``running_reason_counts`` keeps termination reason counts in the state store and republishes the whole
  (small) count table after every micro-batch, which is idempotent when a batch is replayed;
* ``merge_corrections_stream`` keeps the winning correction per (record, column spelling) in the state
  store, with no watermark, so a correction is never dropped for arriving late, and upserts winners into a
  target table.

State is kept in as many partitions as the cluster has cores: every micro-batch opens and commits each partition, which
costs the same however few rows it holds. The checkpoint keeps the number that a query first started with.

All of them use ``availableNow`` triggers by default: process what is there, in micro-batches, then stop.
Pass ``trigger={"processingTime": "1 minute"}`` to keep running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeforge.config import IngestSpec
from lakeforge.functions.names import clean_name_col
from lakeforge.operators.corrections import WINNER_COLUMNS
from lakeforge.operators.records import parse_records
from lakeforge.plans.ingest import clean_and_convert

AVAILABLE_NOW = {"availableNow": True}


def ingest_landing_stream(
    spark: SparkSession,
    spec: IngestSpec,
    schema: T.StructType,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every new landing file to the bronze table, partitioned by (ano, uf), exactly once per file.

    A micro-batch takes all files that wait, so the whole cluster works on it, unless ``max_files_per_trigger`` says
    otherwise.
    """
    reader = spark.readStream.schema(schema).options(**spec.dialect.reader_options())
    if spec.file_glob:
        reader = reader.option("pathGlobFilter", spec.file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scan = reader.csv(spec.landing_dir)
    bronze = clean_and_convert(scan.withColumn("__src", F.col("_metadata.file_path")), spec)
    return (
        bronze.writeStream.format(spec.fmt)
        .partitionBy(*spec.partition_by)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(spec.table_dir)
    )


def _start_with_state(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state has one partition per core of the cluster.

    A query copies the session's settings when it starts, so the session has its own number back afterwards.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def reason_counts(records: DataFrame) -> DataFrame:
    """Rows and non-NULL reasons per termination reason (the streaming aggregation)."""
    return records.groupBy("motivo_desligamento").agg(
        F.count(F.lit(1)).alias("rows"), F.count("motivo_desligamento").alias("non_null")
    )


def running_reason_counts(
    raw_stream: DataFrame, checkpoint: str, target: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep reason counts in checkpointed state and republish them to ``target`` after every micro-batch."""
    counts = reason_counts(parse_records(raw_stream.select("motivo_desligamento")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    return _start_with_state(writer, counts.sparkSession)


def merge_corrections_stream(
    corrections_stream: DataFrame, record_columns, checkpoint: str, target: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stream corrections in any order into ``target``: state keeps the winner, each batch upserts the changes.

    The state holds the winner per (record_id, raw column spelling): ``max`` over (submitted_at,
    correction_id) is associative, so winners of different spellings of one field combine into the same
    final winner on read. Each micro-batch cleans its column names in Arrow batches and writes the changed
    winners under ``batch=<id>``, rewritten whole if the batch is replayed;
    ``read_merged_corrections`` keeps the best row per (record_id, column).
    """
    best = F.max(F.struct("submitted_at", "correction_id", "new_value")).alias("w")
    winners = corrections_stream.groupBy("record_id", "column_name").agg(best)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumn("column", clean_name_col("column_name"))
        rows = named.where(F.col("column").isin(list(record_columns))).select(
            "record_id", "column", "w.correction_id", "w.new_value", "w.submitted_at"
        )
        rows.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    return _start_with_state(writer, winners.sparkSession)


def read_merged_corrections(spark: SparkSession, target: str) -> DataFrame:
    """The current winner per (record_id, column) in a target written by ``merge_corrections_stream``."""
    rows = spark.read.parquet(target)
    best = F.max(F.struct("submitted_at", "correction_id", "new_value")).alias("w")
    return rows.groupBy("record_id", "column").agg(best).select(
        "record_id", "column", "w.correction_id", "w.new_value", "w.submitted_at"
    ).select(*WINNER_COLUMNS)


def compact_merged_corrections(spark: SparkSession, target: str, snapshot_dir: str) -> DataFrame:
    """Resolve the per-batch winners of ``target`` into one snapshot table (one row per record and field).

    Readers can then scan the snapshot instead of every batch folder; the stream keeps appending batches to
    ``target`` and the snapshot is rebuilt on a schedule.
    """
    read_merged_corrections(spark, target).write.mode("overwrite").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)
