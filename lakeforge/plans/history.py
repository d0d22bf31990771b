"""How records came to be what they are: every version of a record with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.corrections import clean_column_names, distinct_corrections
from lakeforge.operators.records import parse_records
from lakeforge.plans.common import raw_records, read_table
from lakeforge.plans.records import RECORD_TEXT, RECORD_VIEW
from lakeforge.workspace import run_dir


def record_versions(raw: DataFrame, files: DataFrame, corrections: DataFrame) -> DataFrame:
    """Versions of every record: ``id_vinculo``, ``valid_from``, ``valid_to`` and the published fields.

    A record has two timelines: the declarations that landed, of which the latest counts, and for each field the
    corrections submitted, of which again the latest counts. At every moment of either, the record is what publishing
    would have given then; moments that change no published field make no version. ``valid_to`` is NULL for the current
    version, and ``valid_from`` is NULL for one that came in a file the file list lacks. Corrections submitted before
    their record landed hold from its landing on; those of unknown records are ignored.

    Each timeline is first reduced to one row per record and moment, with partial results per task. One shuffle by
    record then serves all steps that follow.
    """
    landed = files.select(F.col("file_path").alias("source_file"), F.col("landed_at").alias("at"))
    declared = raw.select("id_vinculo", "source_file", "line_no", *RECORD_TEXT).join(landed, "source_file", "left")
    declared = declared.groupBy("id_vinculo", "at").agg(F.max(F.struct("line_no", *RECORD_TEXT)).alias("declared"))

    usable = distinct_corrections(corrections).join(clean_column_names(corrections, RECORD_TEXT), "column_name")
    corrected = usable.groupBy(F.col("record_id").alias("id_vinculo"), F.col("submitted_at").alias("at")).agg(*(
        F.max(F.when(F.col("column") == c, F.struct("correction_id", "new_value"))).alias(f"fix_{c}") for c in RECORD_TEXT))

    events = declared.unionByName(corrected, allowMissingColumns=True)
    fixes = [f"fix_{c}" for c in RECORD_TEXT]
    moments = events.groupBy("id_vinculo", "at").agg(*(F.max(c).alias(c) for c in ("declared", *fixes)))
    in_time = Window.partitionBy("id_vinculo").orderBy(F.asc_nulls_first("at"))
    state = moments.select("id_vinculo", "at", *(F.last(c, ignorenulls=True).over(in_time).alias(c) for c in ("declared", *fixes)))
    state = state.where("declared IS NOT NULL").select("id_vinculo", "at", *(
        F.when(F.col(f"fix_{c}").isNotNull(), F.col(f"fix_{c}.new_value")).otherwise(F.col(f"declared.{c}")).alias(c)
        for c in RECORD_TEXT))

    values = [c for c in RECORD_VIEW if c != "id_vinculo"]
    version = F.struct(*values)
    changed = parse_records(state).select("id_vinculo", "at", *values, F.lag(version).over(in_time).alias("before"))
    changed = changed.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(version))
    return changed.select("id_vinculo", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"), *values)


def record_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of all landed records, written as a table and read back."""
    out_dir = out_dir or run_dir(spark, "record_history")
    history = record_versions(raw_records(spark, tables_dir), read_table(spark, tables_dir, "landing_files"),
                              read_table(spark, tables_dir, "employment_corrections"))
    history.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(history.schema).parquet(out_dir)
