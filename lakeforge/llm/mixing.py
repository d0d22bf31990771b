"""Mixing sources to target weights, measured in words.

Within each source documents get a hash-random order; running totals of their sizes then say where the source's
budget ends, so every source is cut exactly there. A source whose budget exceeds its size is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.tables import running_totals, saved

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MOST_EPOCHS = 3


def target_sizes(sizes: dict[str | None, int], weights: Sequence[float], most_epochs: int) -> dict[str | None, float]:
    """Each source's share of all words by its weight, capped at ``most_epochs`` times its size; what a cap takes
    away is shared again among the others by weight, until none is above its cap."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: [ord(c) for c in n]) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, free, targets = float(sum(sizes.values())), set(names), {}
    while free:
        unit = left / sum(weight[n] for n in free)
        capped = [n for n in names if n in free and weight[n] * unit > most_epochs * sizes[n]]
        if not capped:
            return targets | {n: weight[n] * unit for n in free}
        for name in capped:
            targets[name] = float(most_epochs * sizes[name])
            left -= targets[name]
            free.remove(name)
    return targets


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
            seed: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """Per document: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its source's words in the mix), ``taken``
    (words the mix takes from it, repeats counted) and ``source``.

    The words taken from a source add up to its target, rounded; the document at the cut is taken in part. Null
    texts have size 0; a null source is a source of its own, last in order. Repeated rows count as often as they
    occur. The order is a hash of ``doc_id`` (of the text where it is null) and ``seed``, so reruns
    agree. The columns ``keep`` are returned as well. An empty table gives an empty result.
    The per-source totals (one row per source name) are the only data that reaches the driver.
    """
    sized = saved(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
            F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(
                F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed))).alias("order"),
            *keep,
        ),
        "mix-sizes",
    )
    sizes = {row.source: row.size for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_sizes(sizes, weights, most_epochs)
    schema = T.StructType().add("name", "string").add("group", "long").add("source_size", "long").add("target", "double")
    rows = [(name, i, sizes[name], targets[name]) for i, name in enumerate(targets)]
    plan = F.broadcast(docs.sparkSession.createDataFrame(rows, schema))  # one row per source
    keyed = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
    )
    placed = running_totals(keyed, "group", ["order", "doc_id", "size"], "size", "reached", "mix-order")
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("reached") - F.col("size"))))
    return placed.select(
        "doc_id", "size", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken"), "source",
        *keep,
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it. A document at a cut counts whole if at
    least half of it is taken. Every row counts by itself, also without ``doc_id`` or with one that another row has;
    texts without words are left out."""
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "mix-rows")
    times = mixture(rows, keep=["__row"]).where("size > 0").select(
        "__row", F.floor(F.col("taken") / F.col("size") + F.lit(0.5)).cast("int").alias("__times")
    ).where("__times > 0")
    return rows.join(times, "__row").withColumn(
        "__times", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*docs.columns)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the mix takes of every row of ``documents``."""
    return mixture(spark.read.parquet(f"{tables_dir}/documents.parquet"))
