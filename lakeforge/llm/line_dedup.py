"""Repeated lines, also slightly altered ones, across all documents.

Lines are sets of 3-character shingles, so that one altered character leaves short lines similar. Two long lines of one
language have most of these in common whatever they say, so long lines are sets of 8-character shingles. MinHash bands
tuned for recall propose candidates, exact set comparison confirms them, and of each connected group one line stays: the
first, by document and line number.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import arrays
from lakeforge.llm.links import connected_components, link_members, shared_buckets
from lakeforge.llm.tables import broadcast_if_small, saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shingle size, bands and minima per band of short and of long lines. A pair at the threshold of 0.8 is missed 1 time in
#: 80 and 1 time in 70. Short lines share more shingles by chance, so their bands are narrower.
SHORT, LONG = (3, 24, 8), (8, 8, 4)
#: Lines with more different 8-character shingles than the first count as long, up to the second as short. Lines in
#: between are both: similar sets differ in size by a fifth at most, so every similar pair is compared.
LEAST_LONG, MOST_SHORT = 200, 250


def _line_sets(marked: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of lines that begin with a mark: ``L`` for long ones, ``S`` for short ones."""
    long = pc.starts_with(marked, "L").to_numpy(zero_copy_only=False)
    characters = arrays.characters(pc.utf8_slice_codeunits(marked, 1))
    small, small_ends = arrays.shingles(*characters, SHORT[0])
    if not long.any():
        return small, small_ends
    large, large_ends = arrays.shingles(*characters, LONG[0])
    begins = np.where(long, len(small) + large_ends[:-1], small_ends[:-1])
    counts = np.where(long, np.diff(large_ends), np.diff(small_ends))
    ends = np.concatenate([[0], np.cumsum(counts)])
    return np.concatenate([small, large])[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])], ends


def _signed(lines: pa.Array, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and nodes of some lines, first as short, then as long ones. A line's node is even where it counts as short
    and odd where it counts as long."""
    counts = pc.utf8_length(lines).to_numpy() - LONG[0] + 1
    large = np.flatnonzero(counts > LEAST_LONG)
    values, ends = arrays.shingles(*arrays.characters(lines.take(pa.array(large))), LONG[0])
    # Different shingles, counted by the bits they mark; where these leave it open, one by one.
    marks = np.zeros((len(large), 2048), bool)
    marks[np.repeat(np.arange(len(large)), np.diff(ends)), (values & np.uint64(2047)).astype(np.int64)] = True
    different = marks.sum(axis=1)
    for i in np.flatnonzero(different <= MOST_SHORT):
        different[i] = len(arrays.distinct(values[ends[i] : ends[i + 1]]))
    counts[large] = different
    short, long = np.flatnonzero(counts <= MOST_SHORT), different > LEAST_LONG
    small = arrays.shingles(*arrays.characters(lines.take(pa.array(short))), SHORT[0])
    inside = np.repeat(long, np.diff(ends))
    big = values[inside], np.concatenate([[0], np.cumsum(np.diff(ends)[long])])
    for sets, own, (_, bands, rows) in ((small, nodes[short], SHORT), (big, nodes[large[long]] + 1, LONG)):
        keys = arrays.band_keys(arrays.minhash(*sets, bands * rows), bands, rows)
        yield keys.reshape(-1), np.repeat(own, bands)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Non-blank lines of some texts, trimmed: text index, line number from 0, text and digest (an even number)."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    of = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    number = np.arange(len(of)) - np.searchsorted(of, of)
    lines = pc.utf8_trim_whitespace(pc.list_flatten(split))
    full = pc.greater(pc.binary_length(lines), 0)
    keep = full.to_numpy(zero_copy_only=False)
    lines = lines.filter(full)
    data, offsets = arrays.utf8(lines)
    data, ends = data.tobytes(), offsets.tolist()
    nodes = np.fromiter((arrays.digest64(data[a:b]) for a, b in zip(ends[:-1], ends[1:])), np.int64, len(lines))
    return of[keep], number[keep], lines, nodes & ~1


def _sign(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start, stop in arrays.chunks(batch.column("text")):
        _, _, lines, nodes = _lines(batch.column("text")[start:stop])
        nodes, at = np.unique(nodes, return_index=True)
        yield from _signed(lines.take(pa.array(at)), nodes)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in arrays.chunks(batch.column("text")):
            of, number, _, nodes = _lines(batch.column("text")[start:stop])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[start:stop].take(pa.array(of)), pa.array(number.astype(np.int32)), pa.array(nodes)],
                names=["doc_id", "line", "node"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in arrays.chunks(batch.column("text")):
            _, _, lines, nodes = _lines(batch.column("text")[start:stop])
            nodes, at = np.unique(nodes, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), lines.take(pa.array(at))], names=["line", "text"])


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to remove, as ``doc_id`` and ``lines`` (their numbers from 0, sorted).

    Two lines repeat each other if their sets of 3-character shingles (trimmed text; 8-character ones for lines of more
    than about 200 characters) have a Jaccard similarity of at least ``percent`` / 100; a shorter line is one shingle.
    At 80, one altered character is tolerated in lines of 29 characters or more. Of each group of lines linked this way, also within one
    document, only the first by ``doc_id`` and line number stays. Blank lines, null texts and rows without
    ``doc_id`` take no part; rows that repeat a ``doc_id`` count as one document.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = saved(docs.mapInArrow(_number, "doc_id long, line int, node long"), "line-numbers")

    def texts(nodes: DataFrame) -> DataFrame:
        wanted = saved(nodes.distinct().withColumn("line", F.col("node") - F.pmod("node", F.lit(2))), "line-nodes")
        mark = F.when(F.col("node") == F.col("line"), "S").otherwise("L")
        found = docs.mapInArrow(_texts, "line long, text string").join(broadcast_if_small(wanted, 16), "line")
        return found.dropDuplicates(["node"]).select("node", F.concat(mark, "text").alias("text"))

    linked = link_members(shared_buckets(docs, _sign, "line-buckets"), texts, _line_sets, percent, "line-links")
    even = [(F.col(c) - F.pmod(F.col(c), F.lit(2))).alias(to) for c, to in (("node", "a"), ("component", "b"))]
    joined = connected_components(linked.select(*even), "line-groups-linked")
    placed = lines.select("doc_id", "line", "node").join(broadcast_if_small(joined, 24), "node", "left").select(
        F.struct("doc_id", "line").alias("at"), F.coalesce("component", "node").alias("component"))
    groups = placed.groupBy("component").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    repeated = saved(groups.where("first < last").drop("last"), "line-groups")
    extra = placed.join(broadcast_if_small(repeated, 32), "component").where("at <> first")
    return extra.groupBy("at.doc_id").agg(F.sort_array(F.collect_set("at.line")).alias("lines"))


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text`` (see ``repeated_lines``), plus ``removed_lines``, their
    numbers from 0; a column of that name in ``docs`` is replaced. All rows stay, a text that had only repeated lines as an
    empty one; null texts stay null."""
    extra = saved(repeated_lines(docs, percent), "line-removals").select(
        F.col("doc_id").alias("__doc"), F.col("lines").alias("__lines"))
    rest = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__lines", i))
    return docs.join(extra, docs["doc_id"] == F.col("__doc"), "left").select(
        *[F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text")
          if c == "text" else docs[c] for c in docs.columns if c != "removed_lines"],
        F.coalesce("__lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents``: what its text keeps, and the line numbers taken out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_lines(docs).select("doc_id", "text", "removed_lines")
