"""Near-duplicate documents by b-bit MinHash.

Documents are sets of distinct word shingles. 128 minima per set give 25 band keys, which propose candidates, and
the low two bits of every minimum, packed into 32 bytes, which estimate their similarity by counting equal pairs of
bits (corrected for chance matches). Whatever passes the estimate is confirmed on the full sets. At the threshold
of 0.8, 1 pair in 20,000 shares no band, and the estimate's margin is over four standard deviations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import arrays
from lakeforge.llm.links import link_candidates, texts_of
from lakeforge.llm.tables import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BANDS, ROWS, MINIMA = 25, 5, 128
#: Least estimated similarity worth an exact comparison, for a true similarity of 0.8 or more.
LEAST_ESTIMATE = 0.58

_SIGNED = "doc_id long, n_shingles long, digest binary, low0 long, low1 long, low2 long, low3 long, bands array<long>"


def _pack_low_bits(minima: np.ndarray) -> np.ndarray:
    """The low two bits of 128 minima as four signed 64-bit numbers per row."""
    pairs = (minima & np.uint32(3)).astype(np.uint64).reshape(len(minima), 4, 32)
    return np.bitwise_or.reduce(pairs << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=2).view(np.int64)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for start, stop in arrays.chunks(texts):
                found = arrays.words(texts[start:stop])
                values, offsets = arrays.shingles(found.hashes, found.offsets, size)
                sets = [arrays.distinct(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                counts = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(counts)
                minima = np.zeros((len(sets), MINIMA), dtype=np.uint32)
                if len(full):
                    ends = np.concatenate([[0], np.cumsum(counts[full])])
                    minima[full] = arrays.minhash(np.concatenate([sets[i] for i in full]), ends, MINIMA)
                low = _pack_low_bits(minima)
                digests = [arrays.hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [ids[start:stop], pa.array(counts), pa.array(digests, pa.binary()),
                     *(pa.array(low[:, i]) for i in range(4)),
                     arrays.list_column(arrays.band_keys(minima, BANDS, ROWS))],
                    names=["doc_id", "n_shingles", "digest", "low0", "low1", "low2", "low3", "bands"],
                )

    return run


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity estimate of two packed signatures: the share of equal 2-bit minima beyond chance (1 in 4)."""
    equal = F.lit(0)
    for i in range(4):
        differ = F.col(f"{left}.low{i}").bitwiseXOR(F.col(f"{right}.low{i}"))
        either = differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555))
        equal = equal + F.lit(32) - F.bit_count(either)
    return (equal / MINIMA - 0.25) / 0.75


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable over links) and
    ``kept`` (whether it is that document).

    Two documents are linked if their sets of distinct ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100. A text with fewer words is one shingle. A null, empty or blank text has no shingle
    and is linked with nothing, and so is a row without ``doc_id``, which is kept. Rows that repeat a ``doc_id`` are
    returned as often. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = saved(docs.mapInArrow(_sign(shingle_words), _SIGNED), "near-signatures")
    some = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(some.groupBy("digest").agg(F.min("doc_id").alias("node")), "near-classes")
    lows = [f"low{i}" for i in range(4)]
    distinct = some.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    keyed = distinct.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))
    signatures = distinct.select(F.col("doc_id").alias("node"), *lows)

    def sets(texts: pa.Array):
        found = arrays.words(texts)
        return arrays.shingles(found.hashes, found.offsets, shingle_words)

    def likely(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(signatures.alias("l"), F.col("a") == F.col("l.node"))
            .join(signatures.alias("r"), F.col("b") == F.col("r.node"))
            .where(estimated_similarity("l", "r") >= LEAST_ESTIMATE - (80 - percent) / 100)
            .select("a", "b")
        )

    def texts(nodes: DataFrame) -> DataFrame:
        return texts_of(nodes, docs.select(F.col("doc_id").alias("node"), "text"), "near-nodes")

    joined = link_candidates(keyed, texts, sets, percent, "near-links", likely)
    component = F.coalesce("component", "node", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(joined, "node", "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("n_shingles") > 0, component).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates (5-word shingles, similarity 0.8): of each group the row with the smallest
    ``doc_id`` stays. Rows are compared by their texts alone, also without ``doc_id`` or with one that another row has."""
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "near-rows")
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    kept = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(first).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents`` by 2-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
