"""Document fingerprints by consistent weighted sampling.

A text is a bag of terms (runs of two words), each weighted by how often it occurs. For every term and sample, two
gamma-distributed numbers and a uniform one are derived from the term's hash; they turn the term's weight into an
exponentially distributed race time, and the fastest term with its quantised weight is the sample. Two texts then
agree in a sample with a chance equal to their generalised Jaccard similarity: the sum of the smaller weights over
the sum of the larger ones. A fingerprint is 64 such samples of 16 bits each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import arrays

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLES, TERM_WORDS = 64, 2
#: Terms handled at once, so that all intermediate numbers stay in a core's cache.
_TERMS = 8192

_draws: list[np.ndarray] = []


def _gamma_quantiles(bits: int) -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2 at 2**bits evenly spaced chances, by Newton's method on
    1 - (1 + x) exp(-x)."""
    chance = (np.arange(1 << bits) + 0.5) / (1 << bits)
    x = np.sqrt(2 * chance) + chance
    for _ in range(60):
        x = np.maximum(x - (1 - (1 + x) * np.exp(-x) - chance) / (x * np.exp(-x)), x / 4)
    return x


def _draw_tables() -> list[np.ndarray]:
    """By 16 bits of a term's hash: the logarithm of one gamma-distributed number; the other gamma-distributed number
    and the uniform one (10 and 6 bits). And an odd factor per sample, which gives each sample a hash of its own."""
    if not _draws:
        r = np.repeat(_gamma_quantiles(10), 64)
        b = np.tile((np.arange(64) + 0.5) / 64, 1024)
        factors = np.random.default_rng(29).integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        _draws.extend([np.log(_gamma_quantiles(16)).astype(np.float32), r.astype(np.float32), b.astype(np.float32), factors])
    return _draws


def weighted_samples(terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``SAMPLES`` 16-bit samples per weighted set, one row each; every set must have a term.

    A sample is never 0. ``terms`` are well-mixed 64-bit hashes, distinct within a set.
    """
    race, spread, shift, factors = _draw_tables()
    early = race + np.float32(96)  # positive numbers keep their order as bits
    light = spread * (np.float32(1) - shift)  # a weight of 1 is in step 0
    best = np.full((len(offsets) - 1, SAMPLES), np.iinfo(np.uint64).max, np.uint64)
    logs = np.log(weights).astype(np.float32)
    for left in range(0, len(terms), _TERMS):
        right = min(left + _TERMS, len(terms))
        low, high = np.searchsorted(offsets, left, "right") - 1, np.searchsorted(offsets, right, "left")
        starts = np.maximum(offsets[low:high], left) - left
        part, log = terms[left:right], logs[left:right]
        heavy = np.flatnonzero(log)
        heavy_log = log[heavy]
        for k in range(SAMPLES):
            code = part * factors[k]
            first = (code >> np.uint64(48)).view(np.int64)
            second = ((code >> np.uint64(32)) & np.uint64(0xFFFF)).view(np.int64)
            time = early[first] - light[second]
            if len(heavy):
                c, r, b = early[first[heavy]], spread[second[heavy]], shift[second[heavy]]
                step = np.floor(heavy_log / r + b)
                time[heavy] = c - r * (step - b + np.float32(1))
                code[heavy] ^= (step.astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
            code.view(np.uint32)[1::2] = time.view(np.uint32)  # the upper half: the fastest term has the least code
            best[low:high, k] = np.minimum(best[low:high, k], np.minimum.reduceat(code, starts))
    codes = arrays.mix((best & np.uint64(0xFFFFFFFF)) + np.uint64(1)) >> np.uint64(48)
    return np.maximum(codes, np.uint64(1)).astype(np.uint16)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of samples per text; a text without words has zeros only."""
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for start, stop in arrays.chunks(texts):
        found = arrays.words(texts[start:stop])
        values, offsets = arrays.shingles(found.hashes, found.offsets, TERM_WORDS)
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            continue
        terms, weights = [], []
        for i in full.tolist():
            own = np.sort(values[offsets[i] : offsets[i + 1]])
            firsts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            terms.append(own[firsts])
            weights.append(np.diff(firsts, append=len(own)))
        ends = np.concatenate([[0], np.cumsum([len(t) for t in terms])])
        out[start + full] = weighted_samples(np.concatenate(terms), np.concatenate(weights), ends)
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated generalised Jaccard similarity of fingerprints, row by row: the share of equal samples."""
    return (left == right).mean(axis=1)


def _fingerprint_text(samples: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in samples.astype("<u2")], pa.string())


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (256 hexadecimal digits) of ``text``; a column of that name is replaced.
    Null, empty and blank texts have a fingerprint of zeros. Equal texts have equal fingerprints."""
    docs = docs.drop("fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _fingerprint_text(fingerprints(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(run, docs.select("*", F.lit("").cast("string").alias("fingerprint")).schema)


def followed_by_next(docs: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id``, ``text`` and ``borrowed``, dealt so that in every task each row that is not ``borrowed``
    is followed by the row that comes next in the order of all ``doc_id`` (after the last comes the first).

    Buckets are ranges of ids; each also borrows the first row of the bucket after it. Rows without ``doc_id`` come
    last; these, and rows that share an id, are ordered by a hash of their texts.
    """
    spark = docs.sparkSession
    size = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).withColumn("__id", F.col("doc_id").cast("double"))
    cuts = sorted(set(rows.approxQuantile("__id", [i / size for i in range(1, size)], 0.2 / size)))
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="__id", outputCol="__range", handleInvalid="keep").transform(rows)
    late = F.lit(len(splits)) + F.floor((F.col("tie") / 2.0**64 + 0.5) * size)
    rows = rows.select(F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("__range")), late).cast("int").alias("bucket"),
                       "doc_id", "tie", "text")
    firsts = rows.groupBy("bucket").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "tie")).alias("f"))
    firsts = sorted((r.bucket, r.f.doc_id, r.f.tie) for r in firsts.collect())  # a row per bucket
    before = [(firsts[i - 1][0], *first) for i, first in enumerate(firsts)]
    before = spark.createDataFrame(before, "into int, bucket int, doc_id long, tie long")
    borrowed = (
        rows.alias("r").join(F.broadcast(before.alias("f")), (F.col("r.bucket") == F.col("f.bucket"))
                             & F.col("r.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("r.tie") == F.col("f.tie")))
        .select(F.col("into").alias("bucket"), "r.doc_id", "r.tie", "r.text").dropDuplicates(["bucket"])
        .withColumn("borrowed", F.lit(True))
    )
    return (
        rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "borrowed", F.col("doc_id").asc_nulls_last(), "tie")
        .drop("tie")
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row next to the one that follows it; the last row of a batch waits for the next batch."""
    waiting = None
    for batch in batches:
        for start, stop in arrays.chunks(batch.column("text")):
            table = batch.slice(start, stop - start)
            ids, texts = table.column("doc_id").to_pylist(), table.column("text").to_pylist()
            borrowed, prints = table.column("borrowed").to_pylist(), fingerprints(table.column("text"))
            if waiting is not None:
                ids, texts, borrowed = [waiting[0], *ids], [waiting[1], *texts], [waiting[2], *borrowed]
                prints = np.concatenate([waiting[3], prints])
            waiting = ids[-1], texts[-1], borrowed[-1], prints[-1:]
            own = [i for i in range(len(ids) - 1) if not borrowed[i]]
            edited = []
            for i in own:
                cut = len(texts[i]) // 4
                edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
            edited_prints, following = fingerprints(pa.array(edited, pa.string())), np.array(own, np.int64) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
                 pa.array([sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                 _fingerprint_text(prints[own]), _fingerprint_text(edited_prints),
                 pa.array(likeness(prints[own], edited_prints)), pa.array(likeness(prints[own], prints[following]))],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited copy from another text, for every row of ``docs``.

    The edited copy of a text ends in the beginning of the next text (by ``doc_id``; after the last comes the first)
    instead of its own last quarter. Returns ``doc_id``, ``n_chars``, the edited text's ``edited_sha256``, both
    fingerprints, and the likeness of the text's fingerprint to that of its edited copy (``near_edited``) and of the
    next text (``near_next``). Null texts count as empty; texts without words are like each other only. Other columns
    are ignored, and an empty table gives an empty result.
    """
    return followed_by_next(docs).mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                   " near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited copies."""
    return edit_resistance(spark.read.parquet(f"{tables_dir}/documents.parquet"))
