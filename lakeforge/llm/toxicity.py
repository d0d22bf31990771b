"""Toxicity of texts and of their sentences, learned from document labels alone.

A text is a bag of sentences, and it is toxic if any sentence is: the sentences' chances are combined by noisy-or,
and the sentence model (logistic regression on words and word beginnings) is fitted through that combination. So
labels of whole documents are enough to say which sentences offend.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import arrays
from lakeforge.llm.tables import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Hashed features: each word, and its first 4, 5 and 6 bytes.
FEATURES, BEGINNINGS = 1 << 18, (4, 5, 6)
#: Labelled documents to learn from at most (on average), and tasks that share them in each step of the training.
SAMPLE, SLICES = 24_000, 16

_BREAKS = np.zeros(256, bool)
_BREAKS[[10, 33, 46, 63]] = True  # line feed ! . ?


@dataclass
class ToxicityModel:
    """Weight per hashed feature of a sentence, and the sentence's bias."""

    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[arrays.Words, np.ndarray, np.ndarray]:
    """Words, their features (one row per word) and the index of each word's sentence among all sentences."""
    found = arrays.words(texts)
    columns = [found.hashes, *(found.prefix_hashes(n) for n in BEGINNINGS)]
    features = np.stack([(h >> np.uint64(64 - 18)).astype(np.int32) for h in columns], axis=1)
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[found.data])])[found.starts]
    new = np.diff(breaks, prepend=-1) != 0
    new[found.offsets[:-1][np.diff(found.offsets) > 0]] = True
    return found, features, np.cumsum(new) - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for start, stop in arrays.chunks(batch.column("text")):
            found, features, _ = _features(batch.column("text")[start:stop])
            of = np.repeat(np.arange(stop - start), np.diff(found.offsets))
            once = np.unique(of[:, None] * FEATURES + features)
            labels = toxic[start:stop][once // FEATURES]
            for label in (0, 1):
                totals[label] += np.bincount(once[labels == label] % FEATURES, minlength=FEATURES)
    some = np.flatnonzero(totals.sum(axis=0))
    for i in range(0, len(some), 10_000):
        part = some[i : i + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(totals[0, part]), pa.array(totals[1, part])],
                                         names=["feature", "clean", "toxic"])


def _bags(chosen: np.ndarray):
    """Per document: its sentences without (``plain``) and with chosen features (``marked``), and those features as
    pairs of a marked sentence's number and a slot."""
    slots = np.full(FEATURES, -1, np.int32)
    slots[chosen] = np.arange(len(chosen))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in arrays.chunks(batch.column("text")):
                found, features, sentence = _features(batch.column("text")[start:stop])
                size = stop - start
                of = np.repeat(np.arange(size), np.diff(found.offsets))
                total = np.bincount(of[np.flatnonzero(np.diff(sentence, prepend=-1))], minlength=size)
                rows, columns = np.nonzero(slots[features] >= 0)
                new = np.diff(sentence[rows], prepend=-1) != 0
                marked = np.bincount(of[rows[new]], minlength=size)
                number = np.cumsum(new) - 1 - (np.cumsum(marked) - marked)[of[rows]]
                ends = np.searchsorted(of[rows], np.arange(size + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                         for values in (number, slots[features[rows, columns]])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic")[start:stop], pa.array(total - marked), pa.array(marked), *lists],
                    names=["toxic", "plain", "marked", "sentence", "slot"])

    return run


def _slope(theta: np.ndarray):
    """The slope of the documents' summed loss at weights and bias ``theta``: one row per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(theta))
        for batch in batches:
            labels, plain, marked = (batch.column(c).to_numpy() for c in ("toxic", "plain", "marked"))
            lengths, sentence, slots = (f(batch.column(c)).to_numpy() for f, c in (
                (pc.list_value_length, "slot"), (pc.list_flatten, "sentence"), (pc.list_flatten, "slot")))
            of = np.repeat(np.cumsum(marked) - marked, lengths) + sentence
            docs = np.repeat(np.arange(len(labels)), marked)
            scores = np.bincount(of, theta[slots], minlength=len(docs)) + theta[-1]
            chance, base = np.exp(-np.logaddexp(0, -scores)), np.exp(-np.logaddexp(0, -theta[-1]))
            # log of the chance that no sentence offends
            quiet = -np.logaddexp(0, theta[-1]) * plain - np.bincount(docs, np.logaddexp(0, scores), minlength=len(labels))
            toxic = np.maximum(-np.expm1(quiet), 1e-12)
            pull = np.where(labels == 1, -np.exp(quiet) / toxic, 1.0)
            per_sentence = pull[docs] * chance
            total[:-1] += np.bincount(slots, per_sentence[of], minlength=len(theta) - 1)
            total[-1] += per_sentence.sum() + (pull * plain).sum() * base
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["slope"])

    return run


def _minimise(slope_at: Callable[[np.ndarray], np.ndarray], theta: np.ndarray, steps: int = 100) -> np.ndarray:
    """The Adam method: every weight has its own pace, which suits words of very different frequency."""
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        slope = slope_at(theta)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return theta


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most about ``sample`` labelled documents are used, chosen by a hash of ``doc_id``. Labels that are null, and
    documents without text, are left out. Without any toxic or any clean document the model scores everything 0.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    total = labels.count()
    share = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample / max(total, 1)))
    marked = F.broadcast(labels.where(share))  # at most about ``sample`` rows
    texts = saved(docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
                  .join(marked, "doc_id").select("text", "toxic"), "toxicity-sample")
    sizes = {row.toxic: row.n for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(FEATURES, np.float32), -30.0)
    # Features that are clearly more common among toxic documents; nothing a clean sentence says excuses a toxic one.
    counts = texts.mapInArrow(_count, "feature long, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    p, q = F.col("toxic") / sizes[1], F.col("clean") / sizes[0]
    both = (F.col("toxic") + F.col("clean")) / sum(sizes.values())
    apart = (p - q) / F.sqrt(both * (1 - both) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12)
    chosen = counts.where(apart > 4).select("feature").orderBy("feature").toPandas()["feature"].to_numpy()
    if not len(chosen):
        return ToxicityModel(np.zeros(FEATURES, np.float32), float(np.log(sizes[1] / sizes[0])))
    bags = saved(texts.mapInArrow(_bags(chosen), "toxic int, plain long, marked long, sentence array<int>, slot array<int>"),
                 "toxicity-features").coalesce(SLICES)

    def slope_at(theta: np.ndarray) -> np.ndarray:  # only weights and slopes travel, never features
        found = sum(np.array(row.slope) for row in bags.mapInArrow(_slope(theta), "slope array<double>").collect())
        return found / sum(sizes.values()) + 1e-5 * np.append(theta[:-1], 0)

    theta = _minimise(slope_at, np.append(np.ones(len(chosen)), -6.0))
    weights, bias = theta[:-1], float(theta[-1])
    full = np.zeros(FEATURES, np.float32)
    full[chosen] = weights
    return ToxicityModel(full, bias)


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in arrays.chunks(batch.column("text")):
                found, features, sentence = _features(batch.column("text")[start:stop])
                size = stop - start
                scores, worst = np.zeros(size), np.full(size, None, object)
                if len(sentence):
                    raw = np.bincount(sentence, model.weights[features].sum(axis=1)) + model.bias
                    firsts = np.searchsorted(sentence, np.arange(len(raw)))
                    of = np.searchsorted(found.offsets, firsts, side="right") - 1
                    scores = -np.expm1(-np.bincount(of, np.logaddexp(0, raw), minlength=size))
                    order = np.lexsort((np.arange(len(raw)), -raw, of))
                    top = order[np.diff(of[order], prepend=-1) != 0]
                    ends = np.append(firsts[1:], len(sentence))
                    data = found.data.tobytes()
                    for i in top.tolist():
                        if raw[i] > 0:
                            worst[of[i]] = data[found.starts[firsts[i]] : found.ends[ends[i] - 1]].decode()
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, size).select([c for c in batch.schema.names if c != "text"]).columns,
                     pa.array(np.clip(scores, 0, 1)), pa.array(worst, pa.string())],
                    names=[*(c for c in batch.schema.names if c != "text"), "score", "worst_sentence"])

    return run


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` (chance that some sentence is toxic) and ``worst_sentence`` (in
    lower case; null unless it is more likely toxic than not). Null, empty and blank texts score 0."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _score(model), "doc_id long, score double, worst_sentence string")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def reject_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more. Rows without ``doc_id`` are judged by their text
    like all others."""
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            only = batch.select(["text"])
            scores = [b.column("score").to_numpy() for b in _score(model)(iter([only]))]
            keep = pa.array(np.concatenate(scores) < threshold if scores else np.zeros(0, bool))
            yield batch.filter(keep)

    return docs.mapInArrow(run, docs.schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row of ``documents``; ``labels`` of held-out documents are not learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "worst_sentence")
