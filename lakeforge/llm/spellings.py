"""Spelling variants: words that differ from a more frequent word by one letter.

Words are compared by how often each letter occurs in them. One edit changes the squared distance between two such
count vectors to 1 or 2, so distances of whole blocks of words come from one matrix product, and only pairs at a
distance of at most 2 are compared letter by letter. Two words one edit apart also agree in two of their three thirds,
so only words that do, and are of the same or the next length, ever meet in a block.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import arrays
from lakeforge.llm.tables import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Small groups of words are compared together up to this many words, and groups larger than a piece piece by piece.
BLOCK, PIECE = 128, 512
#: Kinds of letters in a count vector (a-z and the 64 code points from U+00C0 on); others share them by remainder.
_LETTERS = 90

_CRC = np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], np.uint32)


# --- words of a corpus ---


def _letter_runs(texts: pa.Array) -> arrays.Runs:
    """Runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased."""
    data, ends_of = arrays.utf8(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    solid = (data >= 97) & (data <= 122)
    lead = data == 0xC3  # the first byte of U+00C0 to U+00FF, and of nothing else
    solid |= lead
    solid[1:] |= lead[:-1]
    return arrays.runs(data, ends_of, solid)


def _checksums(ids: list[int | None], found: arrays.Runs) -> np.ndarray:
    """CRC-32 of "<id>:<word>" for every run. The checksum of joined texts is that of the first, moved on by the length
    of the second, XOR that of the second, so each word and each id is read once."""
    words = [w.encode() for w in found.different.to_pylist()]
    own = np.array([zlib.crc32(w) for w in words], np.uint32)[found.codes]
    lengths = np.array([len(w) for w in words], np.int64)[found.codes]
    state = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids], np.uint32)
    texts = np.repeat(np.arange(len(ids)), np.diff(found.offsets))
    order = np.argsort(lengths, kind="stable")
    moved, at, ends = np.empty(len(order), np.uint32), 0, np.cumsum(np.bincount(lengths))
    for length in np.flatnonzero(np.bincount(lengths)).tolist():
        for _ in range(length - at):
            state = (state >> np.uint32(8)) ^ _CRC[state & np.uint32(255)]
        at = length
        part = order[ends[length - 1] : ends[length]]
        moved[part] = state[texts[part]]
    return moved ^ own


def _count_words(misprints: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in arrays.chunks(batch.column("text")):
                found = _letter_runs(batch.column("text")[start:stop])
                if not len(found.codes):
                    continue
                counts, cut = np.bincount(found.codes, minlength=len(found.different)), []
                if misprints:
                    sums = _checksums(batch.column("doc_id")[start:stop].to_pylist(), found)
                    hit = np.flatnonzero(sums % misprints == 0)
                    counts -= np.bincount(found.codes[hit], minlength=len(counts))
                    for word, crc in zip(found.different.take(pa.array(found.codes[hit])).to_pylist(), sums[hit].tolist()):
                        at = crc % len(word)
                        cut.append(word[:at] + word[at + 1 :])
                words = pa.concat_arrays([found.different.cast(pa.string()), pa.array(cut, pa.string())])
                counts = pa.array(np.concatenate([counts, np.ones(len(cut), np.int64)]))
                keep = pc.and_(pc.greater(counts, 0), pc.greater_equal(pc.utf8_length(words), 5))
                yield pa.RecordBatch.from_arrays([words.filter(keep), counts.filter(keep)], names=["word", "n"])

    return run


def count_words(docs: DataFrame, least: int = 3, misprints: int = 0) -> DataFrame:
    """``word`` and ``n``: letter runs of at least 5 code points that occur at least ``least`` times in all ``text``.

    With ``misprints``, about one in so many different words of a document (by a checksum of ``doc_id`` and the word)
    is read with one letter missing, wherever it stands there: a known rate of errors to measure corrections with.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    found = docs.mapInArrow(_count_words(misprints), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


# --- words one edit apart ---


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of code points per word, filled up with zeros, and the words' lengths."""
    points, offsets = arrays.characters(words)
    lengths = np.diff(offsets)
    table = np.zeros((len(lengths), int(lengths.max(initial=0))), np.uint32)
    table[np.arange(table.shape[1]) < lengths[:, None]] = points - np.uint64(1)
    return table, lengths


def _letter_counts(points: np.ndarray) -> np.ndarray:
    """How often each kind of letter occurs in each row of code points."""
    rows, places = np.nonzero(points)
    found = points[rows, places].astype(np.int64)
    kinds = np.where((found >= 97) & (found <= 122), found - 97, 26 + found % 64)
    return np.bincount(rows * _LETTERS + kinds, minlength=len(points) * _LETTERS).reshape(-1, _LETTERS).astype(np.float64)


def _edit_place(short: np.ndarray, long: np.ndarray, same_length: np.ndarray) -> np.ndarray:
    """Where rows of code points become equal by one edit (the last such place), or -1 if they don't; those on the
    right are as long or one longer."""
    differ = short != long
    later = np.concatenate([long[:, 1:], np.zeros((len(long), 1), long.dtype)], axis=1)
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), short.shape[1])
    rest = np.arange(short.shape[1]) >= first[:, None]
    return np.where(np.where(same_length, differ.sum(axis=1) == 1, ~((short != later) & rest).any(axis=1)), first, -1)


def near_pairs(words: pa.Array, may_meet: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (shorter or first word, other word) that are one edit apart, among the pairs marked in ``may_meet``, and
    the third of the shorter word that the edit is in."""
    points, lengths = _code_points(words)
    counts = _letter_counts(points)
    squares = (counts * counts).sum(axis=1)
    i, j = np.nonzero(np.triu(may_meet & (squares[:, None] + squares - 2 * (counts @ counts.T) <= 2), 1))
    i, j = np.where(lengths[i] > lengths[j], j, i), np.where(lengths[i] > lengths[j], i, j)
    place = np.where(lengths[j] - lengths[i] <= 1, _edit_place(points[i], points[j], lengths[i] == lengths[j]), -1)
    third = (place >= lengths[i] // 3).astype(int) + (place >= lengths[i] * 2 // 3)
    return i[place >= 0], j[place >= 0], third[place >= 0]


def _near_in_block(block: pa.RecordBatch, keys: np.ndarray) -> pa.RecordBatch:
    """Per word of some whole groups (numbered by ``keys``): how many near words it has there, and the most frequent."""
    words, n = block.column("word"), block.column("n").to_numpy()
    longer, crossed = (block.column(c).to_numpy(zero_copy_only=False) for c in ("longer", "crossed"))
    piece, without = block.column("piece").to_numpy(), block.column("without").to_numpy()
    meet = (keys[:, None] == keys) & ~(longer[:, None] & longer) & (~crossed[:, None] | (piece[:, None] != piece))
    i, j, third = near_pairs(words, meet)
    own = third == without[i]  # a pair may meet in several groups, but counts in one
    i, j = i[own], j[own]
    of, near = np.concatenate([i, j]), np.concatenate([j, i])
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], of))
    of, near = of[order], near[order]
    firsts = np.flatnonzero(np.diff(of, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(of[firsts])), pa.array(np.diff(firsts, append=len(of))), words.take(pa.array(near[firsts])),
         pa.array(n[near[firsts]])], names=["word", "n_near", "form", "form_n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted groups of words; small groups share a block, and a group that goes on in the next batch waits."""
    waiting: list[pa.RecordBatch] = []

    def blocks(last: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        keys = rows.column("group").dictionary_encode().indices.to_numpy()
        ends = np.append(np.flatnonzero(np.diff(keys)) + 1, len(keys)) if last else np.flatnonzero(np.diff(keys)) + 1
        start = 0
        while start < (ends[-1] if len(ends) else 0):
            stop = int(ends[max(np.searchsorted(ends, start + BLOCK, "right") - 1, np.searchsorted(ends, start, "right"))])
            if stop - start > 1:
                yield _near_in_block(rows.slice(start, stop - start), keys[start:stop])
            start = stop
        waiting[:] = [rows.slice(start)] if start < len(rows) else []

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            yield from blocks(last=False)
    if waiting:
        yield from blocks(last=True)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (how many other words are one edit away), ``form`` (the most frequent of these; of equally
    frequent ones the first in code-point order) and ``form_n``, for the rows of ``words`` (``word``, ``n``) that have
    any. An edit inserts, deletes or replaces one code point. Words are distinct and have 2 code points at least."""

    def thirds(base: str, longer: bool) -> list:  # of a word as long as the shorter one of a pair, or one letter longer
        first, second = f"int(({base}) / 3)", f"int(({base}) * 2 / 3)"
        kept = (f"right(word, {base} - {first})", f"concat(left(word, {first}), ' ', right(word, {base} - {second}))",
                f"left(word, {second})")
        return [F.struct(F.concat_ws(" ", F.lpad(F.expr(base).cast("string"), 9, "0"), F.lit(without), F.expr(rest)).alias("group"),
                         F.lit(longer).alias("longer"), F.lit(without).alias("without")) for without, rest in enumerate(kept)]

    met = words.select("word", "n", F.explode(F.array(*thirds("length(word)", False), *thirds("length(word) - 1", True))).alias("h"))
    met = met.select("word", "n", "h.*")
    # Of groups without a shorter word, and of those with one word only, nothing is compared.
    sizes = met.groupBy("group").agg(F.count("*").alias("size"), F.min("longer").alias("idle")).where("size > 1 AND NOT idle")
    met = met.join(sizes, "group").withColumn("pieces", F.ceil(F.col("size") / PIECE).cast("int"))
    met = met.withColumn("piece", F.pmod(F.xxhash64("word"), F.col("pieces")).cast("int"))
    # Pieces of a large group meet in pairs: each with itself, and each with every other one.
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    met = met.select("*", other.alias("other")).select(
        F.concat_ws(" ", "group", F.least("piece", "other"), F.greatest("piece", "other")).alias("group"),
        "word", "n", "longer", "without", "piece", (F.col("piece") != F.col("other")).alias("crossed"))
    found = met.repartition("group").sortWithinPartitions("group").mapInArrow(
        _compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """Per row of ``words`` (``word``, ``n``): its more frequent spelling, if there is one.

    ``form`` is the most frequent word one edit away if it is at least ``times`` as frequent, else null, and ``form_n``
    its frequency; ``root`` is the end of the chain of forms that begins at the word (the word itself without a form);
    ``n_near`` counts the words one edit away. An empty table gives an empty result.
    """
    near = near_words(words)
    usual = F.col("form_n") >= times * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"),
        F.when(usual, F.col("form_n")).alias("form_n")), "spelling-forms")
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps behind a link; frequencies double with every step, so a few rounds do
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = saved(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = after.select("word", "root")
        if after.where("moved").isEmpty():
            break
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all ``documents`` with their more frequent spellings, one in 97 words of a document read with a letter
    missing."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return spelling_forms(saved(count_words(docs, least=3, misprints=97), "spelling-words"))
