"""Phrase collocations: word sequences that occur together more often than their parts would suggest.

All sequences of two to four words are counted exactly. Every task counts its own texts in counting quotient filters,
which are merged block by block. A sequence can only be frequent if all its words and pairs are, so sequences are left
out early by two bitmaps of frequent words and pairs. These have a fixed size: on a large corpus they let more
sequences pass, which costs time but changes no count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm import arrays, quotient_filter
from lakeforge.llm.tables import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bits of the bitmaps that say which words and pairs may be frequent (8 MB each).
BITMAP_BITS = 26
#: Sequences a task gathers before it packs them, and words of the corpus per block of the merged filters.
GATHERED, WORDS_PER_BLOCK = 2_000_000, 1 << 17

_PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_FOLD = bytes(10 if i in _PIECE_ENDS else i + 32 if 65 <= i <= 90 else i for i in range(256))


def _numbered(texts: pa.Array, langs: pa.Array, seed: int) -> tuple[arrays.Runs, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts; for every word the position of its language and its 64-bit number (a hash of word and
    language), and whether the next word follows it in the same piece."""
    data, ends_of = arrays.utf8(texts)
    data = np.frombuffer(data.tobytes().translate(_FOLD), np.uint8)
    found = arrays.runs(data, ends_of, (data != 10) & (data != 32) & (data != 9))
    lang = np.repeat(langs.indices.to_numpy(), np.diff(found.offsets))
    hashes, of_lang = (pd.util.hash_array(np.array(values.to_pylist(), object), hash_key=f"{seed:016d}", categorize=False)
                       for values in (found.different, langs.dictionary))
    numbers = arrays.mix(hashes[found.codes] ^ arrays.mix(of_lang)[lang]) if len(lang) else np.zeros(0, np.uint64)
    pieces = np.concatenate([[0], np.cumsum(data == 10)])[found.starts]
    follows = np.append(pieces[1:] == pieces[:-1], False)[: len(pieces)]
    last = found.offsets[1:][np.diff(found.offsets) > 0] - 1
    follows[last] = False
    return found, lang, numbers, follows


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        for start, stop in arrays.chunks(batch.column("text")):
            yield batch.column("text")[start:stop], batch.column("lang")[start:stop].dictionary_encode()


def _count_words(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in _parts(batches):
            found, lang, numbers, _ = _numbered(texts, langs, seed)
            _, firsts, counts = np.unique(found.codes * np.int64(len(langs.dictionary)) + lang,
                                          return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[firsts])), found.different.take(pa.array(found.codes[firsts])).cast(pa.string()),
                 pa.array(numbers[firsts].view(np.int64)), pa.array(counts)], names=["lang", "word", "id", "n"])

    return run


def _may_be_frequent(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count_sequences(sizes: tuple[int, ...], words: np.ndarray, pairs: np.ndarray | None, seed: int, block_bits: int):
    def packed(size: int, keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, counts = quotient_filter.total(np.concatenate(keys))
        blocks = (found[:, 0] >> np.uint64(64 - block_bits)).astype(np.int64) if block_bits else np.zeros(len(found), np.int64)
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        ends = np.append(starts[1:], len(blocks))
        for i in range(0, len(starts), 64):
            part = list(zip(starts[i : i + 64].tolist(), ends[i : i + 64].tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), size, np.int32)), pa.array(blocks[starts[i : i + 64]]),
                 pa.array([quotient_filter.pack(found[a:b], counts[a:b], block_bits) for a, b in part], pa.binary())],
                names=["size", "block", "filter"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = {size: [] for size in sizes}
        for texts, langs in _parts(batches):
            _, _, numbers, follows = _numbered(texts, langs, seed)
            likely = _may_be_frequent(words, numbers)
            linked = follows[:-1] & likely[:-1] & likely[1:]  # a word and the next one
            if pairs is not None:
                at = np.flatnonzero(linked)
                both = quotient_filter.permute(np.stack([numbers[at], numbers[at + 1]], axis=1))
                linked[at] = _may_be_frequent(pairs, both[:, 0])
            for size in sizes:
                count = len(numbers) - size + 1
                if count <= 0:
                    continue
                at = np.flatnonzero(reduce(np.logical_and, [linked[i : i + count] for i in range(size - 1)]))
                if len(at):
                    gathered[size].append(quotient_filter.permute(np.stack([numbers[at + i] for i in range(size)], axis=1)))
                if sum(map(len, gathered[size])) >= GATHERED:
                    yield from packed(size, gathered[size])
                    gathered[size] = []
        for size, keys in gathered.items():
            if keys:
                yield from packed(size, keys)

    return run


def _merge(least: int):
    def frequent(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        keys, counts = keys[counts >= least], counts[counts >= least]
        return pa.RecordBatch.from_arrays(
            [arrays.list_column(quotient_filter.permute(keys).view(np.int64)), pa.array(keys[:, 0].view(np.int64)), pa.array(counts)],
            names=["ids", "code", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, rows = None, [], 0
        for batch in batches:
            for size, block, packed in zip(*(batch.column(c).to_pylist() for c in ("size", "block", "filter"))):
                if waiting and (size, block) != current:
                    yield frequent(*quotient_filter.total(*map(np.concatenate, zip(*waiting))))
                    waiting, rows = [], 0
                current = size, block
                waiting.append(quotient_filter.unpack(packed, block))
                rows += len(waiting[-1][0])
                if rows > GATHERED and len(waiting) > 1:  # copies of one sequence from many tasks become one
                    waiting = [quotient_filter.total(*map(np.concatenate, zip(*waiting)))]
                    rows = 0
        if waiting:
            yield frequent(*quotient_filter.total(*map(np.concatenate, zip(*waiting))))

    return run


def _bitmap(codes: DataFrame) -> np.ndarray:
    """A bitmap of the upper bits of ``code``. Its parts are 4 KB each and at most 2048, so 8 MB reach the driver."""
    at = codes.select(F.shiftrightunsigned("code", 64 - BITMAP_BITS).alias("at"))
    parts = at.groupBy(F.expr("at div 32768").alias("part")).agg(F.expr("bitmap_construct_agg(at % 32768)").alias("bits"))
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for part, bits in parts.collect():
        bitmap[part * 4096 : (part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def count_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All words of ``docs`` (``lang``, ``word``, ``id``, ``n``), and all sequences of one to four words that occur at
    least ``least`` times within pieces of texts of one language (``ids``, ``f``)."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    docs, seed = docs.where("text IS NOT NULL"), 0
    while True:
        counted = docs.mapInArrow(_count_words(seed), "lang string, word string, id long, n long")
        words = saved(counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "phrase-words")
        if words.groupBy("id").count().where("count > 1").isEmpty():
            break
        seed += 1  # two words got one number, so all are numbered anew
    corpus = words.agg(F.sum("n")).first()[0] or 0
    block_bits = (corpus // WORDS_PER_BLOCK).bit_length()
    found = words.where(F.col("n") >= least).select(F.array("id").alias("ids"), F.col("id").alias("code"), F.col("n").alias("f"))
    single = _bitmap(found)

    def frequent(sizes: tuple[int, ...], pairs: np.ndarray | None) -> DataFrame:
        filters = docs.mapInArrow(_count_sequences(sizes, single, pairs, seed, block_bits), "size int, block long, filter binary")
        return saved(filters.repartition("size", "block").sortWithinPartitions("size", "block").mapInArrow(
            _merge(least), "ids array<long>, code long, f long"), "phrase-counts")

    two = frequent((2,), None)
    longer = frequent((3, 4), _bitmap(two))
    return words, found.unionByName(two).unionByName(longer).select("ids", "f")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``lang``, ``text``), as ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``.

    Words are runs of other characters than space and tab, with A-Z lower-cased; phrases have two to four and don't
    reach over the marks .,;:!? or line ends. ``a`` counts a phrase, ``n`` all words of its language. A phrase is cut
    in two where its parts (``l`` and ``r`` occurrences) bind least: ``score`` is 2,000,000 * a / (l + r), rounded down,
    at that cut. Phrases that occur in four of five cases inside one longer phrase are left out. Texts without ``lang``
    count as language ``und``; null and empty texts have no words, and an empty table gives an empty result.
    """
    words, counted = count_phrases(docs, least)
    phrases = counted.where("size(ids) > 1").withColumnRenamed("f", "a")
    cuts = phrases.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k")).withColumns(
        {"left": F.expr("slice(ids, 1, k)"), "right": F.expr("slice(ids, k + 1, size(ids) - k)")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select(F.col("ids").alias(side), F.col("f").alias(count)), side)
    # Decimals hold products that pass 64 bits, and "div" rounds down exactly.
    score = F.expr("CAST(a AS DECIMAL(20)) * 2000000 div CAST(l + r AS DECIMAL(20))").alias("score")
    weakest = cuts.groupBy("ids", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    inside = phrases.where("size(ids) > 2").select(F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), s -> transform(sequence(1, size(ids) - s + 1), i -> slice(ids, i, s))))"
    )).alias("ids")).groupBy("ids").agg(F.max("longer").alias("longer"))
    kept = weakest.join(inside, "ids", "left").where(
        "longer IS NULL OR CAST(longer AS DECIMAL(20)) * 100 < CAST(a AS DECIMAL(20)) * 80")
    spelled = (
        kept.select("ids", "a", "cut", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
        .groupBy("ids").agg(F.first("lang").alias("lang"), F.first("a").alias("a"), F.first("cut").alias("cut"),
                            F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
