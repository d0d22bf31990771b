"""Passages that occur in several documents, by paragraph MinHash.

Repeated passages rarely begin where a paragraph does, so content decides where the compared paragraphs begin: at the
smallest of any 31 consecutive 5-word hashes. Each such paragraph has 20 words, so any shared run of 50 words holds
at least one that is the same in all its copies. MinHash bands propose similar paragraphs, exact Jaccard similarity
confirms them, and connected groups say which copies go. Each match is then widened, word by word, to the whole run
that the copy shares with the one that stays.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import arrays
from lakeforge.llm.links import link_members, shared_buckets, texts_of
from lakeforge.llm.tables import broadcast_if_small, saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE, PARAGRAPH, GAP = 5, 20, 31
#: 4 bands of 2 minima: a pair at the threshold of 0.8 is missed 1 time in 60.
BANDS, ROWS = 4, 2


def _word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = arrays.words(texts)
    return arrays.shingles(found.hashes, found.offsets, SHINGLE)


def _paragraphs(texts: pa.Array) -> tuple[arrays.Words, np.ndarray, np.ndarray]:
    """Words, the first word of each paragraph (index among all words) and its text's index."""
    found = arrays.words(texts)
    counts = np.diff(found.offsets)
    own, at = arrays.shingles(found.hashes, found.offsets, SHINGLE)
    places = np.maximum(counts - PARAGRAPH + 1, 0)  # where a whole paragraph fits
    firsts = []
    long = np.flatnonzero(places)
    if len(long):
        spots = np.repeat(at[long] - np.cumsum(places[long]) + places[long], places[long]) + np.arange(places[long].sum())
        hashes, of = own[spots], np.repeat(long, places[long])
        left = spots - at[of]
        # Windows of GAP places inside one text; a text with fewer places has one window.
        if len(hashes) >= GAP:
            inside = left[: len(left) - GAP + 1] + GAP <= places[of[: len(of) - GAP + 1]]
            begins = np.flatnonzero(inside)
            views = np.lib.stride_tricks.sliding_window_view(hashes, GAP)
            firsts = [np.unique(begins[i : i + 65536] + views[begins[i : i + 65536]].argmin(axis=1))
                      for i in range(0, len(begins), 65536)]
        starts = np.flatnonzero(left == 0)
        for start, size in zip(starts.tolist(), places[long].tolist()):
            if size < GAP:
                firsts.append(np.array([start + int(hashes[start : start + size].argmin())]))
        chosen = np.unique(np.concatenate(firsts)).astype(np.int64)
        return found, found.offsets[of[chosen]] + left[chosen], of[chosen]
    return found, np.zeros(0, np.int64), np.zeros(0, np.int64)


def _runs(found: arrays.Words, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the paragraphs, one after the other, and their offsets."""
    return (found.hashes[firsts[:, None] + np.arange(PARAGRAPH)].reshape(-1),
            np.arange(len(firsts) + 1) * PARAGRAPH)


def _sign(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the different paragraphs of some documents, and the paragraphs' nodes."""
    for start, stop in arrays.chunks(batch.column("text")):
        found, firsts, _ = _paragraphs(batch.column("text")[start:stop])
        if len(firsts):
            nodes, at = np.unique(_nodes(found, firsts), return_index=True)
            minima = arrays.minhash(*arrays.shingles(*_runs(found, firsts[at]), SHINGLE), BANDS * ROWS)
            yield arrays.band_keys(minima, BANDS, ROWS).reshape(-1), np.repeat(nodes, BANDS)


def _nodes(found: arrays.Words, firsts: np.ndarray) -> np.ndarray:
    return arrays.shingles(*_runs(found, firsts), PARAGRAPH)[0].view(np.int64)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in arrays.chunks(batch.column("text")):
            found, firsts, of = _paragraphs(batch.column("text")[start:stop])
            if len(firsts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop].take(pa.array(of)),
                     pa.array((firsts - found.offsets[of]).astype(np.int32)), pa.array(_nodes(found, firsts))],
                    names=["doc_id", "word", "node"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in arrays.chunks(batch.column("text")):
            found, firsts, _ = _paragraphs(batch.column("text")[start:stop])
            if not len(firsts):
                continue
            nodes, at = np.unique(_nodes(found, firsts), return_index=True)
            data = found.data.tobytes()
            texts = [data[a:b].decode() for a, b in zip(
                found.starts[firsts[at]].tolist(), found.ends[firsts[at] + PARAGRAPH - 1].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(texts, pa.string())], names=["node", "text"])


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts have in common from their beginnings on."""
    size, done = 64, 0
    while True:
        x, y = a[done : done + size], b[done : done + size]
        least = min(len(x), len(y))
        differ = np.flatnonzero(x[:least] != y[:least])
        if len(differ) or least < size:
            return done + (int(differ[0]) if len(differ) else least)
        done, size = done + size, size * 4


def _widened(a: np.ndarray, b: np.ndarray, i: int, j: int) -> tuple[int, int, int, int]:
    """The runs of words around the similar paragraphs at ``i`` in ``a`` and ``j`` in ``b`` that both texts share, as
    begin and end in each. Paragraphs without a common shingle (linked through others) stay as they are."""
    left, right = a[i : i + PARAGRAPH], b[j : j + PARAGRAPH]
    begin, end = (0, 0), (PARAGRAPH, PARAGRAPH)
    if len(left) < PARAGRAPH or len(right) < PARAGRAPH or (left != right).any():
        x, y = (np.lib.stride_tricks.sliding_window_view(side, SHINGLE) if len(side) >= SHINGLE else
                np.zeros((0, SHINGLE), side.dtype) for side in (left, right))
        same = np.argwhere((x[:, None] == y[None]).all(axis=2)).tolist()
        if not same:
            return i, i + PARAGRAPH, j, j + PARAGRAPH
        # Where a paragraph's first or last words differ, the shared run begins or ends inside it.
        if left[0] != right[0]:
            begin = tuple(same[0])
        if len(left) < PARAGRAPH or len(right) < PARAGRAPH or left[-1] != right[-1]:
            end = (same[-1][0] + SHINGLE, same[-1][1] + SHINGLE)
    before = _equal(a[: i + begin[0]][::-1], b[: j + begin[1]][::-1])
    after = _equal(a[i + end[0] :], b[j + end[1] :])
    return i + begin[0] - before, i + end[0] + after, j + begin[1] - before, j + end[1] + after


def _widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs (``doc_id``, ``begin``, ``end``, ``removed``, ``kept_in``) from pairs of documents and their matches."""
    for batch in batches:
        for start, stop in arrays.chunks(batch.column("text")):
            part = batch.slice(start, stop - start)
            copies, originals = (arrays.words(part.column(name)) for name in ("text", "kept_text"))
            rows = set()
            for n, (doc, kept, matches) in enumerate(zip(*(part.column(c).to_pylist() for c in ("doc_id", "kept_in", "matches")))):
                a = copies.hashes[copies.offsets[n] : copies.offsets[n + 1]]
                b = originals.hashes[originals.offsets[n] : originals.offsets[n + 1]]
                reached = {}  # end of the last run by its distance from the one that stays
                for match in sorted(matches, key=lambda m: (m["word"], m["kept_word"])):
                    i, j = match["word"], match["kept_word"]
                    if i + PARAGRAPH <= reached.get(i - j, 0):
                        continue
                    begin, end, kept_begin, kept_end = _widened(a, b, i, j)
                    reached[end - kept_end] = end
                    if doc == kept:  # a text that repeats itself keeps the first paragraph whole
                        begin = max(begin, j + PARAGRAPH)
                    rows.add((doc, begin, end, True, kept))
                    rows.add((kept, kept_begin, kept_end, False, kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _RUN)] if rows else [pa.array([], t) for t in _RUN],
                names=["doc_id", "begin", "end", "removed", "kept_in"])


_RUN = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.int64()]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each document that overlap or touch become one; words that go are not also listed as staying."""
    for batch in batches:
        rows = []
        for doc, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "runs"))):
            merged = {True: [], False: []}
            for run in sorted(runs, key=lambda r: r["begin"]):
                own = merged[run["removed"]]
                if own and run["begin"] <= own[-1][1]:
                    own[-1][1:] = max(own[-1][1], run["end"]), min(own[-1][2], run["kept_in"])
                else:
                    own.append([run["begin"], run["end"], run["kept_in"]])
            rows += [(doc, begin, end - 1, True, kept) for begin, end, kept in merged[True]]
            gone, at = merged[True], 0
            for begin, end, kept in merged[False]:
                while at < len(gone) and gone[at][1] <= begin:
                    at += 1
                k = at
                while begin < end:
                    stop = min(end, gone[k][0]) if k < len(gone) else end
                    if begin < stop:
                        rows.append((doc, begin, stop - 1, False, kept))
                    begin, k = (gone[k][1] if k < len(gone) else end), k + 1
        columns = zip(*rows) if rows else [[]] * len(_RUN)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _RUN)],
                                         names=["doc_id", "first_word", "last_word", "removed", "kept_in"])


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Passages that stand in more than one document, one row per document and run of words: ``doc_id``,
    ``first_word`` and ``last_word`` (numbers from 0), ``removed`` (false for the copy that stays, the first by
    ``doc_id`` and word) and ``kept_in`` (smallest ``doc_id`` that keeps a part of it).

    Paragraphs of 20 words match if their sets of 5-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, and each match covers the whole run of words shared with the copy that stays. Shared runs of
    50 words or more are always found, shorter ones of 20 or more sometimes. Texts with fewer than 20 words, null
    texts and rows without ``doc_id`` take no part; rows that repeat a ``doc_id`` count as one document. An empty
    table gives an empty result.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    paragraphs = saved(docs.mapInArrow(_number, "doc_id long, word int, node long"), "passage-numbers")

    def texts(nodes: DataFrame) -> DataFrame:
        return texts_of(nodes, docs.mapInArrow(_texts, "node long, text string"), "passage-nodes")

    joined = link_members(shared_buckets(docs, _sign, "passage-buckets"), texts, _word_sets, percent, "passage-links")
    placed = paragraphs.join(
        broadcast_if_small(joined, 24), "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = placed.groupBy("component").agg(
        F.min(F.struct("doc_id", "word")).alias("first"), F.max("doc_id").alias("last"))
    repeated = saved(groups.where("first.doc_id < last").drop("last"), "passage-groups")
    copies = placed.join(broadcast_if_small(repeated, 32), "component").where(
        # Similar paragraphs that overlap in one text are no copies of each other.
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("word") >= F.col("first.word") + PARAGRAPH))
    matches = saved(copies.groupBy("doc_id", F.col("first.doc_id").alias("kept_in")).agg(
        F.collect_set(F.struct("word", F.col("first.word").alias("kept_word"))).alias("matches")), "passage-matches")
    wanted = saved(matches.select(F.explode(F.array("doc_id", "kept_in")).alias("doc_id")).distinct(), "passage-documents")
    whole = saved(docs.join(broadcast_if_small(wanted, 8), "doc_id", "left_semi").where("text IS NOT NULL").distinct(),
                  "passage-texts")
    pairs = matches.join(whole, "doc_id").join(
        whole.select(F.col("doc_id").alias("kept_in"), F.col("text").alias("kept_text")), "kept_in")
    runs = pairs.select("doc_id", "kept_in", "matches", "text", "kept_text").mapInArrow(
        _widen, "doc_id long, begin int, end int, removed boolean, kept_in long")
    runs = runs.groupBy("doc_id", "removed", "begin").agg(F.max("end").alias("end"), F.min("kept_in").alias("kept_in"))
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end", "removed", "kept_in")).alias("runs")).mapInArrow(
        _merge, "doc_id long, first_word int, last_word int, removed boolean, kept_in long")


def passages_in_several_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages that several ``documents`` share, and which copy of each stays."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
