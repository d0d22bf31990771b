"""Packing tokenised documents into training windows by non-negative least squares.

Documents are tokenised and cut into pieces of at most one window. A histogram of piece lengths is all that reaches
the driver: there, every way to fill a window with up to three lengths is a column of a least-squares problem whose
non-negative solution says how often to use it. Counts are rounded down, and the pieces left over are filled
greedily, longest first. Pieces are then numbered within their length class and take their places by that number.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm import arrays
from lakeforge.llm.tables import running_totals, saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 2048
#: Lengths are planned in steps of this many tokens.
STEP = 8
END_OF_TEXT = 1
#: Distinct words whose ids a task remembers.
REMEMBERED_WORDS = 500_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


def _word_encoder(tokenizer):
    """Token ids (as bytes) of lower-case words without white space.

    The tokenizer never joins across white space, nor letters with punctuation other than the apostrophe, so words
    and marks are encoded one by one. Words of Latin letters go straight
    to its vocabulary model, in the byte alphabet it expects; all others take its full path.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    alphabet = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    tokenize = tokenizer.model.tokenize

    def encode(texts: list[str]) -> list[bytes]:
        out: list[bytes | None] = [None] * len(texts)
        hard = []
        for i, text in enumerate(texts):
            if _PLAIN_WORD.fullmatch(text):
                spelled = text if text.isascii() else text.encode().decode("latin-1").translate(alphabet)
                out[i] = array("I", [t.id for t in tokenize(spelled)]).tobytes()
            else:
                hard.append(i)
        for i, found in zip(hard, tokenizer.encode_batch([texts[i] for i in hard], add_special_tokens=False)):
            out[i] = array("I", found.ids).tobytes()
        return out

    return encode


def _token_ids(texts: pa.Array, encode, known: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of some texts, and the offsets of the texts in them. Distinct words are encoded once."""
    found = arrays.words(texts, split_marks=True)
    hashes, at, back = np.unique(found.hashes, return_index=True, return_inverse=True)
    keys = hashes.tolist()
    new = [i for i, key in enumerate(keys) if key not in known]
    if len(known) + len(new) > REMEMBERED_WORDS:
        known.clear()
        new = range(len(keys))
    data = found.data.tobytes()
    begins, ends = found.starts[at].tolist(), found.ends[at].tolist()
    known.update(zip([keys[i] for i in new], encode([data[begins[i]:ends[i]].decode() for i in new])))
    parts = [known[key] for key in keys]
    flat = np.frombuffer(b"".join(parts), np.uint32)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    firsts = np.cumsum(sizes) - sizes
    per_word = sizes[back]
    reached = np.concatenate([[0], np.cumsum(per_word)])
    ids = flat[np.repeat(firsts[back] - reached[:-1], per_word) + np.arange(reached[-1])]
    return ids, reached[found.offsets]


def _pieces(definition: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        encode, known = _word_encoder(tokenizer), {}
        end = np.array([END_OF_TEXT], np.uint32)
        for batch in batches:
            docs, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for first, stop in arrays.chunks(texts):
                part = texts[first:stop]
                if b"<|" in arrays.utf8(part)[0].tobytes():  # a special token's name counts only as it is spelled
                    found = [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch(
                        [t or "" for t in part.to_pylist()], add_special_tokens=False)]
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])])
                    ids = np.concatenate(found)
                else:
                    ids, offsets = _token_ids(part, encode, known)
                rows = []
                for doc, a, b in zip(docs[first:stop], offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = np.concatenate([ids[a:b], end])
                    for start in range(0, len(own), window):
                        piece = own[start : start + window]
                        rows.append((doc, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return run


def non_negative_least_squares(columns: np.ndarray, wanted: np.ndarray, steps: int = 1000) -> np.ndarray:
    """x >= 0 that minimises |columns @ x - wanted|, by the active-set method."""
    x, used = np.zeros(columns.shape[1]), np.zeros(columns.shape[1], bool)
    for _ in range(steps):
        slope = columns.T @ (wanted - columns @ x)
        slope[used] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= 1e-6 * max(1.0, np.abs(wanted).max()):
            break
        used[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(columns[:, used], wanted, rcond=None)[0]
            if trial[used].min() > 0:
                x = trial
                break
            low = used & (trial <= 0)
            share = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + share * (trial - x)
            used &= x > 1e-9
            x[~used] = 0
            if not used.any():
                break
    return x


def packing_plan(counts: dict[int, int], classes: int) -> list[tuple[tuple[int, ...], int]]:
    """Ways to fill a window and how often to use each, placing every piece. Length class c takes c of the window's
    ``classes`` units; ``counts`` says how many pieces each class has."""
    left, plan = Counter({c: n for c, n in counts.items() if n}), []
    present = sorted(left)
    ways = {(classes,)} if classes in left else set()
    ways |= {(a, classes - a) for a in present if a <= classes - a and classes - a in left}
    ways |= {(a, b, classes - a - b) for a in present for b in present if a <= b <= classes - a - b in left}
    ways = sorted(ways)
    if ways:
        matrix = np.zeros((classes + 1, len(ways)))
        for i, way in enumerate(ways):
            for c in way:
                matrix[c, i] += 1
        wanted = np.array([left.get(c, 0) for c in range(classes + 1)], float)
        for way, times in zip(ways, np.floor(non_negative_least_squares(matrix, wanted) + 1e-6).astype(int).tolist()):
            need = Counter(way)
            times = min(times, *(left[c] // n for c, n in need.items()))
            if times:
                plan.append((way, times))
                left.subtract({c: n * times for c, n in need.items()})
    while left := +left:  # what rounding left over: longest first, then the longest that still fits
        way, room = Counter(), classes
        while fitting := [c for c in left if c <= room and left[c] > way[c]]:
            c = max(fitting)
            n = min(room // c, left[c] - way[c])
            way[c] += n
            room -= n * c
        times = min(left[c] // n for c, n in way.items())
        plan.append((tuple(way.elements()), times))
        left.subtract({c: n * times for c, n in way.items()})
    return plan


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Place all tokens of all documents in sequences of at most ``window`` tokens.

    A document is its text's token ids and then id 1; a null or empty text is that id alone. Per piece: ``doc_id``,
    ``start`` (tokens of its document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence, gapless from 0). Repeated rows are
    packed as often as they occur; other columns are ignored; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    text = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = saved(text.mapInArrow(_pieces(definition, window), _PIECES).withColumn(
        "class", F.ceil(F.col("length") / STEP).cast("long")).withColumn("one", F.lit(1).cast("long")), "pack-pieces")
    classes = window // STEP
    counts = {row["class"]: row.n for row in pieces.groupBy("class").agg(F.count("*").alias("n")).collect()}
    # Places: for each class, which numbers go to which way of filling, and from which sequence on.
    places, used, sequence = [], Counter(), 0
    for way, times in packing_plan(counts, classes):
        for slot, c in enumerate(way):
            places.append((c, used[c], used[c] + times, sequence - used[c], slot))
            used[c] += times
        sequence += times
    table = docs.sparkSession.createDataFrame(places, "class long, low long, high long, shift long, slot int")
    numbered = running_totals(pieces, "class", ["doc_id", "start"], "one", "number", "pack-order")
    # The table of places is bounded by the number of length classes, not by the data.
    placed = numbered.join(F.broadcast(table), "class").where("number > low AND number <= high")
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", F.col("number") - 1 + F.col("shift")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into windows of 2048 tokens of the tokenizer in the folder ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), file)
