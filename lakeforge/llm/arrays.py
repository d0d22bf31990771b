"""Numpy kernels over batches of text: words, shingles and MinHash, without a Python loop per word.

They run inside Spark tasks on Arrow string arrays. A word is a run of characters other than space and the
ASCII control characters 9-13, with A-Z lower-cased; ``NULL`` counts as the empty text.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text handled at once; longer single texts are still handled whole.
CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``size`` bytes together (at least one row each)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        limit = (ends[row - 1] if row else 0) + size
        stop = max(row + 1, int(np.searchsorted(ends, limit, side="right")))
        yield row, stop
        row = stop


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 2), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the n + 1 offsets of the texts in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch: byte ranges in ``data``, 64-bit hashes, and the n + 1 word offsets of the texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word; shorter words keep their own hash."""
        return self._hash(np.minimum(self.ends, self.starts + length))

    def _hash(self, ends: np.ndarray) -> np.ndarray:
        inverse = _power_table(pow(_BASE, -1, 1 << 64), len(self.data) + 1)
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])


@dataclass
class Runs:
    """Runs of a batch by number: the different ones as an Arrow array, each run's number in it, its first byte, and the
    n + 1 run offsets of the texts."""

    different: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def runs(data: np.ndarray, ends_of: np.ndarray, solid: np.ndarray) -> Runs:
    """The longest runs of ``solid`` bytes within each text; ``ends_of`` are the n + 1 offsets of the texts."""
    bounds = ends_of[(ends_of > 0) & (ends_of < len(data))]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    first[bounds] = solid[bounds]
    last[bounds - 1] = solid[bounds - 1]
    starts = np.flatnonzero(first)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(last) + 1 - starts)]).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[solid].tobytes()))
    found = found.dictionary_encode()
    return Runs(found.dictionary, found.indices.to_numpy(), starts, np.searchsorted(starts, ends_of))


_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def words(texts: pa.Array, split_marks: bool = False) -> Words:
    """The words of some texts; with ``split_marks`` they also end between an English letter and a punctuation mark
    other than the apostrophe."""
    data, ends_of = utf8(texts)
    data = _LOWER[data]
    solid = ~_SPACE[data]
    bounds = ends_of[(ends_of > 0) & (ends_of < len(data))]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    first[bounds] = solid[bounds]
    last[bounds - 1] = solid[bounds - 1]
    if split_marks:
        letter, mark = _LETTER[data], _MARK[data]
        cut = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
        first[1:] |= cut
        last[:-1] |= cut
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    found = Words(data, starts, ends, np.zeros(0, np.uint64), np.searchsorted(starts, ends_of), sums)
    found.hashes = found._hash(ends)
    return found


def shingles(items: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` items and their offsets; a shorter text gives one run of all it has."""
    counts = np.diff(offsets)
    ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))])
    factor = np.uint64(_BASE)
    whole = items[: max(len(items) - size + 1, 0)].copy()
    for k in range(1, size):
        whole *= factor
        whole += items[k : k + len(whole)]
    inside = np.ones(len(items), bool)  # runs that do not reach into the next text
    for k in range(1, size):
        late = offsets[1:] - k
        inside[late[late >= 0]] = False
    whole = whole[inside[: len(whole)]]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        hashes = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            hashes[more] = hashes[more] * factor + items[offsets[short[more]] + k]
        out, own = np.empty(ends[-1], np.uint64), np.ones(ends[-1], bool)
        own[ends[short]] = False
        out[own], out[ends[short]] = whole, hashes
        whole = out
    return mix(whole), ends


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts as 64-bit values, and the offsets of the texts in them."""
    counts = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    data, _ = utf8(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), dtype=np.uint32)
    return points.astype(np.uint64) + np.uint64(1), np.concatenate([[0], np.cumsum(counts)])


def minhash(values: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """``count`` 32-bit minima per set, one row for each; every set must have an element.

    Sets are laid out in columns of 32 values (the last value repeats), so that each hash function is one
    vectorised multiplication and one minimum over rows.
    """
    rng = np.random.default_rng(13)
    factors = rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, count, dtype=np.uint32)
    height, width = 32, 2048
    narrow = (values >> np.uint64(32)).astype(np.uint32)
    sizes = np.diff(offsets)
    blocks = -(-sizes // height)
    firsts = np.concatenate([[0], np.cumsum(blocks)])
    begins = np.repeat(offsets[:-1] - firsts[:-1] * height, blocks) + np.arange(firsts[-1]) * height
    lasts = np.repeat(offsets[1:], blocks) - 1
    out = np.empty((count, len(begins)), dtype=np.uint32)
    for left in range(0, len(begins), width):
        part = slice(left, left + width)
        laid = narrow[np.minimum(begins[part] + np.arange(height)[:, None], lasts[part])]
        hashed = np.empty_like(laid)
        for k in range(count):
            np.multiply(laid, factors[k], out=hashed)
            np.add(hashed, shifts[k], out=hashed)
            np.minimum.reduce(hashed, axis=0, out=out[k, part])
    return np.minimum.reduceat(out, firsts[:-1], axis=1).T if len(sizes) else np.zeros((0, count), np.uint32)


def band_keys(minima: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One signed 64-bit bucket key per band of ``rows`` minima."""
    keys = np.empty((len(minima), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(minima), band + 1, dtype=np.uint64)
        for row in range(rows):
            key = mix(key * np.uint64(_BASE) + minima[:, band * rows + row])
        keys[:, band] = key
    return keys.view(np.int64)


def overlaps(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the intersection and of the union of each pair of sets."""
    both, union = np.zeros((2, len(left[1]) - 1), np.int64)
    for i in range(len(both)):
        a = distinct(left[0][left[1][i] : left[1][i + 1]])
        b = distinct(right[0][right[1][i] : right[1][i + 1]])
        union[i] = len(distinct(np.concatenate([a, b])))
        both[i] = len(a) + len(b) - union[i]
    return both, union


def similar_pairs(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """For every set on the left and on the right: whether their Jaccard similarity is at least ``percent`` / 100.
    Intersections are counted by matrix products over the elements that occur on both sides."""
    sides = []
    for values, offsets in (left, right):
        of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        order = np.lexsort((values, of))
        of, values = of[order], values[order]
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (values[1:] != values[:-1])
        sides.append((of[new], values[new], np.bincount(of[new], minlength=len(offsets) - 1)))
    (of_a, a, size_a), (of_b, b, size_b) = sides
    shared = np.intersect1d(a, b)
    both = np.zeros((len(size_a), len(size_b)))
    for start in range(0, len(shared), 8192):
        part = shared[start : start + 8192]
        tables = []
        for of, values, sizes in sides:
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            table = np.zeros((len(sizes), len(part)), np.float32)
            table[of[hit], at[hit]] = 1
            tables.append(table)
        both += tables[0] @ tables[1].T
    return (both > 0) & (100 * both >= percent * (size_a[:, None] + size_b[None, :] - both))


def close_pairs(sets: tuple[np.ndarray, np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """For pairs of sets, given by number: whether their Jaccard similarity is at least ``percent`` / 100.

    Each set marks one of 512 bits per element. Bits that differ between two sets each stand for an element that only one
    of them has, so most unlike pairs are told apart without comparing elements."""
    values, offsets = sets
    own = [distinct(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.array([len(s) for s in own], np.int64)
    marks = np.zeros((len(own), 512), bool)
    marks[np.repeat(np.arange(len(own)), np.diff(offsets)), (values & np.uint64(511)).astype(np.int64)] = True
    bits = np.packbits(marks, axis=1).view(np.uint64)
    close = np.zeros(len(left), bool)
    for start in range(0, len(left), 65536):
        i, j = left[start : start + 65536], right[start : start + 65536]
        differ = np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64)
        total = sizes[i] + sizes[j]
        apart = np.maximum(differ, np.abs(sizes[i] - sizes[j]))
        for k in np.flatnonzero((total > 0) & (100 * (total - apart) >= percent * (total + apart))).tolist():
            union = len(distinct(np.concatenate([own[i[k]], own[j[k]]])))
            both = int(total[k]) - union
            close[start + k] = both > 0 and 100 * both >= percent * union
    return close


def least_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that links ``a``, ``b`` connect with a smaller one, and the smallest each reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[i], least[j])
        after = least.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        if (after == least).all():
            linked = least < np.arange(len(nodes))
            return nodes[linked], nodes[least[linked]]
        least = after


def reachable(close: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a table of links (``close``, rows ``left``, columns ``right``) that reach a smaller node, and the
    smallest each reaches: as connected as the links themselves, but at most one pair per node."""
    none = np.iinfo(np.int64).max
    rows, columns = left.copy(), right.copy()
    while True:
        down = np.minimum(columns, np.where(close, rows[:, None], none).min(axis=0, initial=none))
        across = np.minimum(rows, np.where(close, down[None, :], none).min(axis=1, initial=none))
        if (down == columns).all() and (across == rows).all():
            nodes, least = np.concatenate([left, right]), np.concatenate([rows, columns])
            return nodes[least < nodes], least[least < nodes]
        rows, columns = across, down


def digest64(data: bytes) -> int:
    """A signed 64-bit digest of some bytes."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def list_column(matrix: np.ndarray) -> pa.Array:
    """A 2-dimensional array as an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).reshape(-1)))
