"""Lossless counters for word sequences, as counting quotient filters.

A sequence of words is its 64-bit word numbers. They are permuted invertibly, so that the first number mixes all of
them, and that number is split: its upper bits (the quotient) say where a counter stands, the rest and the other
numbers (the remainder) are stored. Nothing is hashed away, so every sequence can be read back, and two filters merge
like sorted lists. The uppermost bits of the quotient choose a block, which is merged by one task.
"""

from __future__ import annotations

import struct
import sys

import numpy as np
from pyspark import cloudpickle

from lakeforge.llm.arrays import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def permute(keys: np.ndarray) -> np.ndarray:
    """Mix the other columns of 64-bit numbers into the first one. Done twice, it gives back the input."""
    keys = keys.copy()
    for i in range(1, keys.shape[1]):
        keys[:, 0] ^= mix(keys[:, i] * _STEPS[i - 1] + _STEPS[i - 1])
    return keys


def total(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of permuted ``keys`` in order, and the sums of their ``counts`` (1 each if left out)."""
    order = np.argsort(keys[:, 0])
    found = keys[order]
    new = np.ones(len(found), bool)
    same = found[1:, 0] == found[:-1, 0]
    if (found[1:][same] != found[:-1][same]).any():  # different rows may agree in the first number
        order = np.lexsort(keys.T[::-1])
        found = keys[order]
    new[1:] = (found[1:] != found[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    sums = np.diff(starts, append=len(found)) if counts is None else np.add.reduceat(counts[order], starts)[: len(starts)]
    return found[starts], sums


def pack(keys: np.ndarray, counts: np.ndarray, block_bits: int) -> bytes:
    """One block's distinct, sorted, permuted ``keys`` (equal in their first ``block_bits``) with their ``counts``."""
    slot_bits = max(1, int(len(keys) - 1).bit_length())
    slots = ((keys[:, 0] << np.uint64(block_bits)) >> np.uint64(64 - slot_bits)).astype(np.int64)
    occupied = np.zeros(1 << slot_bits, bool)
    occupied[slots] = True
    run_ends = np.append(slots[1:] != slots[:-1], True)
    width = (64 - block_bits - slot_bits + 7) // 8
    rest = keys[:, 0] & np.uint64((1 << (64 - block_bits - slot_bits)) - 1)
    parts = [np.packbits(occupied), np.packbits(run_ends), rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width],
             keys[:, 1:].astype("<u8"), np.minimum(counts, 255).astype(np.uint8), counts[counts >= 255].astype("<i8")]
    head = struct.pack("<BBBI", keys.shape[1], block_bits, slot_bits, len(keys))
    return head + b"".join(np.ascontiguousarray(part).tobytes() for part in parts)


def unpack(packed: bytes, block: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys and counts of a packed block with this number."""
    columns, block_bits, slot_bits, size = struct.unpack_from("<BBBI", packed)
    at = struct.calcsize("<BBBI")

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(packed, kind, count, at)
        at += found.nbytes
        return found

    occupied = np.flatnonzero(np.unpackbits(take("u1", -(-(1 << slot_bits) // 8)), count=1 << slot_bits))
    run_ends = np.unpackbits(take("u1", -(-size // 8)), count=size).astype(np.int64)
    slots = occupied[np.cumsum(run_ends) - run_ends].astype(np.uint64)
    width = (64 - block_bits - slot_bits + 7) // 8
    rest = np.zeros((size, 8), np.uint8)
    rest[:, :width] = take("u1", size * width).reshape(size, width)
    keys = np.empty((size, columns), np.uint64)
    keys[:, 0] = rest.view("<u8")[:, 0] | (slots << np.uint64(64 - block_bits - slot_bits))
    if block_bits:
        keys[:, 0] |= np.uint64(block << (64 - block_bits))
    keys[:, 1:] = take("<u8", size * (columns - 1)).reshape(size, columns - 1)
    counts = take("u1", size).astype(np.int64)
    large = counts == 255
    counts[large] = take("<i8", int(large.sum()))
    return keys, counts
