"""Fingerprints on small made-up documents, compared with exact generalised Jaccard similarities."""

import hashlib
import re
from collections import Counter

import numpy as np

from lakeforge.llm import fingerprints

SCHEMA = "doc_id long, text string, tie string"  # tie: a name that the job uses itself


def bag(text):
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    return Counter(zip(words, words[1:])) if len(words) > 1 else Counter(tuple(words[:1]) for _ in words)


def similarity(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def test_every_text_is_compared_with_its_edited_copy_and_the_next_text(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.5, int(size)) % 500) for size in rng.integers(1, 400, 150)]
    texts[7:10] = [texts[3], None, ""]
    texts[20:24] = ["ab", "žluťoučký kůň 🐎 " * 9, "  \n", "one"]
    texts[30] = " ".join(f"w{n}" for n in rng.integers(0, 900, 30_000))
    ids = (rng.permutation(len(texts)) * 1_000_003).tolist()
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), SCHEMA).repartition(5)
    got = {r.doc_id: r for r in fingerprints.edit_resistance(docs).collect()}
    assert sorted(got) == sorted(ids)

    ordered = sorted((i, t or "") for i, t in zip(ids, texts))
    errors = []
    for (doc_id, text), (next_id, following) in zip(ordered, ordered[1:] + ordered[:1]):
        cut, row = len(text) // 4, got[doc_id]
        edited = text[: len(text) - cut] + following[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for value, other, print_ in ((row.near_edited, edited, row.edited_fingerprint),
                                     (row.near_next, following, got[next_id].fingerprint)):
            errors.append(value - similarity(text, other))
            assert (value == 1) == (row.fingerprint == print_)
    # Errors of one estimate are about 0.06; frequent words, which many texts share, add a common part.
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.3
    assert len({r.fingerprint for r in got.values()}) == len({" ".join(t.lower().split()) for _, t in ordered})


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fingerprints.edit_resistance(empty).count() == 0
    assert fingerprints.with_fingerprint(empty).columns == ["doc_id", "text", "tie", "fingerprint"]
    rows = [(None, "a b c d", "x"), (None, "a b c d", "x"), (None, None, "x"), (4, "e f g h", "x"), (4, "i j k l", "x")]
    got = fingerprints.edit_resistance(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (0, 7), (0, 7), (4, 7), (4, 7)]
    alone = fingerprints.edit_resistance(spark.createDataFrame(rows[3:4], SCHEMA)).first()
    assert alone.near_next == 1 and alone.edited_sha256 == hashlib.sha256(b"e f g e").hexdigest()


def test_collisions_follow_the_weights():
    rng = np.random.default_rng(0)
    terms = np.arange(1, 201, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    errors = []
    for _ in range(400):
        left = rng.integers(1, 50, 200)
        right = np.where(rng.random(200) < 0.5, left, rng.integers(1, 50, 200))
        mixed = fingerprints.arrays.mix(terms + rng.integers(0, 1 << 62, dtype=np.uint64))
        a, b = (fingerprints.weighted_samples(mixed, w, np.array([0, 200])) for w in (left, right))
        errors.append((a == b).mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum())
    assert abs(np.mean(errors)) < 0.01
