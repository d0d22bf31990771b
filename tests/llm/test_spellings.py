"""Spelling variants on made-up words, compared with plain Python versions of the same definitions."""

import re
import zlib
from collections import Counter

import numpy as np

from lakeforge.llm import spellings

SCHEMA = "doc_id long, text string, word string"  # word: a name that the job uses itself


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts):
    forms = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = len(others), best if best and counts[best] >= 2 * n else None
    def root(word):
        return root(forms[word][1]) if forms[word][1] else word
    return {w: (form, root(w), counts[w], size, counts.get(form)) for w, (size, form) in forms.items()}


def result(table):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in table.collect()}


def test_forms_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    words = {"".join(rng.choice(list("abcdéÿ"), int(size))) for size in rng.integers(5, 9, 900)}
    words |= {"same" + "".join(rng.choice(list("xyzwv"), 3)) for _ in range(700)}  # very many words share two thirds
    words |= {"long" * 300, "long" * 299 + "lon", "long" * 299 + "lonk"}
    counts = {w: int(2 ** rng.integers(2, 12)) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert result(spellings.spelling_forms(table)) == expected(counts)
    monkeypatch.setattr(spellings, "PIECE", 40)  # large groups in many pieces
    assert result(spellings.spelling_forms(table)) == expected(counts)
    assert spellings.spelling_forms(table.limit(0)).count() == 0


def test_words_are_counted_with_their_misprints(spark):
    rng = np.random.default_rng(2)
    vocabulary = ["Garden", "GARDEN", "gardén", "straße", "×÷×÷×", "naïveté", "word", "it's", "Ünder", "ǆabcdef", "ĀBcdefg"]
    vocabulary += ["".join(rng.choice(list("abcdefgh"), 7)) for _ in range(60)]
    texts = [" ".join(rng.choice(vocabulary, 200)) + "," for _ in range(80)] + [None, "", "...", "A" * 50_000] * 3
    rows = [(7 * i, text, "x") for i, text in enumerate(texts)]
    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate({c: c + 32 for c in range(65, 91)})
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1:]] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert {r.word: r.n for r in spellings.count_words(docs, misprints=97).collect()} == want
    plain = spellings.count_words(docs.withColumn("doc_id", docs.doc_id * 0), least=1).collect()
    assert {r.word for r in plain} >= {"garden", "gardén", "×÷×÷×"} and sum(r.n for r in plain) > sum(want.values()) / 2
    assert spellings.count_words(docs.limit(0)).count() == 0
