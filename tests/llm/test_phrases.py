"""Phrase mining on made-up texts, compared with plain Python counts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeforge.llm import phrases, quotient_filter

SCHEMA = "id long, lang string, text string, f long"  # id and f: names that the job uses itself


def expected(rows, least, top):
    n, f = Counter(), Counter()
    for _, lang, text, _ in rows:
        lang = "und" if lang is None else lang
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    found = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    longest = defaultdict(int)
    for (lang, words), a in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                longest[lang, words[i:i + size]] = max(longest[lang, words[i:i + size]], a)
    ranked = defaultdict(list)
    for (lang, words), a in found.items():
        if 100 * longest[lang, words] < 80 * a:
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, phrase.decode(), -a, l, r, n[lang], -score) for lang, rows in ranked.items()
            for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top])}


@pytest.mark.parametrize("least, top", [(30, 2000), (5, 40)])
def test_phrases_match_brute_force(spark, least, top):
    rng = np.random.default_rng(4)
    vocabulary = ["of", "The", "the", "naïve", "Ünd", "x", "🐎", "it's", "(a)", *(f"w{i}" for i in range(60))]
    sure = ["new york city hall", "in the  middle\tof", "new york", "a a a a a"]
    rows = []
    for i in range(900):
        words = [str(w) for w in rng.choice(vocabulary, int(rng.integers(0, 60)), p=None)]
        for at in rng.integers(0, 60, 4):
            words.insert(int(at), sure[int(rng.integers(0, 4))] + str(rng.choice(["", ",", ".", "\n", " "])))
        rows.append((i, [None, "en", "en", "de"][i % 4], " ".join(words), 1))
    rows += [(None, "en", None, 1), (2, "fr", "", 1), (3, "fr", " .,\n ", 1), (4, None, rows[0][2], None), (5, "en", "of the " * 20_000, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = {tuple(row) for row in phrases.collocations(docs, least, top).collect()}
    assert got == expected(rows, least, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("columns, block_bits", [(1, 0), (2, 3), (4, 9)])
def test_filters_read_back_what_they_hold(columns, block_bits):
    rng = np.random.default_rng(columns)
    keys = rng.integers(0, 1 << 64, (5000, columns), dtype=np.uint64)
    keys[100:200, 1:] = 7
    assert (quotient_filter.permute(quotient_filter.permute(keys)) == keys).all()
    keys[:, 0] >>= np.uint64(block_bits)  # all in one block
    if columns > 1:
        keys[200:300, 0] = 12345  # rows that agree in the first number only
    drawn = keys[rng.integers(0, len(keys), 30_000)]
    drawn[:2000] = keys[5]
    distinct, counts = quotient_filter.total(drawn)
    assert Counter(map(tuple, drawn.tolist())) == dict(zip(map(tuple, distinct.tolist()), counts.tolist()))
    again, same = quotient_filter.unpack(quotient_filter.pack(distinct, counts, block_bits), 0)
    assert (again == distinct).all() and (same == counts).all()
