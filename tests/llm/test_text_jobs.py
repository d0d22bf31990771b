"""Text jobs on small made-up documents, compared with plain Python versions of the same definitions."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lakeforge.llm import licences, line_dedup, mixing, near_dedup, packing, passages, selection, toxicity

SCHEMA = "doc_id long, text string, source string, node string"  # node: a name that the jobs use themselves
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(rng, count, vocabulary=2000):
    return " ".join(f"w{n}" for n in rng.integers(0, vocabulary, count))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: a group of near copies, exact copies, a chain, and odd texts."""
    rng = np.random.default_rng(3)
    texts = [prose(rng, int(n)) for n in rng.integers(1, 300, 60)]
    base = prose(rng, 200).split()
    for _ in range(300):  # copies of one text with up to 12 % of the words changed
        words = list(base)
        for at in rng.integers(0, 200, int(rng.integers(0, 24))):
            words[at] = f"x{rng.integers(0, 10_000)}"
        texts.append(" ".join(words))
    texts += [texts[5]] * 4 + [None, "", "  \n\t ", "one", "ONE", "two words", "a." * 3000, prose(rng, 20_000),
                               "é́ ... it's <|endoftext|> x y", "İstanbul ΑΣ 12,5"]
    return [(i, text, [None, "b", "a", "é"][i % 4], "n") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, rows, empty):
    def shingles(text):
        words = WORDS.findall(text or "")
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words]
        return {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, min(len(words), 1)))}

    sets = [shingles(text) for _, text, *_ in rows]
    least = list(range(len(sets)))
    changed = True
    close = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in close:
            low = min(least[i], least[j])
            changed |= least[i] != least[j]
            least[i] = least[j] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, 2).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in range(len(sets))}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_repeated_lines_keep_the_first(spark, empty):
    long = "This line of boilerplate stands at the foot of every single page of the site, year {}."
    docs = spark.createDataFrame([
        (1, "own text one\n" + long.format(2020), "a", "n"), (2, long.format(2021) + "\n\nmore of its own", "a", "n"),
        (3, long.format(2020), "a", "n"), (4, None, "a", "n"), (5, "", "a", "n"), (None, "own text one", "a", "n"),
        (6, "twice here\ntwice here", "a", "n")], SCHEMA)
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: ("own text one\n" + long.format(2020), []), 2: ("\nmore of its own", [0]), 3: ("", [0]),
                   4: (None, []), 5: ("", []), None: ("own text one", []), 6: ("twice here", [1])}
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_short_lines_with_a_change_in_the_middle_repeat(spark):
    rng = np.random.default_rng(4)
    notice = "Copyright {} Example Inc. All rights reserved"
    middle = prose(rng, 45)  # between short and long
    lines = [notice.format(2020), notice.format(2021), "All the words of line x are its own", "All the words of line y are its own",
             "Line 1 here", "Line 2 here", middle, middle[:120] + "#" + middle[121:], "-" * 100, "-" * 900]
    long = prose(rng, 400)
    lines += [long, long[:900] + "#" + long[901:], prose(rng, 400, 300), prose(rng, 400, 300)]
    docs = spark.createDataFrame([(i, line, "a", "n") for i, line in enumerate(lines)], SCHEMA)
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {1, 3, 7, 9, 11}


def test_passages_shared_by_documents_are_found(spark, empty):
    rng = np.random.default_rng(5)
    shared = [prose(rng, 50, 10**6) for _ in range(20)]
    texts = [prose(rng, 150, 10**6) + " " + shared[i % 20] + " " + prose(rng, 90, 10**6) for i in range(60)]
    texts += [prose(rng, 300, 10**6) for _ in range(20)] + [None, "", "short"]
    docs = spark.createDataFrame([(i, t, "a", "n") for i, t in enumerate(texts)], SCHEMA)
    got = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == set(range(60))
    # The first document of each three keeps its copy whole; a paragraph may take in a few words around the passage.
    assert {r.doc_id for r in got if r.removed} == set(range(20, 60))
    assert all(145 <= r.first_word and r.last_word < 205 and r.kept_in % 20 == r.doc_id % 20 for r in got)
    assert passages.repeated_passages(empty).count() == 0


def test_passages_are_covered_from_end_to_end(spark):
    rng = np.random.default_rng(6)
    shared = {size: prose(rng, size, 10**6) for size in (50, 100, 1000)}
    altered = shared[1000].split()
    altered[500:501] = ["new", "words"]
    texts = [f"{prose(rng, 70, 10**6)} {text} {prose(rng, 60, 10**6)}" for text in shared.values() for _ in range(3)]
    texts.append(f"{prose(rng, 70, 10**6)} {' '.join(altered)} {prose(rng, 60, 10**6)}")
    # Shares more of the text with 11 than 11 does with the first copy, in 10.
    run = prose(rng, 120, 10**6).split()
    texts += [" ".join([prose(rng, 30, 10**6), *run[a:b], prose(rng, 30, 10**6)]) for a, b in ((50, 120), (0, 120), (0, 120))]
    docs = spark.createDataFrame([(i, t, "a", "n") for i, t in enumerate(texts)], SCHEMA)
    got = {}
    for r in passages.repeated_passages(docs).orderBy("first_word").collect():
        got.setdefault(r.doc_id, []).append((r.first_word, r.last_word, r.removed))
    assert {i: got[i] for i in range(9)} == {
        3 * n + i: [(70, 69 + size, i > 0)] for n, size in enumerate(shared) for i in range(3)}
    assert (got[9][0][0], got[9][-1][1]) == (70, 1070)
    assert got[10] == [(30, 99, False)]
    assert got[11] == [(30, 79, False), (80, 149, True)]
    assert got[12] == [(30, 149, True)]


def test_mixture_meets_its_targets(docs, rows, empty):
    got = mixing.mixture(docs).collect()
    sizes = {i: len(WORDS.findall(text or "")) for i, text, *_ in rows}
    assert {r.doc_id: r["size"] for r in got} == sizes
    for source in (None, "a", "b", "é"):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r["size"] for r in own)
    assert mixing.mixture(empty).count() == 0


def test_texts_without_an_id_of_their_own_are_kept(spark):
    rng = np.random.default_rng(12)
    rows = [(i, f"{prose(rng, 20, 10**6)}\n{prose(rng, 20, 10**6)}", "a", "n") for i in (None, None, 1, 1, 2)]
    rows.append((1, "first\n" + rows[4][1], "a", "n"))  # its lines repeat those of document 2
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    texts = {text for _, text, *_ in rows}
    assert {r.text for r in mixing.mix_documents(docs).collect()} == texts
    assert {(r.doc_id, r.text) for r in near_dedup.keep_one_of_each_group(docs).collect()} >= {r[:2] for r in rows[:4]}
    lines = corpus_pipeline.drop_repeated_lines(spark, docs.withColumn("n_chars", F.length("text").cast("long")), "")
    assert sorted((r.doc_id or 0, r.text) for r in lines.collect()) == sorted(
        [(r[0] or 0, r[1]) for r in rows[:5]] + [(1, "first")])


def test_targets_are_capped_and_reshared():
    assert mixing.target_sizes({"a": 10, "b": 10, None: 980}, (1, 2, 3), 3) == {"a": 30.0, "b": 30.0, None: 940.0}
    assert mixing.target_sizes({"a": 0, "b": 0}, (1, 2, 3), 3) == {"a": 0.0, "b": 0.0}


def test_packing_places_every_token_once(docs, rows, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack(docs, TOKENIZER).orderBy("doc_id", "start").collect()
    for doc, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        reached = 0
        for piece in (p for p in pieces if p.doc_id == doc):
            assert (piece.start, piece.doc_tokens) == (reached, len(ids))
            reached += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:reached].tobytes())
        assert reached == len(ids)
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 2048
    assert len(ends) * 2048 < 1.1 * sum(ends.values())
    assert packing.pack(empty, TOKENIZER).count() == 0


def test_toxicity_is_learned_from_document_labels(spark, empty):
    # Made-up texts: "scoundrel" and words that begin with "villai" stand for toxic language.
    rng = np.random.default_rng(8)
    texts, labels = [], []
    for i in range(1500):
        sentences = [prose(rng, 8, 300) + "." for _ in range(10)]
        if i % 5 == 0:
            sentences[i % 10] = f"you {'scoundrel' if i % 2 else 'villai' + str(i)} there."
        texts.append((i, " ".join(sentences), "a", "n"))
        labels.append((i, int(i % 5 == 0)))
    docs, marks = spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, marks.where("doc_id < 1000"))
    unseen = docs.where("doc_id >= 1000").unionByName(
        spark.createDataFrame([(-1, None, "a", "n"), (-2, "", "a", "n")], SCHEMA))
    got = {r.doc_id: r for r in toxicity.score(unseen, model).collect()}
    assert len(got) == 502 and all((r.score >= 0.7) == (i >= 0 and i % 5 == 0) for i, r in got.items())
    assert "scoundrel" in got[1005].worst_sentence
    assert toxicity.score(empty, model).count() == 0
    assert toxicity.train(empty, marks).weights.sum() == 0


def test_resampling_prefers_the_target(spark, empty):
    rng = np.random.default_rng(9)
    rows = [(i, prose(rng, 80, 300).replace("w", "w" if i % 4 else "#!"), "a", "n") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, "w1", "a", "n")], SCHEMA)
    drawn = selection.resample(docs, docs.where("doc_id % 4 > 0 AND doc_id < 100"), 0.75)
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 300 and all(i % 4 for i in ids)
    assert selection.resample(empty, empty, 0.5).count() == 0


def test_licence_notices_are_named(spark):
    rng = np.random.default_rng(10)
    notices = {1: ("This software is licensed under the Apache License, Version 2.0.", "apache"),
               2: ("Released under the MIT License.", "mit"),
               3: ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
               4: ("Distributed under the GNU General Public License, version 3.", "gpl")}
    rows = [(i, "\n".join([prose(rng, 30), notices.get(i, ("The ship left the harbour.", 0))[0], prose(rng, 9)]), "a", "n")
            for i in range(400)] + [(500, None, "a", "n"), (501, "", "a", "n")]
    got = licences.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.line, r.family) for r in got} == {(i, 1, family) for i, (_, family) in notices.items()}


def test_licence_texts_are_notices(spark):
    rng = np.random.default_rng(11)
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files, to deal in the Software without restriction")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
           "the following conditions\nare met:")
    gpl = "This program is free software: you can redistribute it and/or modify"
    texts = {1: mit, 2: bsd, 3: gpl, 4: "Released under the MIT License."}
    rows = [(i, texts.get(i, prose(rng, 30) + "\nThe people of the town were free to use the harbour."), "a", "n")
            for i in range(400)]
    got = {(r.doc_id, r.line): r.family for r in licences.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.pop((3, 0)) in ("gpl", "agpl", "lgpl")  # their headers begin alike
    assert got == {(1, 0): "mit", (2, 0): "bsd", (2, 1): "bsd", (4, 0): "mit"}
