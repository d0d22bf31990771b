"""Finding licence notices in texts, and naming the licence's family.

A logistic regression over word n-grams is trained on notices written out from templates and on the licences' own
texts with the file headers they ask for, against ordinary paragraphs of the corpus as the unknown class. A comparison
with the family's own templates confirms each prediction, and a threshold calibrated on all paragraphs that no template
confirms keeps the unknown ones out. Everything runs as built-in functions and Spark ML stages, without Python on the
executors.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.tables import saved

UNKNOWN = "unknown"

#: Names by which notices call each family.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license"],
    "mit": ["MIT License", "MIT license", "terms of the MIT License"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "New BSD License"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License version 2", "GNU GPL v3",
            "GPL-3.0 license", "terms of the GNU General Public License"],
    "lgpl": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "LGPL-3.0 license"],
    "agpl": ["GNU Affero General Public License", "GNU Affero General Public License, version 3", "AGPL-3.0 license"],
    "mpl": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0 license"],
    "cc-by": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC BY 3.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0", "CC BY-SA 3.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC BY-NC 3.0"],
    "cc0": ["CC0 1.0 Universal", "CC0 public domain dedication"],
}
#: Sentences that notices put the names in.
PHRASES = ["Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Released under {}.",
           "This work is licensed under the {}.", "This work is licensed under a {}.", "Distributed under the {}.",
           "This file is available under the {}.", "You may use this file under the {}.", "See the {} for details."]
#: Near misses that are no notice of a known family.
NO_NOTICES = ["Licensed under the terms of our agreement.", "The driver showed a license to the officer.",
              "This work is under way.", "Released under pressure.", "All rights reserved.", "See the map for details.",
              "The public library is open.", "Version 2.0 is out.", "The general public is invited."]
#: Paragraphs of the corpus to learn the unknown class from, at most.
SAMPLE = 5_000
#: Least share of a template's words that a notice must have, and of word pairs that it must share with a licence's text.
CONFIRMED = 0.8
#: Lines and paragraphs with fewer different word pairs say too little to be told as parts of a licence's text.
LEAST_LINE, LEAST_PARAGRAPH = 4, 8
#: Words of licence texts; paragraphs with one of them are no examples of ordinary ones.
LICENCE_WORDS = ("licen[cs]e|creative commons|cc0|cc by|copyright|warrant|redistribut|free software|hereby grant"
                 "|the software|contributors")

_WORD = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), _WORD), lambda w: w != ""))


def licence_texts() -> dict[str, list[str]]:
    """Paragraphs of each family's licence texts, with their line breaks."""
    found = {}
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        family = re.sub(r"-[\d.]+$", "", path.stem)
        found.setdefault(family, []).extend(p for p in re.split(r"\n\s*\n", path.read_text("utf-8")) if p.strip())
    return found


def _pairs(text: Column) -> Column:
    """Different pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), _WORD), lambda w: w != "")
    both = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(both))


def _plain_pairs(text: str) -> list[str]:
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _templates(spark: SparkSession) -> DataFrame:
    """``text`` and ``family`` of every written-out notice and near miss, and of the licence texts' paragraphs and
    lines."""
    rows = [(phrase.format(name), family) for family, names in NAMES.items() for name in names for phrase in PHRASES]
    rows += [(text, UNKNOWN) for text in NO_NOTICES] * 5
    for family, texts in licence_texts().items():
        for text in texts:
            parts = {" ".join(text.split()), *map(str.strip, text.split("\n"))}
            rows += [(part, family) for part in sorted(parts) if len(_plain_pairs(part)) >= LEAST_LINE]
    listed = json.dumps([{"text": text, "family": family} for text, family in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(listed), "array<struct<text string, family string>>")))


def paragraphs(docs: DataFrame) -> DataFrame:
    """Non-blank lines of the texts: ``doc_id``, ``line`` (from 0) and ``text``."""
    lines = F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line", "text")
    return docs.select(F.col("doc_id").cast("long"), lines).where(F.trim("text") != "")


def train(docs: DataFrame) -> tuple[PipelineModel, list[str]]:
    """The fitted classifier and its families by class number.

    Examples of unknown paragraphs are at most ``SAMPLE`` lines without words for licence, chosen by a hash of document
    and line, so the model does not depend on how the files are laid out.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *NAMES]
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1000)) < 50
    plain = paragraphs(docs.where(share)).where(~F.lower("text").rlike(LICENCE_WORDS))
    plain = plain.orderBy(F.xxhash64("doc_id", "line"), "text").limit(SAMPLE)
    known = _templates(spark).unionByName(plain.select("text", F.lit(UNKNOWN).alias("family")))
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    stages = [
        RegexTokenizer(inputCol="text", outputCol="single", pattern=_WORD),
        NGram(inputCol="single", outputCol="double", n=2),
        SQLTransformer(statement="SELECT *, concat(single, double) AS grams FROM __THIS__"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(labelCol="label", regParam=1e-4, maxIter=60, family="multinomial"),
    ]
    labelled = saved(known.withColumn("label", number.cast("double")), "licence-examples")
    return Pipeline(stages=stages).fit(labelled.coalesce(2)), families  # a few thousand rows: many small steps, few tasks


def find_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs``: ``doc_id``, ``line`` (from 0), ``family``, ``probability`` (of being a notice) and
    ``notice`` (the line).

    A line counts if the classifier puts it above the calibrated threshold and it has at least 80 % of the words of one
    of the family's names. It also counts if the classifier holds it for a notice at all and it is part of the family's
    licence texts: it and one of their paragraphs share 80 % of the word pairs of the shorter one. So the lines of a
    wrapped licence text are notices. The threshold is the probability that 99.9 % of all lines without either
    confirmation stay below, at least one half. Null and empty texts have no notices; rows that repeat a document repeat
    its notices.
    """
    model, families = train(docs)
    p = vector_to_array("probability")
    names = F.create_map(*[
        x for family, known in NAMES.items()
        for x in (F.lit(family), F.array(*[F.array(*map(F.lit, sorted(_plain_words(n)))) for n in known]))])
    scored = model.transform(paragraphs(docs)).select(
        "doc_id", "line", F.col("text").alias("notice"), (1 - p[0]).alias("probability"),
        F.element_at(F.array(*map(F.lit, families)), F.array_position(
            F.slice(p, 2, len(families)), F.array_max(F.slice(p, 2, len(families)))).cast("int") + 1).alias("family"),
    )
    # Only lines held for notices are compared with the templates, so only these keep their text.
    scored = saved(scored.withColumn("notice", F.when(F.col("probability") >= 0.5, F.col("notice"))), "licence-lines")
    own = _words(F.col("notice"))
    confirmed = F.exists(F.element_at(names, F.col("family")),
                         lambda name: F.size(F.array_intersect(own, name)) >= CONFIRMED * F.size(name))
    texts = {family: [pairs for pairs in map(_plain_pairs, paragraphs) if len(pairs) >= LEAST_PARAGRAPH]
             for family, paragraphs in licence_texts().items()}
    known = F.element_at(F.from_json(F.lit(json.dumps(texts)), "map<string, array<array<string>>>"), F.col("family"))
    pairs = _pairs(F.col("notice"))
    # Lines with fewer pairs from any licence text cannot pass the comparison by paragraph, which costs more.
    usual = sorted({pair for paragraphs in texts.values() for own in paragraphs for pair in own})
    hits = F.size(F.filter(pairs, lambda pair: pair.isin(usual)))
    likely = hits >= CONFIRMED * F.least(F.size(pairs), F.lit(LEAST_PARAGRAPH))
    quoted = (F.size(pairs) >= LEAST_LINE) & likely & F.exists(known, lambda text: F.size(F.array_intersect(
        pairs, text)) >= CONFIRMED * F.least(F.size(pairs), F.size(text)))
    proof = F.when(quoted, "text").when(confirmed, "name").alias("proof")
    found = saved(scored.where("notice IS NOT NULL").select("*", proof), "licence-proofs")
    others = scored.where("notice IS NULL").select("probability").unionByName(found.where("proof IS NULL").select("probability"))
    least = others.agg(F.percentile_approx("probability", 0.999, 10_000)).first()[0] or 0.0
    return found.where((F.col("proof") == "text") | ((F.col("proof") == "name") & (F.col("probability") >= least))).select(
        "doc_id", "line", "family", "probability", "notice")


def _plain_words(name: str) -> set[str]:
    return set(reduce(lambda text, mark: text.replace(mark, " "), ",.-", name.lower()).split())


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in ``documents``."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
