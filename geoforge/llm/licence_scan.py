"""Licence statements in text, by a trained classifier of paragraphs.

A logistic regression over word pairs and triples is trained on templates of
licence families, cut and varied, and on a bounded sample of ordinary paragraphs,
which stand for the unknown class.  Its few weights are applied to every paragraph
with column expressions.  A family must be likelier than a limit set on held-out
paragraphs, and a comparison with the templates must confirm it: the paragraph
shares enough word groups with one, names the same licence and version, and has no word
that makes another licence of it.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoforge.session import stored

UNKNOWN = "unknown"
# Names under which texts state a licence, the identifier of software tags first.
NAMES = {
    "agpl-3.0": ["AGPL-3.0", "GNU Affero General Public License, version 3"],
    "apache-2.0": ["Apache-2.0", "Apache License, Version 2.0"],
    "artistic-2.0": ["Artistic-2.0", "Artistic License 2.0"],
    "bsd-2-clause": ["BSD-2-Clause", "BSD 2-Clause License", "Simplified BSD License"],
    "bsd-3-clause": ["BSD-3-Clause", "BSD 3-Clause License", "New BSD License"],
    "cc-by-4.0": ["CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nc-nd-4.0": ["CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "cc-by-nc-sa-4.0": ["CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "cc-by-nd-4.0": ["CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-sa-3.0": ["CC-BY-SA-3.0", "Creative Commons Attribution-ShareAlike 3.0 Unported License"],
    "cc-by-sa-4.0": ["CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0-1.0": ["CC0-1.0", "Creative Commons Zero 1.0 Universal Public Domain Dedication"],
    "epl-2.0": ["EPL-2.0", "Eclipse Public License 2.0"],
    "gpl-2.0": ["GPL-2.0", "GNU General Public License, version 2"],
    "gpl-3.0": ["GPL-3.0", "GNU General Public License, version 3"],
    "isc": ["ISC", "ISC License"],
    "lgpl-2.1": ["LGPL-2.1", "GNU Lesser General Public License, version 2.1"],
    "lgpl-3.0": ["LGPL-3.0", "GNU Lesser General Public License, version 3"],
    "mit": ["MIT", "MIT License"],
    "mpl-2.0": ["MPL-2.0", "Mozilla Public License, v. 2.0"],
}
# How they are stated.
PHRASES = ["SPDX-License-Identifier: {}", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "License: {}",
           "You can redistribute it under the terms of the {}.", "Distributed under the {}. See the license file."]
# Wordings of their own; where several versions share them, without the version.
SENTENCES = {
    "apache": ["You may not use this file except in compliance with the Apache License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "gpl": ["You can redistribute it and/or modify it under the terms of the GNU General Public License."],
    "isc": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "all-rights-reserved": ["All rights reserved.", "No part of this work may be reproduced without permission."],
}
TEMPLATES = [(family, phrase.format(name)) for family, names in NAMES.items() for name in names for phrase in PHRASES]
TEMPLATES += [(family, text) for family, texts in SENTENCES.items() for text in texts]
FAMILIES = sorted({f for f, _ in TEMPLATES})
# Words that make another licence of one that is otherwise named alike.
VARIANTS = ["affero", "agpl", "gfdl", "lesser", "lgpl", "nc", "nd", "noderivatives", "noderivs", "noncommercial", "sa", "sharealike", "sampling"]
# Sentences with words of licences that state none.
NO_LICENCE = ["The driver lost his license on the way.", "Version 2 of the plan was released under pressure.", "All rights and wrongs were discussed.",
              "This work is under review.", "The general public may use the path free of charge.", "Permission to land was granted."]
TRAINING_DOCUMENTS, ORDINARY_PARAGRAPHS = 2_000, 2_000
# A word is everyday if one in so many ordinary paragraphs has it.
EVERYDAY = 200
LEAST_SHARED = 0.6
# One in so many held-out paragraphs is set apart, and so many of the calls on them must be right.
HELD_OUT, LEAST_RIGHT = 5, 0.99
# Words of licence names that don't tell one from the other.
COMMON = {"dedication", "domain", "general", "international", "license", "public", "universal", "unported", "v", "version"}
# Names that are everyday words of another language unless they are in capitals or stand before "license".
HOMOGRAPHS = {"mit"}


def _words(text: Column) -> Column:
    """Words and numbers in lower case; versions such as v2 and 2.0 become 2."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")
    return F.transform(words, lambda w: F.regexp_replace(w, r"^v?([0-9]+)(?:\.0)*$", "$1"))


def _grams(text: Column) -> Column:
    """Distinct pairs and triples of neighbouring words, in lower case."""
    words = _words(text)
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    triples = F.zip_with(F.slice(pairs, 1, F.greatest(F.size(pairs) - 1, F.lit(0))), F.slice(words, 3, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(pairs, F.filter(triples, lambda t: t.isNotNull())))


@dataclass
class LicenceModel:
    """Families, their intercepts and each word group's weights, the least chance of a family, and the templates.

    A template is a family, its word groups, and the words that a text must have to mean it.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    least_chance: float
    templates: list[tuple[str, list[str], list[str]]]


def train_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> LicenceModel:
    """Fit on the templates and on paragraphs of a bounded sample of documents, drawn by a hash of their ids."""
    spark: SparkSession = documents.sparkSession
    stated = [(family, part) for family, text in TEMPLATES for part in _variants(text)]
    known = spark.createDataFrame(stated + [(UNKNOWN, t) for t in NO_LICENCE], "family string, text string")
    ids = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(training_documents)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(ids), "id")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where(~F.lower("text").rlike("licen[cs]|rights reserved|copyright")).distinct()
    ordinary = stored(lines.orderBy(F.xxhash64("text"), "text").limit(ORDINARY_PARAGRAPHS).select(F.lit(UNKNOWN).alias("family"), "text"), "ordinary")
    families = [UNKNOWN, *FAMILIES]
    # Word groups of the templates and counter-examples, but for those of everyday words only: they say nothing.
    count = ordinary.count()
    often = max(2, count // EVERYDAY)
    everyday = {r.word for r in ordinary.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").count().where(F.col("count") >= often).collect()}
    grams = sorted({g for r in known.select(_grams(F.col("text")).alias("g")).collect() for g in r.g if not everyday.issuperset(g.split())})
    vocabulary = CountVectorizerModel.from_vocabulary(grams, inputCol="grams", outputCol="x").setBinary(True)
    # Ordinary paragraphs are many; together they weigh as much as one family's.
    label = F.array_position(F.lit(families), F.col("family")) - 1
    weight = F.when(label > 0, 1.0).otherwise(len(stated) / len(FAMILIES) / (len(NO_LICENCE) + count))
    held = (label >= 0) & (F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0)
    rows = known.union(ordinary).select(label.cast("double").alias("label"), _grams(F.col("text")).alias("grams"), weight.alias("weight"), held.alias("held"))
    data = stored(rows.coalesce(4), "examples")
    data = vocabulary.transform(data)
    model = LogisticRegression(featuresCol="x", weightCol="weight", family="multinomial", regParam=1e-4, standardization=False, maxIter=60).fit(data.where("NOT held"))
    table = model.coefficientMatrix.toArray()
    weights = {g: [float(v) for v in table[:, i]] for i, g in enumerate(grams) if abs(table[:, i]).max() > 1e-6}
    called = model.transform(data.where("held")).where("prediction > 0").select(F.array_max(vector_to_array("probability")).alias("chance"), (F.col("prediction") == F.col("label")).alias("right"))
    least = _least_chance([tuple(r) for r in called.collect()])

    names = spark.createDataFrame([(f, t, n) for f, ns in NAMES.items() for n in ns for t in (p.format(n) for p in PHRASES)] +
                                  [(f, t, "") for f, ts in SENTENCES.items() for t in ts], "family string, text string, name string")
    shapes = names.select("family", _grams(F.col("text")).alias("grams"), _words(F.col("name")).alias("name")).collect()
    return LicenceModel(families, [float(v) for v in model.interceptVector], weights, least, [(r.family, r.grams, [w for w in dict.fromkeys(r.name) if w not in COMMON]) for r in shapes])


def _least_chance(called: list[tuple[float, bool]]) -> float:
    """The lowest limit above which nearly all calls of held-out paragraphs, as (chance, right), are right."""
    least, right = 0.5, 0
    for n, (chance, good) in enumerate(sorted(called, reverse=True), 1):
        right += good
        if right >= LEAST_RIGHT * n:
            least = chance
    return min(least, 0.5)


def _necessary_words(templates: list[tuple[str, list[str], list[str]]]) -> str:
    """A pattern for words of which every text that a template can confirm has one; nearly all other text lacks them."""
    words = set()
    often = Counter(w for _, _, name in templates for w in name)
    for _, grams, name in templates:
        if name:
            # The whole name must occur; most names share their first word with others.
            words.add(max(name, key=lambda w: (not w[0].isdigit(), often[w], -name.index(w))))
            continue
        # Some word groups may be missing; of the others, one has a word of the list.
        left = [g for g in grams if not words & set(g.split())]
        while len(left) >= LEAST_SHARED * len(grams):
            words.add(min((w for g in left for w in g.split()), key=lambda w: (-len(w), w)))
            left = [g for g in grams if not words & set(g.split())]
    # Grouped by first letter, the pattern gives up on most words at once.
    plain = sorted(words - HOMOGRAPHS)
    letters = {w[0]: "|".join(re.escape(x[1:]) for x in plain if x[0] == w[0]) for w in plain}
    either = [f"[{a}{a.upper()}](?i:{rest})" for a, rest in letters.items()] + [f"{w.upper()}|(?i:{w}) [Ll]icen[cs]e" for w in sorted(words & HOMOGRAPHS)]
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(either)})(?![\p{{L}}])"


def _variants(text: str) -> list[str]:
    """A template whole, with other words around it, and without its first or last word."""
    words = text.split()
    return [text, f"Note: {text} See the file.", f"This text is {text}", " ".join(words[1:]), " ".join(words[:-1])]


def find_licences(documents: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``licences``, a list of (line, family, chance, shared).

    ``line`` counts from 0, ``shared`` is the part of a template's word groups that the line has.  Null and
    empty texts and texts without a licence have an empty list.  Repeated rows are judged alike.  Other columns are ignored.
    """
    chances = F.lit(model.intercepts)
    # Tables as JSON are constants that Spark reads once, whatever their size.
    weights = F.from_json(F.lit(json.dumps(model.weights)), "map<string,array<double>>")
    templates = F.from_json(F.lit(json.dumps([{"family": f, "grams": g, "name": n} for f, g, n in model.templates])), "array<struct<family:string,grams:array<string>,name:array<string>>>")
    listed = F.lit(sorted(model.weights)) if model.weights else F.array().cast("array<string>")
    pattern = _necessary_words(model.templates)

    # One step after the other, so that no value is computed anew wherever it is used.
    def weigh(x: Column) -> Column:
        total = F.aggregate(F.array_intersect(listed, x["grams"]), chances, lambda s, g: F.zip_with(s, F.element_at(weights, g), lambda a, b: a + b))
        return F.struct(x["line"].alias("line"), x["words"].alias("words"), x["grams"].alias("grams"), total.alias("total"))

    def choose(x: Column) -> Column:
        most = F.array_max(x["total"])
        family = F.element_at(F.lit(model.families), F.array_position(x["total"], most).cast("int"))
        chance = F.exp(most) / F.aggregate(x["total"], F.lit(0.0), lambda s, t: s + F.exp(t))
        return F.struct(x["line"].alias("line"), x["words"].alias("words"), x["grams"].alias("grams"), family.alias("family"), chance.alias("chance"))

    def compare(x: Column) -> Column:
        def part(t: Column) -> Column:
            # The same name and version, and no other licence's variant: a family that is one itself has its word in the name.
            variants = F.array_except(F.array_intersect(x["words"], F.lit(VARIANTS)), t["name"])
            fits = (t["family"] == x["family"]) & (F.size(F.array_except(t["name"], x["words"])) == 0) & (F.size(variants) == 0)
            return F.when(fits, F.size(F.array_intersect(t["grams"], x["grams"])) / F.size(t["grams"])).otherwise(0.0)

        shared = F.array_max(F.transform(templates, part))
        return F.struct(x["line"].alias("line"), x["family"].alias("family"), x["chance"].alias("chance"), shared.alias("shared"))

    lines = F.transform(F.split(F.col(text_col).cast("string"), "\n"), lambda t, i: F.struct(i.cast("bigint").alias("line"), t.alias("text")))
    candidates = F.filter(lines, lambda x: x["text"].rlike(pattern))
    grams = F.transform(candidates, lambda x: F.struct(x["line"].alias("line"), _words(x["text"]).alias("words"), _grams(x["text"]).alias("grams")))
    likely = F.filter(F.transform(F.transform(grams, weigh), choose), lambda x: x["family"] != UNKNOWN)
    sure = F.filter(F.transform(likely, compare), lambda x: (x["family"] != UNKNOWN) & (x["chance"] >= model.least_chance) & (x["shared"] >= LEAST_SHARED))
    sure = F.when(F.col(text_col).cast("string").rlike(pattern), sure)
    return documents.select(F.col(id_col), F.coalesce(sure, F.array().cast("array<struct<line:bigint,family:string,chance:double,shared:double>>")).alias("licences"))
