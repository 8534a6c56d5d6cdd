"""Licence notices in documents, by a trained classifier confirmed against templates.

Every text is read in short overlapping runs of words, across line breaks, so a notice is found inside a long line, wrapped
over several, or beside another notice. Word n-grams of each run go into a sparse multinomial logistic regression over licence
families and an ``unknown`` class, which learns from other licences and from ordinary runs of the corpus. How sure the model must
be follows from all ordinary runs that look a little like a notice. A prediction only counts once the run's words also agree with a
template of that family. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.rows import keyed_rows, read_documents
from linetally.plans.common import materialize

#: Notices by family, as they stand in files and on pages.
TEMPLATES = {
    "mit": (
        "Released under the MIT License.", "Licensed under the MIT license. See LICENSE in the project root.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction"),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation", "Released under the GPL v3."),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License.", "Released under the LGPL, version 2.1."),
    "bsd": (
        "Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0."),
    "cc-by": (
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work."),
}
#: What stands after ``SPDX-License-Identifier:`` for each family, without version endings such as ``-only``.
IDENTIFIERS = {
    "mit": "MIT", "apache": "Apache-2.0", "gpl": "GPL-2.0 GPL-3.0", "lgpl": "LGPL-2.1 LGPL-3.0", "bsd": "BSD-2-Clause BSD-3-Clause",
    "mpl": "MPL-2.0", "cc-by": "CC-BY-3.0 CC-BY-4.0", "cc-by-nc": "CC-BY-NC-3.0 CC-BY-NC-4.0", "cc-by-sa": "CC-BY-SA-3.0 CC-BY-SA-4.0",
    "public-domain": "CC0-1.0 Unlicense"}
#: Notices of licences outside the families, which look like those inside.
OTHERS = (
    "Licensed under the Eclipse Public License, version 2.0.", "This program and the accompanying materials are made available under the terms of "
    "the Eclipse Public License v. 2.0 which is available at", "Licensed under the European Union Public Licence, version 1.2.",
    "Released under the Artistic License 2.0.", "Released under the ISC License.", "Released under the zlib License.",
    "Licensed under the Boost Software License, Version 1.0.", "This work is licensed under the GNU Free Documentation License, version 1.3.",
    "This program is licensed under the GNU Affero General Public License, version 3.", "Copyright. All rights reserved. No part of this "
    "publication may be reproduced without the prior written permission of the publisher.", "Licensed under CC BY-ND 4.0.",
    "Licensed under CC BY-NC-ND 4.0.", "Used with permission. See the license agreement for details.")
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *TEMPLATES)
FEATURES = 1 << 13
#: Words of a run, and from one run to the next; a notice of ``RUN - STEP + 1`` words lies in one run as a whole.
RUN, STEP = 8, 4
#: Each template has such a word in a run that it fills. Texts, and runs, without one have no notice.
CUE = r"licen[sc]e|gpl|copyright|permission|permitted|redistribut|public\s+domain|cc0|creative\s+commons|apache\.org"
#: Ordinary runs to learn from, at most.
ORDINARY = 4_000
#: Share of ordinary runs that may reach the least probability, and the range in which it is set.
FALSE_SHARE, LEAST_PROBABILITY, MOST_PROBABILITY = 0.001, 0.5, 0.9
#: Share of the word pairs of a run or a template, whichever has fewer, that both must have; runs with a smaller one are ordinary.
LEAST_AGREEMENT, ORDINARY_AGREEMENT = 0.6, 0.3


def text_words(text: Column) -> Column:
    """Lower-case words of a text: runs of letters, digits, dots and hyphens inside."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"), F.lit(0))


def word_pairs(words: Column) -> Column:
    """Neighbouring words of an array, each pair as one text."""
    last = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, last), F.slice(words, 2, last), lambda a, b: F.concat_ws(" ", a, b))


def _computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row, even where later expressions use it for every element of an array."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def template_texts() -> list[tuple[str, str]]:
    """Family and text of every template, identifiers included."""
    found = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    return found + [(family, f"SPDX-License-Identifier: {name}{end}") for family, names in IDENTIFIERS.items()
                    for name in names.split() for end in (("-only", "-or-later") if "gpl" in family else ("",))]


def template_pieces(spark: SparkSession) -> DataFrame:
    """``label`` and ``words`` of every run of four to ``RUN`` words of a notice, and of shorter notices whole."""
    rows = [(float(FAMILIES.index(family)), text) for family, text in [*template_texts(), *((UNKNOWN, text) for text in OTHERS)]]
    words = _computed(spark.createDataFrame(rows, "label double, text string"), "words", text_words(F.col("text")))
    size = F.size("words")
    begun = words.withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(size - 3, F.lit(1)))))
    most = F.least(F.lit(RUN), size - F.col("start") + 1)
    cut = begun.withColumn("length", F.explode(F.sequence(F.least(F.lit(4), most), most)))
    return cut.select("label", F.slice("words", F.col("start"), F.col("length")).alias("words"))


def likely_runs(df: DataFrame, text: str) -> DataFrame:
    """``__row``, ``place`` (of the first word in the text), ``words`` and ``agreement`` with each family, for runs with a cue."""
    texts = df.where(F.col(text).rlike(f"(?i){CUE}")).select("__row", F.col(text).alias("text"))
    worded = _computed(texts, "all_words", text_words(F.col("text"))).select("__row", "all_words")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - (RUN - STEP), F.lit(1)), F.lit(STEP))
    runs = F.transform(starts, lambda start: F.struct((start - 1).alias("place"), F.slice("all_words", start, RUN).alias("words")))
    likely = worded.select("__row", F.inline(F.filter(runs, lambda run: F.array_join(run["words"], " ").rlike(CUE))))
    likely = _computed(likely, "pairs", F.array_distinct(word_pairs(F.col("words"))))

    known: dict[str, list[list[str]]] = {}
    rows = df.sparkSession.createDataFrame(template_texts(), "family string, text string")
    for family, pairs in rows.select("family", F.array_distinct(word_pairs(text_words(F.col("text"))))).collect():
        known.setdefault(family, []).append(pairs)

    def agreement(family: str) -> Column:
        own = [F.array(*map(F.lit, pairs)) for pairs in known[family]]
        return F.greatest(F.lit(0.0), *[F.size(F.array_intersect(pairs, "pairs")) / F.greatest(F.least(F.size(pairs), F.size("pairs")), F.lit(1)) for pairs in own])

    return likely.withColumn("agreement", F.array(F.lit(0.0), *map(agreement, TEMPLATES))).drop("pairs")


def _features(df: DataFrame) -> DataFrame:
    """Hashed words and word pairs of ``words``."""
    grams = df.withColumn("grams", F.concat("words", word_pairs(F.col("words"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def train(runs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """Fit the classifier on notices and a reproducible draw of ``ORDINARY`` ordinary runs; set the least probability by all of them."""
    ordinary = runs.where(F.array_max("agreement") < ORDINARY_AGREEMENT)
    drawn = ordinary.select(F.xxhash64("words").alias("draw"), "words").distinct().orderBy("draw").limit(ORDINARY)
    learnt = template_pieces(runs.sparkSession).unionByName(drawn.select(F.lit(0.0).alias("label"), "words"))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40).fit(_features(learnt))
    sure = 1 - vector_to_array("probability")[0]
    least = model.transform(_features(ordinary)).agg(F.percentile_approx(sure, 1 - FALSE_SHARE)).first()[0]
    # Bounded, so that notices of unforeseen wording among the ordinary runs can't hide all others.
    return model, min(max(LEAST_PROBABILITY, least or 0.0), MOST_PROBABILITY)


def find_licences(df: DataFrame, text: str = "text") -> DataFrame:
    """One row for each run of words in a notice: ``__row``, ``place`` (words before it), ``family``, ``probability`` and ``agreement``.

    NULL and empty texts have none. Repeated rows are reported each on their own; other columns play no part, and an
    empty table gives no rows.
    """
    runs = materialize(df.sparkSession, likely_runs(keyed_rows(df), text))
    model, least = train(runs)
    chance, label = vector_to_array("probability"), F.col("prediction").cast("int") + 1
    own = F.element_at("agreement", label)
    # A run that also fits another family as well, such as the first words of all Creative Commons notices, tells nothing.
    found = model.transform(_features(runs)).where(
        (F.col("prediction") > 0) & (1 - chance[0] >= least) & (own >= LEAST_AGREEMENT) & (F.size(F.filter("agreement", lambda a: a >= own)) == 1))
    return found.select("__row", "place", F.element_at(F.array(*map(F.lit, FAMILIES)), label).alias("family"),
                        F.array_max(chance).alias("probability"), own.alias("agreement"))


def scan_document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that every document names, comma-joined (empty: none), and how many runs of words show them."""
    docs = keyed_rows(read_documents(spark, folder))
    found = find_licences(docs).groupBy("__row").agg(
        F.array_join(F.array_sort(F.collect_set("family")), ",").alias("families"),
        F.count(F.lit(1)).alias("n_runs"), F.min("probability").alias("least_probability"))
    return docs.select("__row", "doc_id").join(found, "__row", "left").select(
        "doc_id", F.coalesce("families", F.lit("")).alias("families"),
        F.coalesce("n_runs", F.lit(0)).alias("n_runs"), "least_probability")
