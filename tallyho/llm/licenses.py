"""Licence notices in documents, by a trained paragraph classifier.

A multinomial logistic regression over hashed word n-grams, with a penalty
that leaves most weights at zero, tells licence families apart.  One more class
stands for ordinary paragraphs, and the least probability that counts is set on
ordinary paragraphs kept out of training.  A prediction is confirmed by
comparing the paragraph with the family's notices.  Single lines are looked at
first, then what they leave of whole paragraphs, for notices that run over several
lines.  Everything runs on DataFrame functions and Spark's own classifier.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.workers import text_or_empty

#: Usual short notices and standard headers of each licence family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Use of this source code is governed by a BSD-style license."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public domain": ["This work is in the public domain.", "Released into the public domain under CC0 1.0."],
    "all rights reserved": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
}
ORDINARY = "ordinary"
FEATURES = 1 << 12
#: Paragraphs that one task trains on, on average.
PARAGRAPHS_PER_TASK = 50_000
#: Variants of each notice, with a few words missing, in the training rows.
VARIANTS = 12
#: Share of ordinary paragraphs that may pass the probability threshold.
FALSE_ALARMS = 0.001
#: Share of a notice's word pairs that a paragraph must have.
MIN_OVERLAP = 0.6


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Distinct neighbouring words, or the only word."""
    two = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(two)


def _marker_words() -> list[str]:
    """Words of which every text that holds ``MIN_OVERLAP`` of a notice's word pairs has at least one."""
    markers: set[str] = set()
    for notice in (n for own in NOTICES.values() for n in own):
        words = re.findall(r"[^\W_]+", notice.lower())
        pairs = {*zip(words, [*words[1:], ""])}
        while len(left := [p for p in pairs if not markers & {*p}]) >= MIN_OVERLAP * len(pairs):
            markers.add(max((w for p in left for w in p), key=lambda w: (len(w), w)))
    return sorted(markers)


MARKERS = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_marker_words())})(?![\p{{L}}\p{{N}}])"


@dataclass
class LicenseModel:
    """The classifier, its families in the order of its classes, and the least probability that counts."""

    regression: LogisticRegressionModel
    families: list[str]
    threshold: float = 0.5


def _features(paragraphs: DataFrame) -> DataFrame:
    """Add hashed single words and pairs of the column ``paragraph``."""
    grams = paragraphs.withColumn("words", _words(F.col("paragraph"))).withColumn("grams", F.concat("words", _pairs(F.col("words"))))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(grams)


def paragraphs_of(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, at, paragraph``: the lines of each text that have a letter or digit."""
    rows = documents.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_or_empty(text_col), r"\n")).alias("at", "paragraph"))
    return rows.where(F.col("paragraph").rlike(r"[\p{L}\p{N}]"))


def _marked(documents: DataFrame, text_col: str) -> DataFrame:
    """The documents that may hold a notice; one look at a whole text is cheaper than one at each line."""
    return documents.where(F.lower(text_or_empty(text_col)).rlike(MARKERS))


def _blocks(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, first, lines``: runs of lines with letters or digits, and the number of the first, where a notice may be.

    Lines of comment marks alone separate paragraphs like blank ones.
    """
    lines = F.split(F.translate(text_or_empty(text_col), "\0", " "), r"\n")
    # A blank line is replaced by a mark and the number of the next line, then the text is split at the marks.
    numbered = F.transform(lines, lambda line, i: F.when(line.rlike(r"[\p{L}\p{N}]"), line).otherwise(F.concat(F.lit("\0"), (i + 1).cast("string"))))
    marked = F.concat(F.lit("0\n"), F.array_join(numbered, "\n"))
    blocks = _marked(documents, text_col).select(F.col(id_col).alias("id"), F.explode(F.split(marked, "\0")).alias("block"))
    own = F.split(F.col("block"), r"\n")
    return blocks.where(F.lower("block").rlike(MARKERS)).select(
        "id", F.element_at(own, 1).cast("int").alias("first"), F.filter(F.slice(own, 2, 1 << 30), lambda line: line != "").alias("lines")
    )


def fit(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenseModel:
    """Train on variants of the notices and on the documents' own paragraphs.

    The classifier is only asked about paragraphs with one of the ``MARKERS``, so
    all of those that lack a notice's wording stand for the ordinary ones: one half
    trains the model, the other sets its threshold.  However many there are, they
    weigh no more than the notices together.
    """
    spark = documents.sparkSession
    families = [ORDINARY, *NOTICES]
    notices = spark.createDataFrame([(families.index(k), n) for k, own in NOTICES.items() for n in own], "label int, notice string")
    variant = F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1)))
    kept = F.filter(F.split("notice", " "), lambda w, i: (F.col("variant") == 0) | (F.pmod(F.xxhash64(w, i, F.col("variant")), F.lit(8)) > 0))
    training = notices.withColumn("variant", variant).select("label", F.array_join(kept, " ").alias("paragraph"), F.lit(1.0).alias("weight"))
    wording = r"(?i)licen[sc]|copyright|rights reserved|public domain|permission|redistribution"
    ordinary = paragraphs_of(_marked(documents, text_col), id_col, text_col).where(F.lower("paragraph").rlike(MARKERS) & ~F.col("paragraph").rlike(wording))
    half = F.pmod(F.xxhash64("paragraph", F.lit(1)), F.lit(2))
    ordinary = ordinary.select("paragraph", (half == 0).alias("trains")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = ordinary.where("trains").count()
        weight = min(1.0, VARIANTS * sum(map(len, NOTICES.values())) / max(n, 1))
        rows = training.unionByName(ordinary.where("trains").select(F.lit(0).alias("label"), "paragraph", F.lit(weight).alias("weight")))
        regression = LogisticRegression(regParam=0.0005, elasticNetParam=0.9, maxIter=60, family="multinomial", weightCol="weight")
        rows = _features(rows).select("label", "features", "weight").coalesce(1 + n // PARAGRAPHS_PER_TASK)
        model = LicenseModel(regression.fit(rows), families)
        chance = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
        # Four digits keep the list of distinct values short.
        alarms = model.regression.transform(_features(ordinary.where("not trains"))).agg(F.percentile(F.round(chance, 4), 1 - FALSE_ALARMS)).first()[0]
    finally:
        ordinary.unpersist()
    model.threshold = min(max(alarms or 0.0, 0.3), 0.9)
    return model


def _confirmed(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """``id, first, at, family, probability, overlap`` of the paragraphs that are licence notices."""
    spark = paragraphs.sparkSession
    scored = model.regression.transform(_features(paragraphs.where(F.lower("paragraph").rlike(MARKERS))))
    scores = vector_to_array("probability")
    scored = scored.select("id", "first", "at", "words", scores.alias("scores")).withColumn("best", F.array_max(F.slice("scores", 2, len(model.families))))
    scored = scored.where(F.col("best") >= model.threshold)
    names = F.array(*map(F.lit, model.families))
    found = scored.withColumn("family", F.element_at(names, F.array_position("scores", F.col("best")).cast("int")))
    notices = spark.createDataFrame([(k, n) for k, own in NOTICES.items() for n in own], "family string, notice string")
    notices = notices.select("family", _pairs(_words(F.col("notice"))).alias("wanted"))
    overlap = F.size(F.array_intersect(_pairs(F.col("words")), F.col("wanted"))) / F.size("wanted")
    return found.join(F.broadcast(notices), "family").groupBy("id", "first", "at", "family").agg(  # a fixed, short list
        F.max("best").alias("probability"), F.max(overlap).alias("overlap")
    ).where(F.col("overlap") >= MIN_OVERLAP)


def license_notices(documents: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, families, notices`` for every row of ``documents``.

    ``notices`` lists ``line, family, probability, overlap`` of each line that
    is a licence notice, in order; a notice that runs over several lines has the
    line where its paragraph begins.  ``families`` are its distinct families.
    Both are empty for texts without a notice, null and empty texts among them.
    Rows that share an id are taken for one document; other columns are ignored.
    """
    blocks = _blocks(documents, id_col, text_col)
    lines = blocks.select("id", "first", F.posexplode("lines").alias("at", "paragraph")).withColumn("at", F.col("first") + F.col("at"))
    single = _confirmed(lines, model)
    done = single.groupBy(F.col("id").alias("of"), F.col("first").alias("begins")).agg(F.collect_set("at").alias("done"))
    left = F.filter("lines", lambda line, i: ~F.coalesce(F.array_contains("done", F.col("first") + i), F.lit(False)))
    whole = blocks.where(F.size("lines") > 1).join(done, F.col("id").eqNullSafe(F.col("of")) & (F.col("first") == F.col("begins")), "left")
    whole = whole.select("id", "first", F.col("first").alias("at"), F.array_join(left, "\n").alias("paragraph"))
    confirmed = single.unionByName(_confirmed(whole, model))
    confirmed = confirmed.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("at").alias("line"), "family", "probability", "overlap"))).alias("notices")
    )
    none = F.array().cast("array<struct<line: int, family: string, probability: double, overlap: double>>")
    rows = documents.select(F.col(id_col).alias("id")).join(confirmed, "id", "left").withColumn("notices", F.coalesce("notices", none))
    return rows.select(F.col("id").alias(id_col), F.array_distinct("notices.family").alias("families"), "notices")
